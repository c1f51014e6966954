"""Deduplicate metadata to one row per collection so joins neither drop nor duplicate trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.functions.labels import UNKNOWN, clean_label
from tradeprep.functions.numbers import nan_to_null
from tradeprep.operators.skew import skew_join


def select_best_metadata(metadata: DataFrame) -> DataFrame:
    """Return the cleaned ``category``, ``confidence`` and ``royalty_percent`` for each collection.

    All three come from the highest-confidence row. Ties are broken by lowest category, then lowest royalty.
    """
    cleaned_df = metadata.select(
        "collection",
        clean_label("category").alias("category"),
        nan_to_null("confidence").alias("confidence"),
        nan_to_null("royalty_percent").alias("royalty_percent"),
    )
    sort_key = _nulls_last(
        -F.col("confidence"), F.col("category"), F.col("royalty_percent")
    )
    best_record = F.min_by(
        F.struct("category", "confidence", "royalty_percent"), sort_key
    )
    return (
        cleaned_df.groupBy("collection")
        .agg(best_record.alias("best"))
        .select("collection", "best.*")
    )


def get_collection_categories(metadata: DataFrame) -> DataFrame:
    """Return the highest-confidence ``category`` for each collection that has one."""
    labelled_df = metadata.filter(clean_label("category").isNotNull())
    return select_best_metadata(labelled_df).select("collection", "category")


def with_category(
    df: DataFrame, metadata: DataFrame, reread: bool = False
) -> DataFrame:
    """Add each row's collection ``category``, defaulting to 'unknown'. See ``skew_join`` for ``reread``."""
    categories = get_collection_categories(metadata)
    joined_df = skew_join(df, categories, ["collection"], "left", reread=reread)
    return joined_df.fillna({"category": UNKNOWN})


def _nulls_last(*columns: Column) -> Column:
    """Build a composite sort key that orders each column ascending with nulls last."""
    return F.struct(*[F.struct(column.isNull(), column) for column in columns])


COLLECTION_CATEGORIES_SQL = """
SELECT collection, lower(trim(category, ' ')) AS label FROM collection_metadata
WHERE trim(category, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY collection ORDER BY nullif(confidence, 'NaN') DESC NULLS LAST, label) = 1
"""
