"""Consistency checks between collection metadata and trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.dataset import Dataset

# Maps each token standard to the metadata flag indicating that a collection supports it.
_STANDARD_FLAGS = {"ERC721": "is_erc721", "ERC1155": "is_erc1155"}


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unused or duplicate metadata and the number of conflicting trades per collection.

    A trade conflicts if its token standard's flag is false in at least one metadata row and true in none.
    """
    dataset = Dataset(spark, data_dir)
    trade_counts = dataset.trades.groupBy("collection").agg(
        F.count("*").alias("n_trades"),
        *[
            F.count_if(F.upper("token_type") == standard).alias(standard)
            for standard in _STANDARD_FLAGS
        ],
    )
    metadata_summary = dataset.collection_metadata.groupBy("collection").agg(
        F.count("*").alias("n_metadata"),
        *[F.bool_or(flag).alias(flag) for flag in _STANDARD_FLAGS.values()],
    )
    status = (
        F.when(F.col("n_metadata") == 0, "no_metadata")
        .when(F.col("n_trades") == 0, "never_traded")
        .when(F.col("n_metadata") > 1, "repeated_metadata")
        .otherwise("ok")
    )
    n_conflicts: Column = sum(
        F.when(~F.col(flag), F.col(standard)).otherwise(0)
        for standard, flag in _STANDARD_FLAGS.items()
    )
    return (
        trade_counts.join(metadata_summary, "collection", "full")
        .filter("collection IS NOT NULL")
        .fillna(0)
        .select(
            "collection",
            "n_trades",
            "n_metadata",
            status.alias("status"),
            n_conflicts.alias("n_conflicts"),
        )
    )


METADATA_COVERAGE_SQL = """
WITH flags AS (
    SELECT collection, 'ERC721' AS standard, is_erc721 AS flag FROM collection_metadata
    UNION ALL SELECT collection, 'ERC1155', is_erc1155 FROM collection_metadata
), denied AS (
    SELECT collection, standard FROM flags WHERE NOT flag
    EXCEPT SELECT collection, standard FROM flags WHERE flag
), mentions AS (
    SELECT t.collection, true AS traded, standard AS conflict
    FROM trades t LEFT JOIN denied d ON t.collection = d.collection AND upper(token_type) = standard
    UNION ALL SELECT collection, false, NULL FROM collection_metadata
)
SELECT collection, count(*) FILTER (traded) AS n_trades, count(*) FILTER (NOT traded) AS n_metadata,
       CASE WHEN n_metadata = 0 THEN 'no_metadata' WHEN n_trades = 0 THEN 'never_traded'
            WHEN n_metadata > 1 THEN 'repeated_metadata' ELSE 'ok' END AS status,
       count(conflict) AS n_conflicts
FROM mentions WHERE collection IS NOT NULL GROUP BY collection
"""
