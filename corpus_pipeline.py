"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.llm.frames import store
from tradeprep.llm.jaccard import near_duplicate_groups
from tradeprep.llm.mixing import count_words, mix_sources
from tradeprep.llm.passages import remove_repeated_passages
from tradeprep.llm.pieces import encode_pieces
from tradeprep.llm.queries import (
    SENTENCEPIECE_MODEL,
    TOXICITY_THRESHOLD,
    read_table,
    tokenizer_path,
    build_toxicity_model,
)
from tradeprep.operators.frames import temp_column_name
from tradeprep.operators.skew import skew_join


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Rows sharing an id (including null) are all dropped if any is toxic.
    """
    toxic_docs = (
        build_toxicity_model(spark, sf_dir)
        .score(docs)
        .filter(F.col("score") >= TOXICITY_THRESHOLD)
    )
    return _exclude_docs(docs, toxic_docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group, keeping all rows with the group's smallest id.

    Rows with a null id or no words belong to no group and are kept.
    """
    return _exclude_docs(
        docs, near_duplicate_groups(docs).filter("component_id < doc_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    A document is dropped if this removes all of its words. Documents with no repeated passage are
    unchanged, including those with a null id and those with null or empty text.
    """
    stats_col = temp_column_name()
    has_removed_words = F.col(stats_col)["removed_words"] > 0
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return (
        remove_repeated_passages(docs, output=stats_col)
        .filter(~has_removed_words | (count_words() > 0))
        .withColumn(
            "n_chars",
            F.when(has_removed_words, text_length).otherwise(F.col("n_chars")),
        )
        .drop(stats_col)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by duplicating rows.

    Null is treated as a separate source. Sources with no words are dropped.
    """
    mix_col = temp_column_name()
    return mix_sources(docs, output=mix_col).drop(mix_col)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` per row, treating null text as empty."""
    encoded_df = encode_pieces(docs, tokenizer_path(SENTENCEPIECE_MODEL))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rejected_ids = rejected_docs.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    return skew_join(docs, rejected_ids, ["doc_id"], "left_anti", match_nulls=True)
