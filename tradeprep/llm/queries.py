"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable. Jobs that write files use ``folder`` if given, or the scratch directory otherwise.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.llm.exact_search import exact_top_k, quantize
from tradeprep.llm.frames import store
from tradeprep.llm.jaccard import near_duplicate_groups
from tradeprep.llm.mixing import count_words, mix_sources
from tradeprep.llm.neighbours import TreeIndex
from tradeprep.llm.pieces import round_trip_pieces
from tradeprep.llm.suffix_dedup import remove_repeated_strings
from tradeprep.llm.token_files import read_token_files, write_token_files
from tradeprep.llm.toxicity import ToxicityModel, train_toxicity
from tradeprep.llm.vectors import filter_finite_vectors
from tradeprep.llm.warc import read_archives, write_archives
from tradeprep.operators.scratch import new_scratch_path
from tradeprep.operators.skew import skew_join

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5

_QUERY_STRIDE = 20
_N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = build_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, token count and checksum."""
    folder = folder or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir))
    return read_token_files(spark, folder).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner-product neighbours of every 20th embedding, with quantization step 1/64."""
    vectors = filter_finite_vectors(read_table(spark, data_dir, "embeddings"))
    vectors = vectors.withColumn("vector", quantize("vector", 64))
    return exact_top_k(
        vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0), vectors, _N_NEIGHBOURS
    )


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip documents through SentencePiece and return token counts and hashes of the ids and decoded text."""
    model_file = tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return round_trip_pieces(
        read_table(spark, data_dir, "documents"), model_file
    ).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner-product neighbours of every 20th embedding, at about 0.95 recall."""
    vectors = filter_finite_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % _QUERY_STRIDE == 0)
    index = TreeIndex.build(vectors)
    leaf_visits, recall = index.calibrate(queries, _N_NEIGHBOURS)
    calibration = {
        "leaf_visits": F.lit(leaf_visits),
        "calibrated_recall": F.lit(recall),
    }
    return (
        index.search(queries, _N_NEIGHBOURS, leaf_visits)
        .drop("leaf")
        .withColumns(calibration)
    )


def repeated_string_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and read them back, resolving each revisit record to its original response."""
    folder = folder or new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder)
    payload = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = store(
        read_archives(spark, folder).withColumns(payload).drop("payload", "url")
    )
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload
    ).distinct()
    revisits = skew_join(
        records.filter("record_type = 'revisit'").drop(*payload),
        targets,
        ["refers_to_record"],
        "left",
    )
    resolved_records = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved_records.select("page_id", *payload, "record_type", "refers_to")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id, payload_bytes >= 100 AND first_id < page_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to
FROM payloads
"""


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-sample sources to 80% of the corpus token count, returning one row per document occurrence."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = store(
        docs.select("doc_id", "source", count_words().alias("n_tokens"))
    )
    return mix_sources(token_counts, tokens=F.col("n_tokens")).select(
        "doc_id", "source", "n_tokens", "mix.*"
    )
