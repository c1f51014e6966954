"""Small test corpora. All words, insults and addresses are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n ",
    "one",
    "trailing space ",
    "  two  spaces   three\n\n lines\r\n\tand tabs" + " " * 40 + "end",
    "naïve café, 日本語のテキスト 🙂 Привет мир   x   y\u0085 　z",
    "a\0b \0 ▁marked ▁▁word▁",
    "it's <|endoftext|> <s> we'll,see...  1,000.5 'tis \x1c \x1f!",
    "x" * 5000,
]
# Column names that the operators use internally and that may also appear in a caller's table.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "cell",
    "component",
    "count",
    "digest",
    "end",
    "epoch",
    "first_id",
    "is_toxic",
    "key",
    "leaf",
    "n_bytes",
    "position",
    "rank",
    "score",
    "seed",
    "shard",
    "start",
    "tokens",
    "variant",
    "weight",
)


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def random_words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        idx = rng.randrange(len(edited))
        edited[idx : idx + 1] = rng.choice(
            [[], random_words(rng, 1), [edited[idx], *random_words(rng, 1)]]
        )
    return edited


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)
