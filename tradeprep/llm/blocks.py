"""Count fingerprints across a corpus and join the counts back to blocks of texts.

A corpus has about one fingerprint per two words, and nearly all are unique, so one row per
fingerprint would be several times the corpus size. Instead, texts are hash-partitioned into blocks.
Each block emits its distinct fingerprints as one packed row per bucket, and each bucket returns the
global counts for every row in the same order. This pre-aggregation also limits skew: even a
fingerprint found in a third of all texts is shuffled only once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.llm.arrays import Ragged, find_run_starts
from tradeprep.operators.limits import get_shuffle_partitions

BLOCK_BYTES = 4 << 20

_BUCKETS_PER_TASK = 4
_BLOCKS_PER_BUCKET = 8
# Counts are quantized to one byte: exact up to 128, then rounded up to the next level.
_COUNT_LEVELS = np.concatenate([np.arange(128), 128 * 1.2 ** np.arange(128)]).astype(
    np.int64
)


@dataclass(frozen=True)
class Blocks:
    """Rows with ``doc_id``, ``text`` and a ``block`` id in the range ``[0, n_blocks)``."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def deal(
        cls, texts: DataFrame, n_bytes: int, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        """Assign blocks by the hash of ``doc_id``, so the assignment is stable across task retries."""
        n_blocks = max(1, math.ceil(n_bytes / block_bytes))
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
        return cls(texts.withColumn("block", block_id), n_blocks)

    def count(self, fingerprint_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count 64-bit fingerprints across all blocks. Decode a block's results with ``read_counts``."""
        # Fewer buckets pack more into each row, but there must be enough to keep all tasks busy.
        target_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(
            self.rows.sparkSession
        )
        n_buckets = max(
            min(self.n_blocks, target_buckets), self.n_blocks // _BLOCKS_PER_BUCKET
        )

        def count_block_fingerprints(block: pa.Table) -> pa.Table:
            distinct, counts = np.unique(fingerprint_fn(block), return_counts=True)
            buckets = assign_buckets(distinct, n_buckets)
            offsets = np.append(find_run_starts(buckets), len(buckets))
            return pa.table(
                {
                    "sender": np.full(len(offsets) - 1, block["block"][0].as_py()),
                    "bucket": buckets[offsets[:-1]],
                    "fingerprints": Ragged(
                        distinct.astype(np.uint32), offsets
                    ).to_binary(),
                    "counts": Ragged(_quantize_counts(counts), offsets).to_binary(),
                }
            )

        return (
            self.rows.groupBy("block")
            .applyInArrow(
                count_block_fingerprints,
                "sender long, bucket long, fingerprints binary, counts binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                _count_bucket_fingerprints, "sender long, bucket long, counts binary"
            )
        )

    def with_answers(
        self,
        results: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's rows with the ``results`` whose ``sender`` matches, and apply ``func``."""
        block_rows = self.rows.toDF(*self.rows.columns)
        return (
            block_rows.groupBy("block")
            .cogroup(results.groupBy("sender"))
            .applyInArrow(func, schema)
        )


def read_counts(fingerprints: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each fingerprint in a block.

    Quantization and hash collisions can overestimate a count but never underestimate it, so a count
    of 1 guarantees uniqueness. All blocks receive the same count for a given fingerprint.
    """
    _, inverse = np.unique(fingerprints, return_inverse=True)
    return _COUNT_LEVELS[
        Ragged.of_binary(global_counts.sort_by("bucket")["counts"]).values[inverse]
    ]


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket using its upper 32 bits. The mapping preserves sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _count_bucket_fingerprints(asked: pa.Table) -> pa.Table:
    fingerprints = Ragged.of_binary(asked["fingerprints"], np.uint32)
    _, inverse = np.unique(fingerprints.values, return_inverse=True)
    totals = np.bincount(
        inverse, _COUNT_LEVELS[Ragged.of_binary(asked["counts"]).values]
    )
    counts = Ragged(_quantize_counts(totals)[inverse], fingerprints.offsets)
    return asked.select(["sender", "bucket"]).append_column(
        "counts", counts.to_binary()
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_COUNT_LEVELS[:-1], counts).astype(np.uint8)
