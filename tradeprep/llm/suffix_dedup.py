"""Exact substring deduplication using a distributed merge sort of suffixes.

Sorting every suffix would shuffle fifty times the corpus size. Instead, each window of ``width``
bytes selects an *anchor*: the position of its minimum-hash seed (its minimizer), where a seed is
about half a window long. Equal windows select the same relative position, so only the suffixes that
start at anchors need sorting, each with a few bytes of left context. Suffixes whose seed is unique
in the corpus are skipped.

1. Each block of texts sorts its candidate suffixes, resolves duplicates within the block, and sends
   a front-coded run to each bucket. Suffixes are partitioned by seed hash.
2. Each bucket merges its runs with a loser tree, producing its part of the suffix array and the
   longest common prefix (LCP) array. These are used to group equal windows, one offset at a time.
3. The duplicate spans are sent back to their source blocks, which remove them.

A very frequent seed would skew its bucket, so its windows are sorted as individual suffixes and
partitioned by a hash of the whole window. Hashes are only used for selection and partitioning;
matches always compare the actual bytes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.llm import suffix_runs
from tradeprep.llm.arrays import (
    Ragged,
    merge_spans,
    concat_ranges,
    find_run_starts,
    expand_runs,
)
from tradeprep.llm.blocks import BLOCK_BYTES, Blocks, assign_buckets, read_counts
from tradeprep.llm.frames import ids_and_texts, with_canonical_id
from tradeprep.llm.words import (
    GOLDEN_RATIO,
    sliding_uint64,
    hash_spans,
    mix64,
    sliding_argmin,
)

_WINDOW_BATCH_SIZE = 1 << 15
_RUNS_SCHEMA = """sender long, bucket long, shared binary, lengths binary, tails binary,
    reaches binary, befores binary, doc_ids binary, places binary, settled binary"""
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Suffixes(NamedTuple):
    """Suffix positions in a block. Each covers the windows that start at ``firsts`` through ``lasts``."""

    places: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    hashes: np.ndarray

    def take(self, rows: np.ndarray) -> "_Suffixes":
        return _Suffixes(*(column[rows] for column in self))


def remove_repeated_strings(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = BLOCK_BYTES,
    skew_threshold: int = 20_000,
) -> DataFrame:
    """Remove every ``width``-byte substring that also occurs in a document with a smaller id.

    Texts are treated as UTF-8 bytes, and matches are found in the original input, before any removal.
    The output has one row per input row. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching and kept
    intact. Other columns are ignored.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        width: Minimum match length, from 16 to 255 bytes.
        block_bytes: Approximate amount of text a task holds in memory at once.
        skew_threshold: Seeds that occur more often than this have their windows spread across
            buckets. Does not affect the result.

    Returns:
        ``doc_id``; ``n_bytes``; ``spans``, the maximal removed byte ranges as ``start`` and exclusive
        ``end``; and the ``kept`` bytes, which may start or end in the middle of a character.
    """
    if not 16 <= width <= 255:
        raise ValueError("width must lie between 16 and 255")
    texts, n_bytes = with_canonical_id(ids_and_texts(docs))
    length = F.octet_length("text").cast("long")
    is_eligible = F.col("doc_id").isNotNull() & (length >= width)
    is_duplicate = is_eligible & (F.col("first_id") < F.col("doc_id"))
    blocks = Blocks.deal(
        texts.filter(is_eligible & ~is_duplicate).drop("first_id"), n_bytes, block_bytes
    )
    n_buckets = blocks.n_blocks

    seed_counts = blocks.count(
        lambda block: _find_anchors(_sort_block(block)[1], width).hashes
    )
    runs = blocks.with_answers(
        seed_counts,
        lambda block, counts: _build_sorted_runs(
            block, counts, width, n_buckets, skew_threshold
        ),
        _RUNS_SCHEMA,
    )
    merge = partial(_merge_bucket, width)
    spans = runs.groupBy("bucket").applyInArrow(
        lambda bucket: merge(bucket), "sender long, spans binary"
    )

    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), length.alias("end"))
    )
    resolved_docs = texts.filter(~is_eligible | is_duplicate).select(
        "doc_id",
        length,
        F.when(is_duplicate, full_span).otherwise(F.array()),
        F.when(is_duplicate, F.lit(b"")).otherwise(F.col("text")),
    )
    return blocks.with_answers(spans, _remove_spans, _RESULT_SCHEMA).union(
        resolved_docs
    )


def _sort_block(block: pa.Table) -> tuple[np.ndarray, Ragged]:
    """Return a block's ids and texts, sorted so that every stage sees the same order."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), Ragged.of_binary(block["text"])


def _find_anchors(texts: Ragged, width: int) -> _Suffixes:
    seed_bytes = width // 16 * 8
    n_seeds = width - seed_bytes + 1
    uint64_view = sliding_uint64(texts.values)
    n_windows = len(texts.values) - width + 1
    anchor_batches = []
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, n_windows - start) + n_seeds - 1
        words = uint64_view[start : start + count + seed_bytes - 8] * GOLDEN_RATIO
        words ^= words >> np.uint64(32)
        seeds = np.zeros(count, np.uint64)
        for shift in range(0, seed_bytes, 8):
            seeds += words[shift : shift + count]
            seeds *= GOLDEN_RATIO
        minimizers = sliding_argmin(seeds, n_seeds)
        firsts = find_run_starts(minimizers)
        lasts = np.append(firsts[1:], len(minimizers)) - 1
        anchor_batches.append(
            (
                minimizers[firsts] + start,
                firsts + start,
                lasts + start,
                mix64(seeds[minimizers[firsts]]),
            )
        )
    positions, firsts, lasts, hashes = map(
        np.concatenate, zip(*anchor_batches, strict=True)
    )
    next_doc = np.searchsorted(texts.offsets, positions, "right")
    firsts = np.maximum(firsts, texts.offsets[next_doc - 1])
    lasts = np.minimum(lasts, texts.offsets[next_doc] - width)
    return _Suffixes(positions, firsts, lasts, hashes).take(firsts <= lasts)


def _select_candidate_suffixes(
    texts: Ragged, answers: pa.Table, width: int, skew_threshold: int
) -> _Suffixes:
    anchors = _find_anchors(texts, width)
    counts = read_counts(anchors.hashes, answers)
    regular = anchors.take((counts > 1) & (counts <= skew_threshold))
    skewed = anchors.take(counts > skew_threshold)
    windows = concat_ranges(skewed.firsts, skewed.lasts - skewed.firsts + 1)
    window_suffixes = _Suffixes(
        windows, windows, windows, hash_spans(texts.values, windows, windows + width)
    )
    suffixes = _Suffixes(
        *map(np.concatenate, zip(regular, window_suffixes, strict=True))
    )
    return suffixes.take(np.argsort(suffixes.places, kind="stable"))


def _build_sorted_runs(
    block: pa.Table, answers: pa.Table, width: int, n_buckets: int, skew_threshold: int
) -> pa.Table:
    ids, texts = _sort_block(block)
    positions, firsts, lasts, hashes = _select_candidate_suffixes(
        texts, answers, width, skew_threshold
    )
    lengths = lasts + width - positions
    left_lengths = positions - firsts
    suffixes = _to_padded_byte_matrix(texts.values, positions, lengths, width)
    left_contexts = _to_padded_byte_matrix(
        texts.values[::-1],
        len(texts.values) - positions,
        left_lengths,
        left_lengths.max(initial=1),
    )
    buckets = assign_buckets(hashes, n_buckets)
    sizes = np.column_stack([lengths, left_lengths]).astype(np.uint8)
    keys = np.hstack(
        [
            buckets.astype(">u4").view(np.uint8).reshape(-1, 4),
            suffixes,
            left_contexts,
            sizes,
        ]
    )

    # Among suffixes with identical keys, those from later documents are guaranteed duplicates.
    order = suffix_runs.argsort_rows(keys)
    doc_ids = ids[np.searchsorted(texts.offsets, positions[order], "right") - 1]
    group_starts = np.flatnonzero(
        suffix_runs.common_prefix_lengths(keys[order]) < keys.shape[1]
    )
    is_pending = doc_ids == expand_runs(doc_ids[group_starts], group_starts, len(order))
    pending = order[is_pending]
    duplicates = order[~is_pending]

    run_starts = find_run_starts(buckets[pending])
    run_offsets = np.append(run_starts, len(pending))
    suffixes = suffixes[pending]
    lengths = lengths[pending]
    left_lengths = left_lengths[pending]
    lcp = suffix_runs.common_prefix_lengths(suffixes)
    lcp[run_starts] = 0
    tails = Ragged.of_lengths(
        suffix_runs.front_code(suffixes, lcp, lengths), np.maximum(lengths - lcp, 0)
    )
    left_contexts = Ragged.of_lengths(
        suffix_runs.front_code(
            left_contexts[pending], np.zeros_like(lcp), left_lengths
        ),
        left_lengths,
    )
    duplicate_offsets = np.append(
        np.searchsorted(buckets[duplicates], buckets[pending[run_starts]]),
        len(duplicates),
    )
    packed = {
        "shared": Ragged(lcp.astype(np.uint8), run_offsets),
        "lengths": Ragged(lengths.astype(np.uint8), run_offsets),
        "tails": Ragged(tails.values, tails.offsets[run_offsets]),
        "reaches": Ragged(left_lengths.astype(np.uint8), run_offsets),
        "befores": Ragged(left_contexts.values, left_contexts.offsets[run_offsets]),
        "doc_ids": Ragged(doc_ids[is_pending], run_offsets),
        "places": Ragged(positions[pending].astype(np.uint32), run_offsets),
        "settled": Ragged(
            _pack_spans(firsts[duplicates], lasts[duplicates] + width),
            duplicate_offsets,
        ),
    }
    routing_keys = {
        "sender": np.full(len(run_starts), block["block"][0].as_py()),
        "bucket": buckets[pending[run_starts]],
    }
    return pa.table(
        routing_keys | {name: column.to_binary() for name, column in packed.items()}
    )


def _to_padded_byte_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return rows * (np.arange(width, dtype=np.uint8) < lengths.astype(np.uint8)[:, None])


def _pack_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts << 32 | ends - starts


def _merge_bucket(width: int, runs: pa.Table) -> pa.Table:
    """Merge a bucket's runs and return the duplicate spans, keyed by source block."""
    lcp, offsets = Ragged.of_binary(runs["shared"])
    lengths, left_lengths, tails, left_contexts = (
        Ragged.of_binary(runs[name]).values
        for name in ("lengths", "reaches", "tails", "befores")
    )
    suffixes = suffix_runs.front_decode(tails, lcp, lengths, width)
    left_contexts = suffix_runs.front_decode(
        left_contexts, np.zeros_like(lcp), left_lengths, left_lengths.max(initial=1)
    )
    doc_ids = Ragged.of_binary(runs["doc_ids"], np.int64).values
    order, merged_lcp = suffix_runs.merge_runs(suffixes, lcp, offsets)

    min_offsets, max_offsets = np.empty((2, len(order)), np.int64)
    min_offsets[order], max_offsets[order] = _find_repeated_offsets(
        merged_lcp,
        left_contexts[order],
        width - lengths[order],
        left_lengths[order],
        doc_ids[order],
        width,
    )
    # Every window of a suffix contains its anchor, so the duplicate windows form one contiguous span.
    matches = np.flatnonzero(max_offsets >= 0)
    positions = (
        Ragged.of_binary(runs["places"], np.uint32).values[matches].astype(np.int64)
    )
    spans = _pack_spans(
        positions - max_offsets[matches], positions - min_offsets[matches] + width
    )
    merged = pa.table(
        {
            "sender": runs["sender"],
            "spans": Ragged(spans, np.searchsorted(matches, offsets)).to_binary(),
        }
    )
    return pa.concat_tables(
        [merged, pa.table({"sender": runs["sender"], "spans": runs["settled"]})]
    )


def _find_repeated_offsets(
    lcp: np.ndarray,
    left_contexts: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum offset before each sorted suffix at which a duplicate window starts.

    Windows that start ``offset`` bytes before two suffixes are equal if the suffixes share their
    first ``width - offset`` bytes and the preceding ``offset`` bytes also match.
    """
    left_order = suffix_runs.argsort_rows(left_contexts)
    left_lcp = suffix_runs.common_prefix_lengths(left_contexts[left_order])
    left_ranks = np.argsort(left_order)
    min_offsets = np.full(len(lcp), width)
    max_offsets = np.full(len(lcp), -1)
    for offset in range(int(upper_bounds.max()) + 1):
        rows = np.flatnonzero((lower_bounds <= offset) & (offset <= upper_bounds))
        group_keys = np.cumsum(lcp < width - offset)[rows] << 32
        group_keys |= np.cumsum(left_lcp < offset)[left_ranks[rows]]
        group_order = np.argsort(group_keys)
        rows = rows[group_order]
        starts = find_run_starts(group_keys[group_order])
        ids = doc_ids[rows]
        duplicates = rows[
            ids > expand_runs(np.minimum.reduceat(ids, starts), starts, len(rows))
        ]
        min_offsets[duplicates], max_offsets[duplicates] = (
            np.minimum(min_offsets[duplicates], offset),
            offset,
        )
    return min_offsets, max_offsets


def _remove_spans(block: pa.Table, answers: pa.Table) -> pa.Table:
    ids, texts = _sort_block(block)
    packed = Ragged.of_binary(answers["spans"], np.int64).values
    starts, lengths = packed >> 32, packed % 2**32
    # Add a one-byte gap after each text so that spans from adjacent texts are not merged.
    starts = starts + np.searchsorted(texts.offsets, starts, "right") - 1
    starts, ends = merge_spans(starts, starts + lengths)
    padded_offsets = texts.offsets + np.arange(len(texts.offsets))
    doc_idx = np.searchsorted(padded_offsets, starts, "right") - 1

    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(starts - doc_idx, ends - starts)] = False
    n_kept = texts.lengths - np.bincount(doc_idx, ends - starts, texts.n_rows).astype(
        np.int64
    )
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[doc_idx], ends - padded_offsets[doc_idx]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": texts.lengths,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, padded_offsets).astype(np.int32), spans
            ),
            "kept": Ragged.of_lengths(texts.values[keep_mask], n_kept).to_binary(),
        }
    )
