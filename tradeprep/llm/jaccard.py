"""Near-duplicate detection by an exact Jaccard similarity join on word shingles, using parity sketches.

A sketch is an array of cells, and each shingle's hash is XORed into one of them. Shingles common to
two sets cancel out, so the number of differing cells is at most the size of the symmetric difference.
Similar sets differ in at most a known number ``d`` of shingles, so one of any ``d + 1`` cells must match.

1. Sets are assigned to size bands, which determine the number of cells. Each set emits its ``d + 1``
   rarest cells in the corpus (prefix filtering), so boilerplate does not generate candidates. Most
   sets have that many unique cells and need no further work.
2. Sets that emit the same cell form a bucket. Buckets with the same leader are merged into a
   candidate group, whose pairs are filtered by the Hamming distance of bit sketches and then verified.
   Pairs that are already connected are skipped, so a cluster of n sets takes about n checks.
3. A candidate group that is too large for one task is split into slices. In a second pass, members
   outside its largest connected component are compared with the members of all other slices.

No step introduces false negatives, and clustering does not enumerate all pairs. Use ``find_similar_pairs``
to list them, or ``link_counts`` to count them per document. Shingles are compared by 64-bit hash.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.llm.arrays import Ragged, concat_ranges, find_run_starts, expand_runs
from tradeprep.llm.blocks import BLOCK_BYTES, Blocks, assign_buckets, read_counts
from tradeprep.llm.frames import (
    ids_and_texts,
    keeps_only_result,
    store,
    with_canonical_id,
)
from tradeprep.llm.words import (
    GOLDEN_RATIO,
    WORD_PATTERN,
    lower_ascii,
    mix64,
    hash_ngrams,
    hash_words,
)
from tradeprep.operators.components import connected_components
from tradeprep.operators.scratch import MeasuredFrame, materialize_with_size
from tradeprep.operators.skew import skew_join

_CELL_OVERPROVISION_FACTOR = Fraction(4, 3)
_SKETCH_BITS_PER_SHINGLE = 4
_MEMBERS_PER_SLICE = 128
_EDGES_SCHEMA = "doc_id long, other long"


class SketchCells(NamedTuple):
    """Cell values with one row per sketch, and the index of the set each sketch was built from."""

    values: Ragged
    sets: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``n_words``-word shingle sets is at least ``threshold``."""

    n_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.n_words < 1 or not Fraction(1, 2) <= self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie between 1/2 and 1"
            )

    def shingle_sets(self, texts: pa.ChunkedArray) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. Short texts with any words are padded to one shingle."""
        words = hash_words(lower_ascii(Ragged.of_binary(texts)))
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(self.n_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        shingles = hash_ngrams(
            Ragged.of_lengths(padded, words.lengths + pad_lengths), self.n_words
        )
        for row in range(shingles.n_rows):
            shingles.row(row).sort()
        distinct_indices = find_run_starts(shingles.values, shingles.owners())
        return Ragged(
            shingles.values[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def allows(self, n_different: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Check whether two sets meet the threshold, given their symmetric difference and summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_different * (denominator + numerator) <= total_sizes * (
            denominator - numerator
        )

    def cells(self, sets: Ragged) -> SketchCells:
        """Sketch each set for its own size band, and for the next if that could contain a match."""
        sizes = sets.lengths
        base_bands = np.frexp(sizes)[1]
        max_bands = np.frexp(sizes + self.most_different(sizes))[1]
        non_empty = np.flatnonzero(sizes)
        cross_band = np.flatnonzero(max_bands > base_bands)
        set_indices = np.concatenate([non_empty, cross_band])
        bands = np.concatenate([base_bands[non_empty], max_bands[cross_band]]).astype(
            np.int64
        )
        widths = (
            self.most_different(1 << bands)
            * _CELL_OVERPROVISION_FACTOR.numerator
            // _CELL_OVERPROVISION_FACTOR.denominator
            + 1
        )

        cell_seeds = concat_ranges(bands << 40, widths).astype(np.uint64)
        cells = Ragged.of_lengths(cell_seeds * GOLDEN_RATIO, widths)
        sizes = sizes[set_indices]
        shingles = sets.values[concat_ranges(sets.offsets[set_indices], sizes)]
        cell_indices = assign_buckets(
            shingles, np.repeat(widths.astype(np.uint64), sizes)
        )
        np.bitwise_xor.at(
            cells.values, np.repeat(cells.offsets[:-1], sizes) + cell_indices, shingles
        )
        return SketchCells(Ragged(mix64(cells.values), cells.offsets), set_indices)


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Words are split on whitespace, with A-Z lowercased. The output has one row per input row. Texts
    that are null or have no words match nothing. Rows with a null id are excluded from matching and
    get null results. Rows that share an id form a single node with the edges of all their texts.
    Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        similarity: Shingle size and Jaccard threshold that define a match.
        block_bytes: Approximate bytes of text a task holds in memory at once.

    Returns:
        A DataFrame with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster.
    """
    texts, n_bytes = _with_representatives(docs)
    id_mapping = store(texts.drop("text"))
    distinct_texts = texts.filter("doc_id = first_id").drop("first_id")
    candidate_cells = store(
        _emit_candidate_cells(
            Blocks.deal(distinct_texts, n_bytes, block_bytes), similarity
        )
    )
    members = _build_candidate_groups(candidate_cells.dropna(subset="cell"))
    components = _cluster_texts(
        distinct_texts,
        members,
        _get_shared_id_edges(id_mapping),
        similarity,
        block_bytes,
    )

    groups = (
        candidate_cells.filter("cell IS NULL")
        .select("doc_id", "variant", "n_shingles")
        .distinct()
    )
    groups = groups.join(components, "doc_id", "left").withColumnRenamed(
        "doc_id", "first_id"
    )
    return skew_join(id_mapping, groups, ["first_id", "variant"], "left").selectExpr(
        "doc_id",
        "IF(doc_id IS NULL, NULL, coalesce(n_shingles, 0)) AS n_shingles",
        "coalesce(component, first_id, doc_id) AS component_id",
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all matching pairs of distinct texts, identifying each text by its smallest ``doc_id``.

    A cluster of n near duplicates has up to n^2 / 2 pairs; ``near_duplicate_groups`` avoids listing them.
    Rows with a null id or no words are excluded, and texts with the same id are not paired.

    Returns:
        A DataFrame with ``doc_id``, ``other_id`` (the greater id) and their ``jaccard`` similarity.
    """
    return _compute_pairs(*_with_representatives(docs), similarity, block_bytes)


@keeps_only_result
def link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count how many other rows each row matches. Exact duplicates are counted without being paired.

    The output has one row per input row, and duplicate rows match each other. Rows with a null id
    or no words have no representative and no matches. Different texts with the same canonical id are
    treated as duplicates of one text that has all of their matches. Other columns are ignored.

    Returns:
        A DataFrame with ``doc_id``, ``representative`` (the text's id in ``find_similar_pairs``) and ``n_links``.
    """
    texts, n_bytes = _with_representatives(docs)
    id_mapping = store(texts.selectExpr("doc_id", "first_id AS representative"))
    duplicate_counts = materialize_with_size(
        id_mapping.dropna().groupBy(F.col("representative").alias("partner")).count()
    )
    pairs = (
        _compute_pairs(texts, n_bytes, similarity, block_bytes)
        .drop("jaccard")
        .distinct()
    )
    directed_edges = store(
        pairs.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (representative, partner)"
        )
    )
    totals = (
        skew_join(directed_edges, duplicate_counts, ["partner"])
        .drop("partner")
        .union(duplicate_counts.rows.selectExpr("partner", "count - 1"))
        .groupBy("representative")
        .agg(F.sum("count").alias("n_links"))
        .filter("n_links > 0")
    )
    return skew_join(id_mapping, totals, ["representative"], "left").fillna(
        {"n_links": 0}
    )


def _with_representatives(docs: DataFrame) -> tuple[DataFrame, int]:
    """Apply ``with_canonical_id``, add a text hash as ``variant``, and null ``first_id`` for ineligible rows."""
    texts, n_bytes = with_canonical_id(ids_and_texts(docs))
    is_eligible = F.col("doc_id").isNotNull() & F.col("text").cast("string").rlike(
        WORD_PATTERN
    )
    columns = {
        "first_id": F.when(is_eligible, F.col("first_id")),
        "variant": F.xxhash64("text"),
    }
    return texts.withColumns(columns), n_bytes


def _compute_pairs(
    texts: DataFrame, n_bytes: int, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    distinct_texts = texts.filter("doc_id = first_id").drop("first_id")
    candidate_cells = _emit_candidate_cells(
        Blocks.deal(distinct_texts, n_bytes, block_bytes), similarity
    )
    members = _build_candidate_groups(store(candidate_cells.dropna(subset="cell")))
    slice_counts = members.groupBy("leader").agg(
        _n_slices(block_bytes).alias("n_slices")
    )
    tiles = (
        skew_join(members, slice_counts, ["leader"])
        .withColumn("slice", F.pmod(F.xxhash64("leader", "doc_id"), "n_slices"))
        .withColumn("met", F.expr("explode(sequence(0L, n_slices - 1))"))
        .selectExpr(
            "leader",
            "doc_id",
            "slice",
            "least(slice, met) AS low",
            "greatest(slice, met) AS high",
        )
        .join(_get_member_texts(members, distinct_texts), "doc_id")
        .groupBy("leader", "low", "high")
    )
    schema = "doc_id long, other_id long, jaccard double"
    return tiles.applyInArrow(
        lambda tile: _find_tile_pairs(tile, similarity), schema
    ).distinct()


def _get_shared_id_edges(id_mapping: DataFrame) -> DataFrame:
    """Return edges connecting the canonical ids of texts that share a ``doc_id``."""
    id_ranges = id_mapping.groupBy("doc_id").agg(
        F.min("first_id").alias("other"), F.max("first_id").alias("last")
    )
    return (
        id_mapping.dropna()
        .join(id_ranges.filter("other < last"), "doc_id")
        .select("first_id", "other")
    )


def _emit_candidate_cells(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    """Emit one row per non-unique cell in each sketch's prefix, plus one row per text with a null cell."""

    def compute_cells(block: pa.Table) -> np.ndarray:
        return similarity.cells(similarity.shingle_sets(block["text"])).values.values

    def select_rarest_cells(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        sets = similarity.shingle_sets(block["text"])
        cells, set_indices = similarity.cells(sets)
        counts = read_counts(cells.values, global_counts)
        sketch_ids = cells.owners()
        n_unique = np.bincount(sketch_ids[counts == 1], minlength=cells.n_rows)
        n_required = similarity.most_different(sets.lengths[set_indices]) + 1 - n_unique

        shared = np.flatnonzero((counts > 1) & (n_required[sketch_ids] > 0))
        shared = shared[
            np.lexsort((cells.values[shared], counts[shared], sketch_ids[shared]))
        ]
        starts = find_run_starts(sketch_ids[shared])
        selected = shared[
            np.arange(len(shared)) - expand_runs(starts, starts, len(shared))
            < n_required[sketch_ids[shared]]
        ]

        row_indices = np.concatenate(
            [set_indices[sketch_ids[selected]], np.arange(sets.n_rows)]
        )
        placeholders = np.zeros(sets.n_rows, np.int64)
        values = np.concatenate([cells.values[selected].view(np.int64), placeholders])
        return pa.table(
            {
                "doc_id": block["doc_id"].take(row_indices),
                "variant": block["variant"].take(row_indices),
                "n_shingles": sets.lengths[row_indices],
                "n_bytes": Ragged.of_binary(block["text"]).lengths[row_indices],
                "cell": pa.array(
                    values, mask=np.arange(len(row_indices)) >= len(selected)
                ),
                "n_unique": np.concatenate(
                    [n_unique[sketch_ids[selected]], placeholders]
                ),
            }
        )

    schema = "doc_id long, variant long, n_shingles long, n_bytes long, cell long, n_unique long"
    return blocks.with_answers(blocks.count(compute_cells), select_rarest_cells, schema)


def _build_candidate_groups(candidate_cells: DataFrame) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``n_bytes``. A bucket's leader is its member with the fewest unique cells."""
    # Any member is a valid leader, so ties can be broken arbitrarily.
    sort_key = F.col("n_unique") * (1 << 32) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << 32)
    )
    buckets = candidate_cells.groupBy("cell").agg(
        F.min_by("doc_id", sort_key).alias("leader"), F.count("*").alias("n")
    )
    members = skew_join(
        candidate_cells.select("cell", "doc_id", "n_bytes"),
        buckets.filter("n > 1").drop("n"),
        ["cell"],
    )
    return store(
        members.groupBy("leader", "doc_id").agg(F.max("n_bytes").alias("n_bytes"))
    )


def _cluster_texts(
    texts: DataFrame,
    members: DataFrame,
    known_edges: DataFrame,
    similarity: SimilarityConfig,
    slice_bytes: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for every text with at least one edge."""
    texts, n_slices = _get_member_texts(members, texts), _n_slices(slice_bytes)
    large_groups = materialize_with_size(
        members.groupBy("leader").agg(n_slices.alias("n_slices")).filter("n_slices > 1")
    )
    member_hash = F.xxhash64("leader", "doc_id")
    sliced = skew_join(members, large_groups, ["leader"], "left").withColumn(
        "slice", F.pmod(member_hash, "n_slices")
    )

    def find_verified_edges(tiles: DataFrame, *keys: str) -> DataFrame:
        tiles = tiles.select(*keys, "doc_id", "component", "asks").join(texts, "doc_id")
        return tiles.groupBy(*keys).applyInArrow(
            lambda tile: _find_tile_spanning_edges(tile, similarity), _EDGES_SCHEMA
        )

    singletons = sliced.withColumns(
        {"component": F.col("doc_id"), "asks": F.lit(None).cast("boolean")}
    )
    edges = store(find_verified_edges(singletons, "leader", "slice").union(known_edges))
    components = _label_components(edges)
    if large_groups.is_empty:
        return components

    large_group_members = sliced.dropna(subset="slice").join(
        components, "doc_id", "left"
    )
    large_group_members = store(
        large_group_members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    unmerged = skew_join(
        large_group_members,
        _find_largest_components(large_group_members),
        ["leader", "component"],
        "left_anti",
    )
    part_counts = materialize_with_size(
        unmerged.groupBy("leader").agg(n_slices.alias("n_parts"))
    )
    if part_counts.is_empty:
        return components
    probes = skew_join(unmerged, part_counts, ["leader"]).withColumns(
        {"part": F.pmod(member_hash, "n_parts"), "asks": F.lit(True)}
    )
    targets = skew_join(large_group_members, part_counts, ["leader"]).withColumn(
        "asks", F.lit(False)
    )
    tiles = probes.withColumn(
        "slice", F.expr("explode(sequence(0L, n_slices - 1))")
    ).unionByName(
        targets.withColumn("part", F.expr("explode(sequence(0L, n_parts - 1))"))
    )
    cross_slice_edges = store(find_verified_edges(tiles, "leader", "slice", "part"))
    return (
        components
        if cross_slice_edges.isEmpty()
        else _label_components(edges.union(cross_slice_edges))
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return store(
        skew_join(texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi")
    )


def _n_slices(slice_bytes: int) -> Column:
    return F.ceil(
        F.greatest(F.sum("n_bytes") / slice_bytes, F.count("*") / _MEMBERS_PER_SLICE)
    )


def _find_largest_components(members: DataFrame) -> MeasuredFrame:
    sizes = members.groupBy("leader", "component").count()
    return materialize_with_size(
        sizes.groupBy("leader").agg(F.max_by("component", "count").alias("component"))
    )


def _label_components(edges: DataFrame) -> DataFrame:
    labels = store(connected_components(edges))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(labels, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "smallest AS component"
    )


def _find_tile_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of a tile's matches, among all rows or between probes (``asks``) and targets."""
    ids = tile["doc_id"].to_numpy()
    probe_flags = tile["asks"].to_pylist()
    verifier = _JaccardVerifier(tile["text"], similarity)
    labels = tile["component"].to_numpy().copy()
    targets = np.flatnonzero([flag is False for flag in probe_flags])
    edges = []
    for row in np.flatnonzero([flag is not False for flag in probe_flags]):
        candidates = targets if probe_flags[row] else np.arange(row)
        for other in verifier.sift(row, candidates[labels[candidates] != labels[row]]):
            if labels[other] != labels[row] and verifier.jaccard_if_linked(row, other):
                edges.append((ids[row], ids[other]))
                labels[labels == labels[row]] = labels[other]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
    )


def _find_tile_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return all matching pairs within one slice or between two slices."""
    ids, slices, low, high = (
        tile[name].to_numpy() for name in ("doc_id", "slice", "low", "high")
    )
    verifier = _JaccardVerifier(tile["text"], similarity)
    pairs = [
        {"doc_id": ids[row], "other_id": ids[other], "jaccard": jaccard}
        for row in range(len(ids))
        for other in verifier.sift(
            row, np.flatnonzero((ids > ids[row]) & (slices + slices[row] == low + high))
        )
        if (jaccard := verifier.jaccard_if_linked(row, other))
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
    )
    return pa.Table.from_pylist(pairs, schema)


class _JaccardVerifier:
    """Verifies a tile's candidate pairs, prefiltering with bit sketches in which each shingle flips one bit."""

    def __init__(self, texts: pa.ChunkedArray, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._sets = sets = similarity.shingle_sets(texts)
        self._sizes = sets.lengths
        sketch_width = (
            _SKETCH_BITS_PER_SHINGLE * len(sets.values) // (64 * sets.n_rows) + 1
        )
        self._sketches = np.zeros((sets.n_rows, sketch_width), np.uint64)
        bit_masks = np.uint64(1) << (sets.values & np.uint64(63))
        np.bitwise_xor.at(
            self._sketches.ravel(),
            sets.owners() * sketch_width + assign_buckets(sets.values, sketch_width),
            bit_masks,
        )

    def sift(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose sketches pass the Hamming distance filter, nearest first."""
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[row]
        ).sum(axis=1, dtype=np.int64)
        may_match = self._similarity.allows(
            distances, self._sizes[candidates] + self._sizes[row]
        )
        return candidates[may_match][np.argsort(distances[may_match])]

    def jaccard_if_linked(self, row: int, other: int) -> float | None:
        """Return the exact Jaccard similarity of two sets if it meets the threshold, otherwise None."""
        total_size = self._sizes[row] + self._sizes[other]
        n_different = len(
            np.setxor1d(self._sets.row(row), self._sets.row(other), assume_unique=True)
        )
        if total_size and self._similarity.allows(n_different, total_size):
            return (total_size - n_different) / (total_size + n_different)
        return None
