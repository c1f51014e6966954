"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    get_sample_dir,
    random_words,
)
from tradeprep.llm.jaccard import (
    SimilarityConfig,
    link_counts,
    near_duplicate_groups,
    find_similar_pairs,
)
from tradeprep.llm.queries import near_duplicates


def shingles(text, n_words=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words, 0) + 1)
    } - {()}


def brute_force_duplicate_groups(rows, n_words=5, threshold=Fraction(4, 5)):
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
            for doc_id, _ in rows
        ),
        key=repr,
    )


def make_near_threshold_rows():
    rng = random.Random(6)
    texts = []
    for size in (1, 4, 8, 12, 28, 32, 52, 60, 64, 104, 124, 128, 416):
        words = random_words(rng, size + size // 4 + 5)
        texts += [words[: size + 4], words[:-1]]
        words = random_words(rng, size + size // 4 + 5)
        texts += [words[: size + 4], words]
    cluster_base, shared_prefix, chain_doc = (
        random_words(rng, 150),
        random_words(rng, 100),
        random_words(rng, 120),
    )
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(90)
    ]
    texts += [
        shared_prefix + random_words(rng, rng.randrange(5, 40)) for _ in range(60)
    ]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(30)]
    long_doc = random_words(rng, 30_000)
    texts = [
        " ".join(text)
        for text in (*texts, long_doc, apply_random_edits(rng, long_doc, 300))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\n\tTWO ",
        "É",
        "é",
        "la " * 50,
        "la " * 5,
        "la " * 4,
    ]
    rng.shuffle(texts)
    rows = [(i * 3 - 50, text) for i, text in enumerate(texts)]
    return rows + rows[:5]


@pytest.mark.parametrize("block_bytes", [1 << 22, 12_000], ids=["whole", "sliced"])
def test_duplicate_groups_match_brute_force(spark, block_bytes):
    rows = make_near_threshold_rows()
    assert collect_sorted_rows(
        near_duplicate_groups(make_documents_df(spark, rows), block_bytes=block_bytes)
    ) == brute_force_duplicate_groups(rows)


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    rows = make_near_threshold_rows()
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    expected = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(
            sorted((doc_id, shingles(text)) for text, doc_id in min_id_by_text.items()),
            2,
        )
        if left & right and 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert collect_sorted_rows(
        find_similar_pairs(make_documents_df(spark, rows), block_bytes=20_000)
    ) == sorted(expected, key=repr)


def test_link_counts_match_brute_force(spark):
    rows = make_near_threshold_rows()
    rows += [(5000 + i, text) for i, (_, text) in enumerate(rows[:40] * 2)]
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
        if shingles(text)
    }
    n_links = [0] * len(rows)
    for (a, left), (b, right) in combinations(
        enumerate(shingles(text) for _, text in rows), 2
    ):
        if left & right and 5 * len(left & right) >= 4 * len(left | right):
            n_links[a] += 1
            n_links[b] += 1
    expected = [
        (doc_id, min_id_by_text.get(text), count)
        for (doc_id, text), count in zip(rows, n_links, strict=True)
    ]
    result_df = link_counts(make_documents_df(spark, [*rows, (None, "one")]))
    assert collect_sorted_rows(result_df) == sorted(
        [*expected, (None, None, 0)], key=repr
    )


def test_texts_sharing_an_id_count_as_duplicates(spark):
    rows = [(1, "a b"), (1, "c d"), (2, "C D"), (3, "e")]
    assert collect_sorted_rows(link_counts(make_documents_df(spark, rows))) == [
        (1, 1, 2),
        (1, 1, 2),
        (2, 2, 2),
        (3, 3, 0),
    ]


def test_custom_similarity_config_without_broadcast(spark, large_scale):
    rows = make_near_threshold_rows()[:120]
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(3, Fraction(1, 2))
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicate_groups(
        rows, 3, Fraction(1, 2)
    )


def test_null_ids_are_ungrouped_and_duplicate_ids_share_a_node(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (2, "c d"),
        (3, "a b"),
        (3, "c d"),
        (4, None),
        (5, ""),
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(make_documents_df(spark, rows))
    ) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 1),
        (3, 1, 1),
        (4, 0, 4),
        (5, 0, 5),
        (None, None, None),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert link_counts(make_documents_df(spark, [])).isEmpty()


def test_duplicate_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    assert collect_sorted_rows(
        near_duplicates(spark, data_dir)
    ) == brute_force_duplicate_groups([(doc["doc_id"], doc["text"]) for doc in docs])
