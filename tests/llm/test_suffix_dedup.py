"""Test suffix deduplication against a brute-force reference, and the loser tree merge against sorting."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    collect_sorted_rows,
    get_sample_dir,
    random_words,
)
from tradeprep.llm import suffix_runs
from tradeprep.llm.queries import repeated_string_digests
from tradeprep.llm.suffix_dedup import remove_repeated_strings


def brute_force_substring_dedup(rows, width=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        results.append((doc_id, len(data), spans, kept_bytes))
    return sorted(results, key=repr)


def make_overlapping_rows():
    rng = random.Random(8)
    base_words = random_words(rng, 200)
    shared_line = " ".join(random_words(rng, 14))
    texts = [" ".join(apply_random_edits(rng, base_words, 12)) for _ in range(8)]
    texts += [
        f"{' '.join(random_words(rng, 9, 3))} {shared_line} {' '.join(random_words(rng, 9, 3))}"
        for _ in range(60)
    ]
    texts += ["".join(rng.choices("a\0", [20, 1], k=400)) for _ in range(10)]
    texts += [
        "ab" * 300,
        "ba" * 40,
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 50,
        "z" * 51,
        "é" * 30,
        "aé" + "é" * 25,
    ]
    texts += [
        " ".join(random_words(rng, 20_000) + base_words),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [(i * 7 - 100, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:9],
        (None, shared_line),
        (-(2**63), "q" * 60),
        (-(2**63), "q" * 70),
        (2**63 - 1, "q" * 55),
    ]


@pytest.mark.parametrize(
    "width, block_bytes, crowded_seed",
    [(50, 1 << 22, 20_000), (50, 9000, 20_000), (50, 9000, 5), (17, 20_000, 30)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, width, block_bytes, crowded_seed
):
    rows = make_overlapping_rows()
    actual_df = remove_repeated_strings(
        make_documents_df(spark, rows), width, block_bytes, crowded_seed
    )
    assert collect_sorted_rows(actual_df) == brute_force_substring_dedup(rows, width)


def test_matches_use_original_text_and_never_span_documents(spark):
    a, b = "abcdefghij" * 3, "0123456789" * 3
    rows = [
        (1, a),
        (2, b),
        (3, a + b),
        (4, "<" + a + b + "!" * 20),
        (5, b + "!" * 20 + ">"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_strings(make_documents_df(spark, rows)).select("doc_id", "kept")
    )
    assert actual[2:] == [(3, (a + b).encode()), (4, b"<" + b"!" * 20), (5, b">")]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, " ".join(random_words(random.Random(0), 30)))]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_strings(make_documents_df(spark, rows))
    ) == brute_force_substring_dedup(rows)


def test_sample_document_digests_match_brute_force(spark):
    sample_dir = get_sample_dir("sf0.001")
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_substring_dedup(
            [(doc["doc_id"], doc["text"]) for doc in docs]
        )
    ]
    assert collect_sorted_rows(repeated_string_digests(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=6), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(runs):
    strings = [string for run in runs for string in sorted(run)]
    matrix = np.array(
        [string + [0] * (6 - len(string)) for string in strings], np.uint8
    )
    lengths = np.array(list(map(len, strings)))
    offsets = np.cumsum([0, *map(len, runs)])
    lcp = suffix_runs.common_prefix_lengths(matrix)
    lcp[offsets[:-1]] = 0
    encoded = suffix_runs.front_code(matrix, lcp, lengths)
    assert (suffix_runs.front_decode(encoded, lcp, lengths, 6) == matrix).all()

    order, merged_lcp = suffix_runs.merge_runs(matrix, lcp, offsets)
    assert sorted(order) == list(range(len(matrix)))
    assert matrix[order].tolist() == sorted(matrix.tolist())
    assert (
        merged_lcp.tolist() == suffix_runs.common_prefix_lengths(matrix[order]).tolist()
    )
