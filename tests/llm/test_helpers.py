"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeprep.llm import chunks
from tradeprep.llm.arrays import Ragged, merge_spans, rebatch
from tradeprep.llm.words import find_words, hash_ngrams, sliding_argmin, hash_words

TEXTS = st.lists(st.text(" \t\n\0aAé", max_size=90).map(str.encode), max_size=8)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_words_match_split_and_hash_without_collisions(texts):
    text_bytes = Ragged.of_binary(pa.array([b"cut off", *texts], pa.binary())[1:])
    spans = find_words(text_bytes)
    words = [
        text_bytes.values[start:end].tobytes()
        for start, end in zip(spans.starts, spans.ends, strict=True)
    ]
    assert words == [word for text in texts for word in text.split()]
    hashes = hash_words(text_bytes)
    assert (
        len(set(zip(words, hashes.values, strict=True)))
        == len(set(words))
        == len(set(hashes.values))
    )
    assert hash_ngrams(hashes, 3).lengths.tolist() == [
        max(len(text.split()) - 2, 0) for text in texts
    ]


def test_long_word_hashes_include_last_byte():
    texts = [b"x" * n + suffix for n in (7, 8, 63, 64, 5000) for suffix in (b"a", b"b")]
    assert len(set(hash_words(Ragged.of_binary(pa.array(texts * 2))).values)) == len(
        texts
    )


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 13))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    actual = sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width)
    assert actual.tolist() == [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]


@no_deadline
@given(st.lists(TEXTS, max_size=4), st.integers(1, 300))
def test_rebatch_preserves_rows_and_order(batches, n_bytes):
    tables = rebatch(
        (pa.record_batch({"text": pa.array(texts, pa.binary())}) for texts in batches),
        "text",
        n_bytes,
    )
    assert [text for table in tables for text in table["text"].to_pylist()] == sum(
        batches, []
    )


def test_adjacent_and_nested_spans_are_merged():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


def test_chunk_is_tokenized_once_until_cache_is_full(monkeypatch):
    cache_misses = []
    cache = chunks.ChunkCache(
        lambda uncached: cache_misses.extend(uncached)
        or [list(chunk) for chunk in uncached],
        "<u2",
    )
    cache.ids_of(pa.array([b"ab", b"c", b"ab"]))
    assert cache.ids_of(pa.array([b"c", b"de", b"ab"])).values.tolist() == list(
        b"cdeab"
    )
    assert cache_misses == [b"ab", b"c", b"de"]
    monkeypatch.setattr(chunks, "_TABLE_BYTES", 1)
    assert cache.ids_of(pa.array([b"de", b"c"])).values.tolist() == list(b"dec")
