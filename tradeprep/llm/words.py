"""Vectorized word tokenization, 64-bit hashing and minimizers for batches of UTF-8 texts."""

from typing import NamedTuple

import numpy as np
import xxhash

from tradeprep.llm.arrays import Ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_LONG_WORD_BYTES = 64


class WordSpans(NamedTuple):
    """Byte spans of words. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def lower_ascii(texts: Ragged) -> Ragged:
    """Convert the ASCII letters in each text to lowercase."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper * np.uint8(32), texts.offsets)


def find_words(texts: Ragged, word_mask: np.ndarray | None = None) -> WordSpans:
    """Find the maximal runs of bytes selected by ``word_mask``, which defaults to non-whitespace."""
    word_mask = ~is_space(texts.values) if word_mask is None else word_mask
    is_start = word_mask.copy()
    is_end = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    is_end[:-1] &= ~word_mask[1:]
    is_nonempty = texts.lengths > 0
    first_byte_idx = texts.offsets[:-1][is_nonempty]
    last_byte_idx = texts.offsets[1:][is_nonempty] - 1
    is_start[first_byte_idx], is_end[last_byte_idx] = (
        word_mask[first_byte_idx],
        word_mask[last_byte_idx],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, texts.offsets)
    )


def hash_words(texts: Ragged) -> Ragged:
    """Hash the whitespace-separated words of each text."""
    spans = find_words(texts)
    return Ragged(hash_spans(texts.values, spans.starts, spans.ends), spans.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    first_chunks = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks + lengths.astype(np.uint64) * GOLDEN_RATIO)
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_idx] - offset
        next_chunks = (
            chunks[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] ^ next_chunks)
        pending_idx = pending_idx[remaining_bytes > 8]
        if not len(pending_idx):
            break
    for span_idx in pending_idx:
        hashes[span_idx] = xxhash.xxh3_64_intdigest(
            data[starts[span_idx] : ends[span_idx]]
        )
    return hashes


def hash_ngrams(word_hashes: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each text, in order. Texts with fewer than ``n`` words yield none."""
    n_windows = max(len(word_hashes.values) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_RATIO
        hashes += word_hashes.values[shift : shift + n_windows]
    is_within_text = (
        np.arange(n, n_windows + n)
        <= np.repeat(word_hashes.offsets[1:], word_hashes.lengths)[:n_windows]
    )
    return Ragged.of_lengths(
        mix64(hashes[is_within_text]), np.maximum(word_hashes.lengths - n + 1, 0)
    )


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window.

    Hashes are compared by their upper 32 bits, and ties go to the leftmost. The result depends only
    on the window's contents, so identical windows select the same minimizer.
    """
    packed_keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        current_size += step
    return (packed_keys & _LOW_32_BITS_MASK).view(np.int64)
