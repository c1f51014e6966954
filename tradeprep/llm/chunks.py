"""Cache the token ids of distinct text chunks to avoid tokenizing them repeatedly."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from tradeprep.llm.arrays import Ragged

_TABLE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 10_000


def get_token_id_dtype(vocab_size: int) -> str:
    """Return little-endian uint16 if it fits every token id, otherwise uint32."""
    return "<u2" if vocab_size <= 1 << 16 else "<u4"


def split_chunks(texts: Ragged, is_start: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split before each text and each byte flagged in ``is_start``; return chunks and per-text offsets."""
    is_start = np.append(is_start, True)
    is_start[texts.offsets] = True
    boundaries = np.flatnonzero(is_start)
    return Ragged(texts.values, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


class ChunkCache:
    """A cache of ``segment_fn`` results. It is cleared when full, which only affects performance."""

    def __init__(
        self,
        segment_fn: Callable[[list[bytes]], Sequence[Sequence[int]]],
        dtype: DTypeLike,
    ) -> None:
        self._segment = segment_fn
        self._dtype = dtype
        self._chunks = self._ids = pa.array([], pa.binary())

    def ids_of(self, chunks: pa.Array) -> Ragged:
        """Return the token ids of each chunk, tokenizing only the cache misses."""
        if self._chunks.nbytes + self._ids.nbytes > _TABLE_BYTES:
            self._chunks = self._ids = pa.array([], pa.binary())
        encoded = chunks.dictionary_encode()
        # Hashing the few requested chunks and scanning the cache is cheaper than the reverse.
        dictionary_indices = (
            pc.index_in(self._chunks, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(encoded.dictionary.take(misses))
        return Ragged.of_binary(
            self._ids.take(cache_indices).take(encoded.indices), self._dtype
        )

    def _add(self, chunks: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            ids = self._segment(chunks.slice(start, _CHUNKS_PER_CALL).to_pylist())
            flat_ids = np.fromiter(chain.from_iterable(ids), self._dtype)
            id_arrays.append(
                Ragged.of_lengths(
                    flat_ids, np.fromiter(map(len, ids), np.int64)
                ).to_binary()
            )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays(id_arrays)
        pa.default_memory_pool().release_unused()
