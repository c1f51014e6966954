"""SentencePiece encoding and decoding, using a dictionary of the corpus's distinct words to encode.

If no piece crosses a word boundary, a text's token ids are the concatenated ids of its
marker-prefixed words. Each distinct word therefore only needs to be tokenized once:

1. Each block of texts is dictionary-encoded into a list of distinct words and a layout, which holds
   the dictionary index of the word at each position.
2. The word lists are hash-partitioned by word into shards (the ``share`` column). Each task
   tokenizes one shard of the corpus's words and returns the token ids for each list.
3. The tokenized lists are joined to the layouts by block to reassemble the ids in document order.

Each word is shuffled at most once per block, which avoids hot keys, and only the model is broadcast.
Lists and layouts are packed and compressed, as one row per word would be many times the corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from tradeprep.llm.arrays import Ragged, rebatch, find_run_starts
from tradeprep.llm.blocks import assign_buckets
from tradeprep.llm.chunks import ChunkCache, split_chunks, get_token_id_dtype
from tradeprep.llm.frames import ids_and_texts, store
from tradeprep.llm.words import hash_spans
from tradeprep.operators.limits import get_shuffle_partitions
from tradeprep.operators.scratch import new_scratch_path
from tradeprep.sources.files import Folder

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SLICE_BYTES = 1 << 20
_SLICES_PER_BLOCK = 36
_MAX_SHARDS = 4096
_PACKED_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "share": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "content": pa.binary(),
    }
)


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    add_bos: bool = True,
    add_eos: bool = True,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Encode each text, exactly matching the ``sentencepiece`` library with sampling disabled.

    Produces one row per input row, including rows with null or duplicate ids. Null or empty text
    yields only the BOS and EOS ids. Invalid UTF-8 bytes are replaced with U+FFFD. Other columns are
    ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        model_file: Local path to a SentencePiece model.
        add_bos: Whether to prepend the beginning-of-sequence (BOS) id.
        add_eos: Whether to append the end-of-sequence (EOS) id.
        slice_bytes: Approximate bytes of text per layout row; a block has 36 such rows.

    Returns:
        A DataFrame with ``doc_id`` and ``ids``, an array of integer token ids.

    Raises:
        ValueError: The model has pieces that cross word boundaries or adds no marker before the first word.
    """
    model = Path(model_file).read_bytes()
    schema = "doc_id long, ids array<int>"
    return _encode(
        docs,
        model,
        add_bos,
        add_eos,
        slice_bytes,
        lambda ids: {"ids": ids.to_list()},
        schema,
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids with the SentencePiece model, returning null for a null array."""
    decoder = _Decoder(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return decoder.decode(batch.to_numpy(zero_copy_only=False))

    return decode(ids)


def round_trip_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode as in ``encode_pieces``, with BOS and EOS ids, then decode in the same task.

    Returns:
        A DataFrame with ``doc_id``, ``ids`` packed as little-endian uint32, and the ``decoded`` text.
    """
    model = Path(model_file).read_bytes()
    decoder = _Decoder(model)

    def build_columns(ids: Ragged) -> dict[str, pa.Array]:
        return {
            "ids": ids.to_binary(),
            "decoded": decoder.decode(map(ids.row, range(ids.n_rows))),
        }

    return _encode(
        docs,
        model,
        True,
        True,
        _SLICE_BYTES,
        build_columns,
        "doc_id long, ids binary, decoded string",
    )


@dataclass
class _Decoder:
    model: bytes

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def decode(self, rows: Iterable[np.ndarray | None]) -> pa.Array:
        texts = [
            None if row is None else self._processor.decode(row.tolist()) or ""
            for row in rows
        ]
        return pa.array(texts, pa.string())


def _encode(
    docs: DataFrame,
    model: bytes,
    add_bos: bool,
    add_eos: bool,
    slice_bytes: int,
    build_columns: Callable[[Ragged], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    processor = SentencePieceProcessor(model_proto=model)
    _validate_word_boundaries(processor)
    dtype = get_token_id_dtype(processor.vocab_size())
    bos_id = processor.bos_id() if add_bos else None
    eos_id = processor.eos_id() if add_eos else None
    n_shares = min(get_shuffle_partitions(docs.sparkSession), _MAX_SHARDS)

    def assemble_block(layouts: pa.Table, tokenized_words: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        slices = _assemble_token_ids(layouts, tokenized_words, dtype, bos_id, eos_id)
        return pa.Table.from_batches(
            pa.record_batch({"doc_id": keys} | build_columns(ids))
            for keys, ids in slices
        )

    # Blocks depend on input order, so materialize them to ensure retried tasks read the same data.
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession)
    split = partial(_split_blocks, model, n_shares, slice_bytes)
    packed_df = ids_and_texts(docs).mapInArrow(split, from_arrow_schema(_PACKED_SCHEMA))
    tagged_df = packed_df.withColumn(
        "kind", F.expr("IF(share IS NULL, 'layout', 'list')")
    )
    tagged_df.write.partitionBy("kind").parquet(scratch_path)

    def read_partition(kind: str) -> DataFrame:
        return (
            spark.read.schema(tagged_df.schema)
            .parquet(scratch_path)
            .where(F.col("kind") == kind)
            .drop("kind")
        )

    word_lists = read_partition("list").repartitionById(n_shares, "share")
    tokenized_df = store(
        word_lists.mapInArrow(partial(_segment_words, model), packed_df.schema)
    )
    Folder(spark, f"{scratch_path}/kind=list").remove()
    return (
        read_partition("layout")
        .groupBy("block")
        .cogroup(tokenized_df.groupBy("block"))
        .applyInArrow(assemble_block, schema)
    )


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    if (
        processor.normalize("a b")
        != f"{_WORD_BOUNDARY_MARKER}a{_WORD_BOUNDARY_MARKER}b"
    ):
        raise ValueError(
            "the model must put a marker before every word, the first included"
        )
    for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
        if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER):
            raise ValueError(f"the piece {piece!r} crosses from one word to the next")


def _split_blocks(
    model: bytes, n_shares: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into packed blocks. Rows with a non-null ``share`` are word lists; the rest are layout slices."""
    processor = SentencePieceProcessor(model_proto=model)
    slices = (
        (batch["doc_id"].to_pylist(), *_split_marked_words(processor, batch["text"]))
        for batch in rebatch(batches, "text", slice_bytes)
    )
    for block_id, first_slice in enumerate(
        slices, TaskContext.get().partitionId() << 32
    ):
        rows = _pack_block(
            [first_slice, *islice(slices, _SLICES_PER_BLOCK - 1)], n_shares
        )
        # Python workers are reused across tasks, so release the block's memory for other workers to use.
        pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist(
            [row | {"block": block_id} for row in rows], _PACKED_SCHEMA
        )


def _pack_block(
    slices: list[tuple[list, pa.Array, np.ndarray]], n_shares: int
) -> list[dict]:
    dictionary, shard_ids, slice_codes = _dictionary_encode_words(
        [words for _, words, _ in slices], n_shares
    )
    word_lists = [
        {"share": shard_ids[start], **_pack(Ragged.of_binary(dictionary[start:stop]))}
        for start, stop in pairwise([*find_run_starts(shard_ids), len(shard_ids)])
    ]
    return word_lists + [
        {"doc_ids": doc_ids, **_pack(Ragged(codes, offsets))}
        for (doc_ids, _, offsets), codes in zip(slices, slice_codes, strict=True)
    ]


def _split_marked_words(
    processor: SentencePieceProcessor, texts: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray]:
    """Normalize texts, replace word boundary markers with spaces, and split before each run of spaces."""
    normalized = [
        processor.normalize(text.decode(errors="replace"))
        .replace(_WORD_BOUNDARY_MARKER, " ")
        .encode()
        for text in texts.to_pylist()
    ]
    text_bytes = Ragged.of_binary(pa.array(normalized, pa.binary()))
    is_word_start = text_bytes.values == 0x20
    is_word_start[1:] &= text_bytes.values[:-1] != 0x20
    words, offsets = split_chunks(text_bytes, is_word_start)
    return words.dictionary_encode(), offsets


def _dictionary_encode_words(
    slices: list[pa.Array], n_shares: int
) -> tuple[pa.Array, np.ndarray, Iterator[np.ndarray]]:
    """Return distinct words sorted by shard and descending frequency, their shard ids, and each slice's codes."""
    encoded = pa.concat_arrays(
        [words.dictionary for words in slices]
    ).dictionary_encode()
    pa.default_memory_pool().release_unused()
    dictionary = encoded.dictionary
    word_bytes = Ragged.of_binary(encoded.dictionary)
    index_maps = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(words.dictionary) for words in slices[:-1]]),
    )
    counts = np.zeros(len(dictionary), np.int64)
    for words, index_map in zip(slices, index_maps, strict=True):
        counts[index_map] += np.bincount(words.indices.to_numpy())
    shard_ids = assign_buckets(
        hash_spans(word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]),
        n_shares,
    )
    # Break frequency ties alphabetically, since similar adjacent words compress well.
    order = pc.sort_indices(dictionary).to_numpy()
    order = order[np.lexsort((-counts[order], shard_ids[order]))]
    codes = np.empty(len(dictionary), np.uint32)
    codes[order[_interleave(np.bincount(shard_ids))]] = np.arange(len(dictionary))
    slice_codes = (
        codes[index_map][words.indices.to_numpy()]
        for words, index_map in zip(slices, index_maps, strict=True)
    )
    return dictionary.take(order), shard_ids[order], slice_codes


def _interleave(list_sizes: np.ndarray) -> np.ndarray:
    """Return a round-robin order over the lists, so frequent words get small codes that compress well."""
    list_starts = np.cumsum(list_sizes) - list_sizes
    return np.argsort(
        np.arange(list_sizes.sum()) - np.repeat(list_starts, list_sizes), kind="stable"
    )


def _segment_words(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    marker_only_ids = [processor.piece_to_id(_WORD_BOUNDARY_MARKER)]

    def tokenize(words: list[bytes]) -> list[list[int]]:
        # Strip the leading marker; the model adds it back unless the remaining text is empty.
        encoded = processor.encode([word[1:] for word in words], num_threads=1)
        return [ids or marker_only_ids for ids in encoded]

    cache = ChunkCache(tokenize, get_token_id_dtype(processor.vocab_size()))
    for batch in rebatch(batches, "content", 1 << 20):
        rows = batch.to_pylist()
        word_lists = [_unpack(row, "u1").to_binary() for row in rows]
        ids = cache.ids_of(pa.concat_arrays(word_lists))
        for row, (start, stop) in zip(
            rows, pairwise(np.cumsum([0, *map(len, word_lists)])), strict=True
        ):
            offsets = ids.offsets[start : stop + 1]
            row.update(_pack(Ragged(ids.values[offsets[0] : offsets[-1]], offsets)))
        yield pa.RecordBatch.from_pylist(rows, _PACKED_SCHEMA)


def _assemble_token_ids(
    layouts: pa.Table,
    tokenized_words: pa.Table,
    dtype: str,
    bos_id: int | None,
    eos_id: int | None,
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield the document ids and reassembled token ids for each slice of a block."""
    token_lists = [
        _unpack(row, dtype).to_binary()
        for row in tokenized_words.sort_by("share").to_pylist()
    ]
    tokens_by_code = pa.chunked_array(token_lists, pa.binary()).combine_chunks()
    tokens_by_code = tokens_by_code.take(
        _interleave(np.fromiter(map(len, token_lists), np.int64))
    )
    for row in layouts.to_pylist():
        layout = _unpack(row, "<u4")
        word_tokens = Ragged.of_binary(tokens_by_code.take(layout.values), dtype)
        ids = word_tokens.values.astype("<i4")
        offsets = word_tokens.offsets[layout.offsets]
        for special_id, boundaries in ((bos_id, slice(-1)), (eos_id, slice(1, None))):
            if special_id is not None:
                ids = np.insert(ids, offsets[boundaries], special_id)
                offsets = offsets + np.arange(len(offsets))
        yield pa.array(row["doc_ids"], pa.int64()), Ragged(ids, offsets)


def _pack(rows: Ragged) -> dict[str, bytes]:
    return {
        "lengths": _compress(rows.lengths.astype("<u4")),
        "content": _compress(rows.values),
    }


def _unpack(row: dict, dtype: str) -> Ragged:
    return Ragged.of_lengths(
        _decompress(row["content"], dtype), _decompress(row["lengths"], "<u4")
    )


def _compress(values: np.ndarray) -> bytes:
    """Compress an integer array with Zstandard.

    Types of 32 bits or more mostly hold small values, so they are varint-encoded first. The bytes
    are grouped by significance: the lowest seven bits of every value, then the next seven, and so on.
    """
    if values.itemsize < 4:
        return zstandard.compress(values.tobytes())
    compressor = zstandard.ZstdCompressor(1).compressobj()
    parts = [len(values).to_bytes(4)]
    while len(values):
        has_more = values > 127
        varint_bytes = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        parts += [
            compressor.compress(varint_bytes),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
        values = values[has_more] >> 7
    return b"".join([*parts, compressor.flush()])


def _decompress(packed: bytes, dtype: str) -> np.ndarray:
    if np.dtype(dtype).itemsize < 4:
        return np.frombuffer(zstandard.decompress(packed), dtype)
    remaining = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed[4:]), np.uint8
    )
    values = np.zeros(int.from_bytes(packed[:4]), dtype)
    pending_indices, shift = np.arange(len(values)), 0
    while len(pending_indices):
        varint_bytes, remaining = np.split(remaining, [len(pending_indices)])
        values[pending_indices] |= (varint_bytes & 127).astype(dtype) << shift
        pending_indices = pending_indices[varint_bytes > 127]
        shift = shift + 7
    return values
