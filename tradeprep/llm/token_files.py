"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard has three little-endian files:

- ``<stem>.bin``: the concatenated token ids of its documents, as uint16 if they fit, otherwise uint32;
- ``<stem>.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``<stem>.docs``: an int64 id for each document, followed by a byte that is 1 if the id is null.

The Parquet table ``manifest`` lists the shards. Its ``token_base`` and ``doc_base`` are prefix sums
over the preceding shards, so tasks can write in parallel without coordination.
"""

import json
import math
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeprep.llm import files
from tradeprep.llm.arrays import Ragged, rebatch, find_run_starts
from tradeprep.llm.chunks import ChunkCache, split_chunks, get_token_id_dtype
from tradeprep.llm.frames import ids_and_texts, store
from tradeprep.llm.words import is_space

_DOC_RECORD = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 20
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = 160 << 20,
) -> DataFrame:
    """Tokenize every text without special tokens, append ``end_id`` and write the shards.

    A null or empty text is encoded as just ``end_id``. All rows are written, including duplicates.
    Null ids sort first, and rows with the same id are ordered by text. Other columns are ignored.
    Empty input produces an empty manifest.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        folder: A new output folder accessible to all executors.
        tokenizer_file: Path on the driver to the JSON file of a ``tokenizers`` tokenizer.
        end_id: End-of-document token id.
        shard_bytes: Approximate amount of text per shard. There is at least one shard per core.

    Returns:
        The manifest, with one row per shard.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = get_token_id_dtype(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    folder = files.validate_output_folder(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rebatch(batches, "text", _ENCODE_BATCH_BYTES)
        if (first := next(tables, None)) is not None:
            encoder = _Encoder(tokenizer_json, dtype, end_id)
            yield pa.RecordBatch.from_pylist(
                [_write_shard(chain([first], tables), encoder, folder)]
            )

    texts = ids_and_texts(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    shards = store(
        texts.repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_shard, "stem string, dtype string, n_docs long, n_tokens long"
        )
    )
    preceding_shards = Window.orderBy("stem").rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = {
        "doc_base": F.coalesce(F.sum("n_docs").over(preceding_shards), F.lit(0)),
        "token_base": F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)),
    }
    return files.write_manifest(shards.withColumns(base_offsets), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read tokenized documents from memory-mapped shards.

    Returns:
        ``doc_id``; ``start``, the total number of tokens in all preceding documents; and ``ids``,
        the document's token ids as little-endian unsigned 32-bit integers.
    """
    folder, manifest = files.read_manifest(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(folder, shard)

    return manifest.mapInArrow(read_shards, "doc_id long, start long, ids binary")


class _Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str, dtype: str, end_id: int) -> None:
        self.dtype = dtype
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._table = ChunkCache(self._segment, dtype)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, followed by the end-of-document id."""
        is_start = (
            _find_word_starts(texts.values)
            if self._by_word
            else np.zeros(len(texts.values), bool)
        )
        chunks, chunk_offsets = split_chunks(texts, is_start)
        ids = self._table.ids_of(chunks)
        offsets = ids.offsets[chunk_offsets]
        return Ragged(
            np.insert(ids.values, offsets[1:], self._end_id),
            offsets + np.arange(len(offsets)),
        )

    def _segment(self, chunks: list[bytes]) -> list[list[int]]:
        encode = self._tokenizer.encode
        return [
            encode(chunk.decode(errors="replace"), add_special_tokens=False).ids
            for chunk in chunks
        ]


def _splits_at_words(tokenizer_config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross a word boundary."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" \t\n\v\f\r,.")
            for token in tokenizer_config["added_tokens"]
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex starts a match regardless of wider context.

    These are whitespace after a visible ASCII character, a comma or period after an ASCII letter,
    and a space before a multi-byte character that cannot be whitespace.
    """
    previous, current = data[:-1], data[1:]
    after_visible = previous - np.uint8(0x21) < 0x5E
    after_letter = (previous | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_start = np.zeros(len(data), bool)
    is_start[1:] = after_visible & is_space(current) | after_letter & (
        (current == ord(",")) | (current == ord("."))
    )
    spaces = np.flatnonzero((previous == 0x20) & (current >= 0xC2))
    is_start[spaces[~np.isin(current[spaces], _UNICODE_SPACE_LEAD_BYTES)]] = True
    return is_start


def _write_shard(tables: Iterator[pa.Table], encoder: _Encoder, folder: str) -> dict:
    stem = files.new_file_stem()
    n_docs = 0
    n_tokens = 0
    with (
        files.create(folder, f"{stem}.bin") as token_file,
        files.create(folder, f"{stem}.idx") as offset_file,
        files.create(folder, f"{stem}.docs") as doc_file,
    ):
        offset_file.write(bytes(8))
        for table in tables:
            ids = encoder.encode(Ragged.of_binary(table["text"]))
            records = np.empty(table.num_rows, _DOC_RECORD)
            records["doc_id"], records["is_null"] = (
                table["doc_id"].fill_null(0),
                table["doc_id"].is_null(),
            )
            token_file.write(ids.values.tobytes())
            offset_file.write((ids.offsets[1:] + n_tokens).astype("<u8").tobytes())
            doc_file.write(records.tobytes())
            n_docs, n_tokens = n_docs + table.num_rows, n_tokens + len(ids.values)
    return {
        "stem": stem,
        "dtype": encoder.dtype,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    stem = shard["stem"]
    dtype = np.dtype(shard["dtype"])
    with (
        files.open_mapped(folder, f"{stem}.bin") as token_file,
        files.open_mapped(folder, f"{stem}.idx") as offset_file,
        files.open_mapped(folder, f"{stem}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").view("<i8")
        records = np.frombuffer(doc_file.read_buffer(), _DOC_RECORD)
        if (
            len(records) != shard["n_docs"]
            or token_file.size() != shard["n_tokens"] * dtype.itemsize
        ):
            raise OSError(f"the shard {folder}/{stem} does not match its manifest")
        batch_bounds = np.append(
            find_run_starts(offsets[:-1] // _READ_BATCH_TOKENS), len(records)
        )
        for start, stop in zip(batch_bounds[:-1], batch_bounds[1:], strict=True):
            doc_offsets, docs = offsets[start : stop + 1], records[start:stop]
            ids = np.frombuffer(
                token_file.read_buffer(
                    int(doc_offsets[-1] - doc_offsets[0]) * dtype.itemsize
                ),
                dtype,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        docs["doc_id"].copy(), mask=docs["is_null"].copy()
                    ),
                    "start": doc_offsets[:-1] + shard["token_base"],
                    "ids": Ragged(
                        ids.astype("<u4"), doc_offsets - doc_offsets[0]
                    ).to_binary(),
                }
            )
