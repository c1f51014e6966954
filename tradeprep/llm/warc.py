"""Read and write WARC 1.1 archives with per-record Zstandard dictionary compression.

The files follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the
dictionary, then one frame per record, which allows random access to records. Small records
compress poorly on their own; the shared dictionary supplies their common markup.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradeprep.llm import files
from tradeprep.llm.frames import sample_by_hash, use_small_batches, utf8
from tradeprep.operators.skew import skew_join

# Defined by the WARC and Zstandard-for-WARC specifications.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:blank"
_SAMPLE_BYTES_PER_RECORD = 16 << 10
_MIN_SAMPLES = 32
_BATCH_BYTES = 4 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_records: int = 1000,
    dictionary_bytes: int = 110 << 10,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per page, with the UTF-8 encoded HTML as its payload.

    Identical payloads are deduplicated: the page with the smallest ``page_id`` is written as a
    response and the others as revisit records that refer to it. Null HTML becomes an empty payload
    and a null URL becomes ``about:blank``; spaces and control characters in URLs are percent-encoded.
    A page without an ID is always a response, and duplicate rows produce duplicate records. Other
    columns are ignored. Empty input produces no archive files.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: New output folder, accessible to all executors.
        captured_at: Capture timestamp for all records. Defaults to the current time.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored,
            since a revisit record would save no space.
        dictionary_records: Number of records, sampled by hash from all pages, whose first 16 KB are
            used to train the dictionary. Affects file size only, not content.
        dictionary_bytes: Maximum dictionary size.
        file_bytes: File size at which a task rolls over to a new file.

    Returns:
        The manifest, with columns ``file``, ``n_records``, ``record_bytes`` and ``file_bytes``.
    """
    use_small_batches(pages.sparkSession)
    folder = files.validate_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _plan_records(pages, min_revisit_bytes)

    sample_df = sample_by_hash(
        records, F.xxhash64("page_id", "url"), dictionary_records, pages.count()
    )
    sample_df = sample_df.withColumn(
        "html", F.substring("html", 1, _SAMPLE_BYTES_PER_RECORD)
    )
    samples = [
        _build_warcinfo_record("", date),
        *[_serialize_page(page, date) for page in sample_df.toArrow().to_pylist()],
    ]
    write_partition = partial(
        _write_files,
        folder,
        _train_dictionary(samples, dictionary_bytes),
        date,
        file_bytes,
    )
    manifest = records.mapInArrow(
        write_partition,
        "file string, n_records long, record_bytes long, file_bytes long",
    )
    return files.write_manifest(manifest, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from a folder written by ``write_archives``.

    Returns:
        A DataFrame with ``page_id``, ``url``, ``record_type``, ``record_id`` and ``payload_digest``
        (hex, without the algorithm prefix). Responses also have a ``payload``; revisits have the
        original response's ID in ``refers_to_record``.
    """
    folder, manifest = files.read_manifest(spark, folder)
    return manifest.mapInArrow(
        partial(_read_files, folder), from_arrow_schema(_RECORDS_SCHEMA)
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the payload ``digest`` and, for revisits, the smallest page ID with that digest as ``first_id``."""
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8("html"),
    )
    pages = pages.withColumn("digest", F.sha2("html", 256))
    duplicate_digests = (
        pages.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    original_id = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
    return skew_join(pages, duplicate_digests, ["digest"], "left").withColumn(
        "first_id", original_id
    )


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    # Training fails with too few samples, so repeat them to reach the minimum.
    samples = samples * -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}')}>"


def _serialize_page(page: dict, date: str) -> bytes:
    is_revisit = page["first_id"] is not None
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or _PLACEHOLDER_URL,
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["first_id"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["html"]),
    }
    return _build_record(
        warc_headers,
        _format_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if is_revisit else page["html"]),
    )


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(None, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: tradeprep\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(headers: dict, block: bytes) -> bytes:
    return (
        _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _write_files(
    folder: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    for first_record in records:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        manifest_entry = {
            "file": f"{files.new_file_stem()}.warc.zst",
            "n_records": 0,
            "record_bytes": 0,
        }
        with files.create(folder, manifest_entry["file"]) as file:
            file.write(
                struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(dictionary))
                + dictionary
            )
            file.write(
                compressor.compress(
                    _build_warcinfo_record(manifest_entry["file"], date)
                )
            )
            for record in chain([first_record], records):
                file.write(compressor.compress(record))
                manifest_entry["n_records"] += 1
                manifest_entry["record_bytes"] += len(record)
                if file.tell() >= file_bytes:
                    break
            manifest_entry["file_bytes"] = file.tell()
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with files.open_mapped(folder, file_name) as file:
            for headers, block in _parse_records(file):
                if headers["WARC-Type"] != "warcinfo":
                    rows.append(_record_to_row(headers, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _parse_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    magic, dictionary_size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        raise OSError("the archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(dictionary_size))
    )
    stream = BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    )
    while version := stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        headers = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise OSError("the archive holds a broken record")
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": (
            block.partition(b"\r\n\r\n")[2]
            if headers["WARC-Type"] == "response"
            else None
        ),
    }
