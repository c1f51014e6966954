"""Tests for WARC archives: lossless round trips and the file layout that other readers rely on."""

import hashlib
import struct
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
import zstandard

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    get_sample_dir,
    with_conflicting_columns,
)
from tradeprep.llm import __main__ as command_line
from tradeprep.llm.queries import ARCHIVED_PAGES_SQL, archived_pages, read_table
from tradeprep.llm.warc import read_archives, write_archives
from tradeprep.operators.frames import create_local_dataframe

SCHEMA = "page_id long, url string, html string"
# Synthetic inputs: a payload that looks like a WARC record, and a URL that attempts header injection.
INJECTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
HEADER_INJECTION_URL = "https://example.org/ä b\r\nWARC-Type: warcinfo"


def test_pages_round_trip_exactly(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, INJECTED_WARC_RECORD, "<p>long</p>" * 500_000]
    rows = [(i, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (None, None, "x" * 5000),
        (50, HEADER_INJECTION_URL, "a"),
        (50, HEADER_INJECTION_URL, "a"),
    ]
    manifest = write_archives(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA)),
        str(tmp_path),
        file_bytes=1,
    )
    sanitized_urls = {
        None: "about:blank",
        HEADER_INJECTION_URL: "https://example.org/ä%20b%0D%0AWARC-Type:%20warcinfo",
    }
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                sanitized_urls.get(url, url),
                "response",
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    actual_df = read_archives(spark, str(tmp_path)).drop(
        "record_id", "refers_to_record"
    )
    assert collect_sorted_rows(actual_df) == sorted(expected, key=repr)
    assert manifest.count() == len(rows)


def test_archive_has_dictionary_then_one_zstd_frame_per_record(spark, tmp_path):
    pages = read_table(spark, get_sample_dir(), "pages").coalesce(1)
    (entry,) = write_archives(
        pages, str(tmp_path), datetime(2024, 2, 29, tzinfo=UTC), dictionary_records=60
    ).collect()
    data = (tmp_path / entry.file).read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + dict_size])
    remaining = data[8 + dict_size :]
    assert (
        magic == 0x184D2A5D and dictionary.dict_id() and len(data) == entry.file_bytes
    )

    records = []
    while remaining:
        frame = zstandard.get_frame_parameters(remaining)
        reader = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(reader.decompress(remaining))
        assert (frame.dict_id, frame.content_size, frame.has_checksum) == (
            dictionary.dict_id(),
            len(records[-1]),
            True,
        )
        remaining = reader.unused_data
    assert len(records) == pages.count() + 1
    assert all(
        record.startswith(b"WARC/1.1\r\n") and b"Date: 2024-02-29T00:00:00Z" in record
        for record in records
    )
    assert len(data) - dict_size < 0.9 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, either_scale
):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (9, "a", large_html),
        (-3, "b", large_html),
        (4, None, large_html),
        (5, "c", small_html),
        (6, "d", small_html),
        (7, "e", None),
    ]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert collect_sorted_rows(
        archived_pages(spark, str(tmp_path)).drop("payload_digest")
    ) == [
        (-3, 100, "response", None),
        (4, 100, "revisit", -3),
        (5, 99, "response", None),
        (6, 99, "response", None),
        (7, 0, "response", None),
        (9, 100, "revisit", -3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path, rows):
    write_archives(create_local_dataframe(spark, rows, SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == len(rows)


def test_sample_pages_match_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_sample_dir()}/pages.parquet").create_view(
            "pages"
        )
        assert_same_rows(
            archived_pages(spark, get_sample_dir()),
            pa.table(connection.sql(ARCHIVED_PAGES_SQL)),
        )


def test_cli_archives_pages(spark, tmp_path):
    argv = [
        "archived_pages",
        get_sample_dir("sf0.001"),
        f"--folder={tmp_path}/warc",
        f"--output={tmp_path}/out",
    ]
    command_line.run(spark, command_line.parse_args(argv))
    assert (
        read_archives(spark, f"{tmp_path}/warc").count()
        == spark.read.parquet(f"{tmp_path}/out").count()
        == 50
    )
