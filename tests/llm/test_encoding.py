"""Test token files and SentencePiece encoding against the reference libraries run on whole texts."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_rows,
    get_sample_dir,
    random_words,
)
from tradeprep.llm import queries
from tradeprep.llm.pieces import decode_pieces, encode_pieces
from tradeprep.llm.token_files import read_token_files, write_token_files

BPE_TOKENIZER_PATH = queries.tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
SENTENCEPIECE_MODEL_PATH = queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)


def make_edge_case_rows():
    rng = random.Random(2)
    fragments = [
        *"   \n\t\r,.'!1aZé日▁  \u0085\x1c",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(random_words(rng, 30_000))], -20)
    )
    rng.shuffle(rows)
    return [*rows, *rows[:3], (5, "the same id"), (None, "no id")]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def build_expected_token_rows(rows, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, offset, as_bytes(ids)))
        offset += len(ids)
    return expected


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_token_files_contain_reference_token_ids_in_order(spark, tmp_path, name):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    tokenizer_file = queries.tokenizer_path(name)
    manifest = write_token_files(
        make_documents_df(spark, rows), output_dir, tokenizer_file, shard_bytes=25_000
    )
    expected = build_expected_token_rows(rows, tokenizer_file)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == sorted(
        expected, key=repr
    )

    shards = manifest.orderBy("doc_base").collect()
    ids = np.concatenate(
        [np.memmap(f"{output_dir}/{shard.stem}.bin", "<u2", "r") for shard in shards]
    )
    offsets = [
        np.fromfile(f"{output_dir}/{shard.stem}.idx", "<u8")[:-1] + shard.token_base
        for shard in shards
    ]
    assert len(shards) > 5
    assert as_bytes(ids) == b"".join(row[2] for row in expected)
    assert np.concatenate(offsets).tolist() == [row[1] for row in expected]


def test_token_files_handle_32_bit_ids_orphan_files_and_corruption(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "a")])
    output_dir = str(tmp_path)
    stem = (
        write_token_files(docs, output_dir, BPE_TOKENIZER_PATH, end_id=70_000)
        .first()
        .stem
    )
    Path(output_dir, "part-000000-failed-attempt.bin").write_bytes(b"junk")
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == [
        (1, 0, as_bytes([64, 70_000]))
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, BPE_TOKENIZER_PATH)
    Path(output_dir, f"{stem}.bin").write_bytes(b"cut")
    with pytest.raises(Exception, match="does not match its manifest"):
        read_token_files(spark, output_dir).collect()


@pytest.mark.parametrize("slice_bytes, marks", [(1 << 20, True), (500, False)])
def test_sentencepiece_encoding_matches_reference(spark, slice_bytes, marks):
    rows = make_edge_case_rows()
    processor = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
    encoded_df = encode_pieces(
        make_documents_df(spark, rows),
        SENTENCEPIECE_MODEL_PATH,
        marks,
        marks,
        slice_bytes,
    )
    reference_rows = [
        (doc_id, processor.encode(text or "", add_bos=marks, add_eos=marks))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, processor.decode(ids) or "") for doc_id, ids in reference_rows
    ]
    assert collect_sorted_rows(
        encoded_df.withColumn("text", decode_pieces("ids", SENTENCEPIECE_MODEL_PATH))
    ) == sorted(expected, key=repr)


def test_sentencepiece_handles_null_empty_and_invalid_utf8_text(spark):
    assert collect_sorted_rows(
        encode_pieces(
            make_documents_df(spark, [(1, None), (2, "")]), SENTENCEPIECE_MODEL_PATH
        )
    ) == [(1, [1, 2]), (2, [1, 2])]
    # The byte 0xFF is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF' AS STRING) AS text"
    )
    null_ids = F.lit(None).cast("array<int>")
    decoded_df = encode_pieces(invalid_utf8_df, SENTENCEPIECE_MODEL_PATH).select(
        decode_pieces("ids", SENTENCEPIECE_MODEL_PATH),
        decode_pieces(null_ids, SENTENCEPIECE_MODEL_PATH),
    )
    assert tuple(decoded_df.first()) == ("a�", None)


def test_empty_tables(spark, tmp_path):
    assert encode_pieces(
        make_documents_df(spark, []), SENTENCEPIECE_MODEL_PATH
    ).isEmpty()
    assert write_token_files(
        make_documents_df(spark, []), str(tmp_path), BPE_TOKENIZER_PATH
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_digests_match_reference_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.001")
    processor = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    expected_file_digests = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in build_expected_token_rows(rows, BPE_TOKENIZER_PATH)
    ]
    assert collect_sorted_rows(queries.token_file_digests(spark, data_dir)) == sorted(
        expected_file_digests, key=repr
    )

    expected_piece_digests = []
    for doc_id, text in rows:
        ids = processor.encode(text, add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (as_bytes(ids), processor.decode(ids).encode())
        ]
        expected_piece_digests.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.piece_digests(spark, data_dir)) == sorted(
        expected_piece_digests, key=repr
    )
