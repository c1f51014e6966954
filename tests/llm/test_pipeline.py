"""Test that each corpus pipeline stage correctly transforms the previous stage's output."""

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    with_conflicting_columns,
    random_words,
)
from tradeprep.llm.frames import store
from tradeprep.llm.queries import SENTENCEPIECE_MODEL, read_table, tokenizer_path
from tradeprep.operators.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            "big" if doc_id is None or doc_id % 5 else None,
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    rng = random.Random(11)
    clean = {doc_id: " ".join(random_words(rng, 200, 900)) for doc_id in range(200)}
    # "grobnik" is a made-up insult.
    toxic = {
        doc_id: " grobnik ".join(" ".join(random_words(rng, 30, 900)) for _ in range(5))
        for doc_id in range(200, 240)
    }
    passage = " ".join(clean[3].split()[:60])
    duplicates = {
        300: clean[1],
        301: clean[2].upper() + " more",
        302: f"own {passage} words",
    }
    duplicates[303] = " ".join(clean[4].split()[100:160])
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 400)) | {None: "no id"}
    labels = [(doc_id, 0) for doc_id in range(150)] + [
        (doc_id, 1) for doc_id in range(200, 230)
    ]
    folder = write_tables(
        spark, tmp_path, (clean | toxic | duplicates | edge_cases).items(), labels
    )

    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, trimmed, mixed = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs[1:-1]
    )
    assert dict(non_toxic) == clean | duplicates | edge_cases
    assert dict(deduplicated) == clean | edge_cases | {
        302: duplicates[302],
        303: duplicates[303],
    }
    assert dict(trimmed) == clean | edge_cases | {302: "own words"}
    assert stage_dfs[3].filter("n_chars <> length(text)").isEmpty()
    assert set(mixed) < set(trimmed) and max(Counter(mixed).values()) > 1

    processor = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_MODEL))
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in mixed
    ]
    assert collect_sorted_rows(stage_dfs[-1].select("doc_id", "ids")) == sorted(
        expected, key=repr
    )


def test_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"] and result_df.isEmpty()
