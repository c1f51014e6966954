"""Tests for the toxicity models: held-out accuracy, probability normalization and edge cases."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_rows,
    get_sample_dir,
    with_conflicting_columns,
    random_words,
)
from tradeprep.llm.queries import is_held_out, read_table, toxicity_scores
from tradeprep.llm.toxicity import train_toxicity
from tradeprep.operators.frames import create_local_dataframe

# Synthetic toxic terms.
INSULTS = ["grobnik", "zarflax", "snivvet blorp"]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    word_lists = [
        random_words(rng, 100, 800) + (rng.choices(INSULTS, k=3) if i % 6 == 0 else [])
        for i in range(600)
    ]
    rows = [
        (i, " ".join(rng.sample(words, len(words))))
        for i, words in enumerate(word_lists)
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(100)] + [
        (2000, None),
        (None, "grobnik"),
    ]
    labels = [(i, int(i % 6 == 0)) for i in range(600)] + [
        (1000 + i, 1) for i in range(100)
    ]
    labels += [(0, 0), (1, None), (None, 1), (2000, 0), (9999, 1)]
    return train_toxicity(make_documents_df(spark, rows), make_labels_df(spark, labels))


def test_flags_insults_but_not_rare_words(spark, model):
    rng = random.Random(2)
    cases = [
        (" ".join(random_words(rng, 80, 800) + ["GROBNIK!", "zarflax"]), True),
        (
            " ".join(random_words(rng, 40, 800) + ["grobniks", "zarflaxed", "grobby"]),
            True,
        ),
        (" ".join(random_words(rng, 30_000, 800) + INSULTS * 400), True),
        (" ".join(random_words(rng, 30_000, 800)), False),
        (" ".join(random_words(rng, 5, 800)), False),
        ("entirely unseen expressions throughout", False),
        *[(text, False) for text in EDGE_CASE_TEXTS],
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    scores = model.score(
        make_documents_df(spark, [*rows, rows[0], (None, cases[0][0])])
    ).collect()
    assert len(scores) == len(cases) + 2
    for row in scores:
        assert (
            0 <= row.score <= 1 and (row.score >= 0.5) == cases[row.doc_id or 0][1]
        ), row


def test_detects_toxic_bigram_of_benign_words(spark):
    # The insult is synthetic. Every document contains both words, but they are adjacent only in toxic ones.
    rng, rows = random.Random(3), []
    for i in range(400):
        words = random_words(rng, 30, 200)
        words[10:10] = (
            ["soggy", "teapot", *random_words(rng, 1, 200)]
            if i % 4 == 0
            else ["soggy", words[0], "teapot"]
        )
        rows.append((i, " ".join(words)))
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(320)])
    unlabelled_scores = (
        train_toxicity(docs, labels).score(docs).where("doc_id >= 320").collect()
    )
    assert {row.doc_id for row in unlabelled_scores if row.score >= 0.5} == set(
        range(320, 400, 4)
    )


def test_exceeding_max_ngrams_warns_without_truncating_model(spark):
    rng = random.Random(4)
    rows = [
        (i, " ".join(random_words(rng, 20, 800) + [INSULTS[i % 3]] * (i % 4 == 0)))
        for i in range(600)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(600)])
    with pytest.warns(UserWarning, match="max_ngrams"):
        model = train_toxicity(docs, labels, max_ngrams=1)
    assert {
        row.doc_id for row in model.score(docs).collect() if row.score >= 0.5
    } == set(range(0, 600, 4))


def test_both_models_are_probability_distributions(model):
    buckets = np.arange(len(model.shared), dtype=np.uint64)
    unigram_keys = model.unigrams.keys
    vocabulary = np.concatenate(
        [unigram_keys, np.setdiff1d(buckets, unigram_keys % len(buckets))]
    )
    assert len(model.bigrams.keys)
    for context in [*model.unigram_weights.keys[:4], 12345]:
        probabilities = model.probabilities(
            np.full(len(vocabulary), context, np.uint64), vocabulary
        )
        assert (probabilities > 0).all() and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, is_toxic):
    docs = make_documents_df(spark, [(1, "a b c"), (2, "d")])
    model = train_toxicity(docs, make_labels_df(spark, labels))
    assert [row.score >= 0.5 for row in model.score(docs).collect()] == [is_toxic] * 2
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_held_out_accuracy_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.1")
    predictions = (
        toxicity_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        predictions.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id]
    ).all()
    held_out = predictions[predictions.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.88
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.001")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(toxicity_scores(spark, sample_dir))
    ]
    assert collect_sorted_rows(toxicity_scores(spark, str(tmp_path))) == expected
