"""Toxicity scoring by the likelihood ratio of two Kneser-Ney language models, toxic and ordinary.

Each class has an interpolated bigram model, and both back off to a shared distribution:

    P(token | context, class) = discounted bigram count / context count + backoff weight * P(token | class)
    P(token | class)          = discounted continuation count / class total + backoff weight * P(token)
    P(token)                  = continuation counts discounted from both classes, with add-one smoothing

A continuation count is the number of distinct bigrams that end in a token, so duplicate texts do
not inflate it; a bigram that occurs in both classes is split between them. Only *discriminative*
tokens, those strongly associated with one class, keep per-class counts. All others, especially rare
ones, contribute their full count to the shared distribution, where they cannot bias the comparison.

A bigram keeps its counts if both of its tokens are discriminative, or if it is a discriminative
*phrase*: the bigram itself is strongly associated with one class, even when counted only once per
distinct pair of surrounding tokens.

Each text is tokenized twice, into words and into word stems, so that unseen inflections still count.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeprep.llm.arrays import Ragged, rebatch, find_run_starts
from tradeprep.llm.blocks import assign_buckets
from tradeprep.llm.frames import ids_and_texts, store_with_metrics
from tradeprep.llm.words import find_words, hash_spans, mix64
from tradeprep.operators.scratch import materialize_with_size, temporary_scratch
from tradeprep.operators.skew import skew_join

CLASSES = ("ordinary", "toxic")

_STEM_BYTES = 4
_BOUNDARY = 0
_TOKEN_BITS = np.uint64(32)
_TOKEN_MASK = np.uint64(0xFFFFFFFF)
_SHARED_HASH_BUCKETS = 1 << 19
_COUNT_BATCH_BYTES = 4 << 20
_SCORE_BATCH_BYTES = 1 << 20
_MARGIN_STEP = 1e-4
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class _Table(NamedTuple):
    """Lookup table with sorted keys and one row of values per class. The last column is the default."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> "_Table":
        order = np.argsort(keys)
        return cls(
            keys[order].astype(np.uint64),
            np.column_stack([values[:, order], [default] * 2]),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        indices = pc.index_in(keys, pa.array(self.keys)).fill_null(len(self.keys))
        return self.values.take(indices.to_numpy(), axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and their score calibration parameters. Created by ``train_toxicity``."""

    shared: np.ndarray
    shared_weights: np.ndarray
    unigrams: _Table
    unigram_weights: _Table
    bigrams: _Table
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | context), with one row per class."""
        shared_probs = self.shared[tokens & np.uint64(_SHARED_HASH_BUCKETS - 1)]
        unigram_probs = (
            self.unigrams.get(tokens) + self.shared_weights[:, None] * shared_probs
        )
        return (
            self.bigrams.get(contexts << _TOKEN_BITS | tokens)
            + self.unigram_weights.get(contexts) * unigram_probs
        )

    def likelihoods(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Compute ``n_words`` and each class's per-token log-likelihood from the binary ``text`` column."""

        def compute_log_likelihoods(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch(batches, "text", _SCORE_BATCH_BYTES):
                totals = 0.0
                for bigrams in _extract_bigrams(table["text"]):
                    probs = self.probabilities(
                        bigrams.values >> _TOKEN_BITS, bigrams.values & _TOKEN_MASK
                    )
                    totals += np.add.reduceat(
                        np.log(probs), bigrams.offsets[:-1], axis=1
                    )
                columns = [
                    *table.select(passthrough_cols).columns,
                    bigrams.lengths - 1,
                    *totals / (2 * bigrams.lengths),
                ]
                yield from pa.table(
                    columns, [*passthrough_cols, "n_words", *CLASSES]
                ).to_batches()

        schema = (
            docs.select(*passthrough_cols).schema.toNullable().add("n_words", "long")
        )
        return docs.mapInArrow(
            compute_log_likelihoods,
            schema.add("ordinary", "double").add("toxic", "double"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row. No other column affects the score.

        The output has one row per input row, including rows with null or duplicate ids. A text that
        is null or has no words scores 0.

        Returns:
            ``doc_id``; ``score``, from 0 to 1, where 0.5 or higher means toxic; and the per-token
            log-likelihoods ``toxic_log_likelihood`` and ``ordinary_log_likelihood``.
        """
        odds = F.exp(
            -self.intercept - self.slope * (F.col("toxic") - F.col("ordinary"))
        )
        return self.likelihoods(ids_and_texts(docs), "doc_id").select(
            "doc_id",
            F.when(F.col("n_words") > 0, 1 / (1 + odds)).otherwise(0.0).alias("score"),
            *[
                F.col(name).alias(f"{name}_log_likelihood")
                for name in reversed(CLASSES)
            ],
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    min_odds_ratio: float = 4.0,
    max_ngrams: int = 500_000,
) -> ToxicityModel:
    """Fit the n-gram models and calibrate the score on all labelled documents.

    Null labels and labels without a matching document are ignored. An id with multiple labels is
    toxic if any of them is. If either class has no examples, every text scores approximately the
    fraction of toxic examples, and below 0.5 if there are none.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic`` (1 or 0).
        discount: Kneser-Ney discount subtracted from each count.
        min_odds_ratio: A token or phrase is discriminative if its odds ratio for either class is
            significantly higher than this.
        max_ngrams: Warn if the model has more unigrams or more bigrams than this, since every
            scoring task holds them in memory. The model is not pruned.
    """
    doc_labels = labels.groupBy(F.col("doc_id").cast("long")).agg(
        (F.max("toxic") > 0).alias("is_toxic")
    )
    with temporary_scratch(docs.sparkSession):
        examples = skew_join(
            ids_and_texts(docs), materialize_with_size(doc_labels.dropna()), ["doc_id"]
        )
        model = _fit_language_models(examples, discount, min_odds_ratio)
        if (
            n_ngrams := max(len(model.unigrams.keys), len(model.bigrams.keys))
        ) > max_ngrams:
            warnings.warn(
                f"the model keeps {n_ngrams} n-grams, more than max_ngrams={max_ngrams}",
                stacklevel=2,
            )
        return _calibrate(model, examples)


def _fit_language_models(
    examples: DataFrame, discount: float, min_odds_ratio: float
) -> ToxicityModel:
    n_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    is_unigram = F.col("context").isNull()
    counts, totals = store_with_metrics(
        examples.mapInArrow(
            partial(_count_bigrams, n_bytes // _COUNT_BATCH_BYTES + 1),
            "bucket long, is_toxic boolean, bigrams binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _sum_bigrams, "context long, token long, ordinary double, toxic double"
        ),
        **{
            name: F.coalesce(F.sum(F.when(is_unigram, F.col(name))), F.lit(0.0))
            for name in CLASSES
        },
    )
    tokens, metrics = store_with_metrics(
        counts.filter(is_unigram).groupBy("token").agg(*_class_sum_columns()),
        n=F.count("*"),
    )

    llr = _log_likelihood_ratio(
        (totals["toxic"] + 1) / (totals["ordinary"] + 1), min_odds_ratio
    )
    # Correct for multiple comparisons: in a larger vocabulary, more tokens look discriminative by chance.
    selected_tokens = (
        tokens.filter(llr > math.log(metrics["n"] + 1) / 2).toArrow().sort_by("token")
    )
    bigrams = counts.filter(~is_unigram)
    n_bigrams = sum(totals.values())
    phrases = _find_discriminative_phrases(
        examples, bigrams, llr > math.log(n_bigrams + 1) / 2
    ).toArrow()
    return ToxicityModel(
        *_fit_lower_order_models(
            tokens,
            selected_tokens,
            phrases,
            np.array([totals[name] for name in CLASSES]),
            discount,
        ),
        *_fit_bigram_model(bigrams, selected_tokens, phrases, discount),
    )


def _extract_bigrams(texts: pa.ChunkedArray) -> Iterator[Ragged]:
    """Yield each text's lowercased word bigrams, then its stem bigrams, including boundary tokens."""
    lowercased = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
    text_bytes = Ragged.of_binary(pa.array(lowercased, pa.string()))
    words = find_words(text_bytes, _IS_WORD_BYTE[text_bytes.values])
    for token_type, ends in enumerate(
        [words.ends, np.minimum(words.ends, words.starts + _STEM_BYTES)]
    ):
        hashes = hash_spans(text_bytes.values, words.starts, ends)
        tokens = (hashes >> np.uint64(34) << np.uint64(1) | np.uint64(token_type)).clip(
            _BOUNDARY + 1
        )
        contexts = np.insert(tokens, words.offsets[:-1], _BOUNDARY)
        bigrams = contexts << _TOKEN_BITS | np.insert(
            tokens, words.offsets[1:], _BOUNDARY
        )
        yield Ragged(bigrams, words.offsets + np.arange(len(words.offsets)))


def _count_bigrams(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate bigram counts in batches of a few megabytes, packed into rows by bucket and class."""
    for table in rebatch(batches, "text", _COUNT_BATCH_BYTES):
        for is_toxic in (False, True):
            for doc_bigrams in _extract_bigrams(
                table["text"].filter(pc.equal(table["is_toxic"], is_toxic))
            ):
                bigrams, counts = np.unique(doc_bigrams.values, return_counts=True)
                buckets = assign_buckets(mix64(bigrams), n_buckets)
                order = np.argsort(buckets, kind="stable")
                bucket_offsets = np.append(find_run_starts(buckets[order]), len(order))
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[bucket_offsets[:-1]]],
                        "is_toxic": np.full(len(bucket_offsets) - 1, is_toxic),
                        "bigrams": Ragged(bigrams[order], bucket_offsets).to_binary(),
                        "counts": Ragged(
                            counts[order].astype(np.uint32), bucket_offsets
                        ).to_binary(),
                    }
                )


def _sum_bigrams(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's bigram counts and append its continuation counts as rows with a null context."""
    partial_bigrams = Ragged.of_binary(bucket["bigrams"], np.uint64)
    partial_counts = Ragged.of_binary(bucket["counts"], np.uint32).values
    bigrams, inverse = np.unique(partial_bigrams.values, return_inverse=True)
    totals = np.bincount(inverse, partial_counts)
    toxic = np.bincount(
        inverse,
        partial_counts
        * np.repeat(bucket["is_toxic"].to_numpy(), partial_bigrams.lengths),
    )
    tokens, inverse = np.unique(bigrams & _TOKEN_MASK, return_inverse=True)

    keys = np.concatenate([bigrams, tokens]).astype(np.int64)
    toxic = np.concatenate([toxic, np.bincount(inverse, toxic / totals)])
    totals = np.concatenate([totals, np.bincount(inverse)])
    contexts = pa.array(keys >> 32, mask=np.arange(len(keys)) >= len(bigrams))
    return pa.table(
        {
            "context": contexts,
            "token": keys % 2**32,
            "ordinary": totals - toxic,
            "toxic": toxic,
        }
    )


def _class_sum_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in CLASSES]


def _stack_class_columns(table: pa.Table) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in CLASSES])


def _log_likelihood_ratio(toxic_odds: float, min_odds_ratio: float) -> Column:
    """Return the log-likelihood ratio against the null hypothesis that neither class exceeds ``min_odds_ratio``."""
    toxic_rate = F.col("toxic") / (F.col("toxic") + F.col("ordinary"))
    min_rate, max_rate = (
        odds / (1 + odds)
        for odds in (toxic_odds / min_odds_ratio, toxic_odds * min_odds_ratio)
    )
    expected_rate = F.least(F.greatest(toxic_rate, F.lit(min_rate)), F.lit(max_rate))
    toxic_term = F.col("toxic") * F.log(toxic_rate / expected_rate)
    ordinary_term = F.col("ordinary") * F.log((1 - toxic_rate) / (1 - expected_rate))
    return F.coalesce(toxic_term, F.lit(0.0)) + F.coalesce(ordinary_term, F.lit(0.0))


def _fit_lower_order_models(
    tokens: DataFrame,
    selected_tokens: pa.Table,
    phrases: pa.Table,
    totals: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray, _Table]:
    """Fit the shared distribution over a fixed number of hash buckets, its backoff weights and the unigrams."""
    buckets = (
        tokens.groupBy((F.col("token") % _SHARED_HASH_BUCKETS).alias("cell"))
        .agg(*_class_sum_columns())
        .toArrow()
    )
    keys = selected_tokens["token"].to_numpy()
    discounted = np.maximum(_stack_class_columns(selected_tokens) - discount, 0)
    shared = 1.0 + np.bincount(
        buckets["cell"].to_numpy(),
        _stack_class_columns(buckets).sum(axis=0),
        _SHARED_HASH_BUCKETS,
    )
    shared -= np.bincount(
        keys % _SHARED_HASH_BUCKETS, discounted.sum(axis=0), _SHARED_HASH_BUCKETS
    )
    probs = discounted / np.maximum(totals, 1)[:, None]
    # The unigrams list every token the model distinguishes from its hash bucket, including those that end a phrase.
    phrase_tokens = np.setdiff1d(phrases["token"].to_numpy(), keys)
    keys = np.append(keys, phrase_tokens)
    probs = np.pad(probs, ((0, 0), (0, len(phrase_tokens))))
    return (
        shared / shared.sum(),
        1 - probs.sum(axis=1),
        _Table.of(keys, probs, default=0.0),
    )


def _find_discriminative_phrases(
    examples: DataFrame, bigrams: DataFrame, is_discriminative: Column
) -> DataFrame:
    """Find bigrams that are discriminative both by raw count and after deduplicating by surrounding tokens."""
    key = (F.shiftleft("context", int(_TOKEN_BITS)) + F.col("token")).alias("bigram")
    candidates = (
        bigrams.filter(is_discriminative)
        .select(key)
        .toArrow()["bigram"]
        .to_numpy()
        .astype(np.uint64)
    )

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, "text", _SCORE_BATCH_BYTES):
            for doc_bigrams in _extract_bigrams(table["text"]):
                positions = np.flatnonzero(
                    pc.is_in(doc_bigrams.values, pa.array(candidates))
                )
                # Texts start and end with a boundary token, so an adjacent text contributes only that token.
                before, after = (
                    doc_bigrams.values.take(positions + step, mode="wrap")
                    for step in (-1, 1)
                )
                yield pa.record_batch(
                    {
                        "bigram": doc_bigrams.values[positions].view(np.int64),
                        "around": (before & ~_TOKEN_MASK | after & _TOKEN_MASK).view(
                            np.int64
                        ),
                        "is_toxic": table["is_toxic"].to_numpy()[
                            doc_bigrams.owners()[positions]
                        ],
                    }
                )

    return (
        examples.mapInArrow(
            find_occurrences, "bigram long, around long, is_toxic boolean"
        )
        .groupBy("bigram", "around")
        .agg(F.avg(F.col("is_toxic").cast("double")).alias("toxic"))
        .withColumn("ordinary", 1 - F.col("toxic"))
        .groupBy("bigram")
        .agg(*_class_sum_columns())
        .filter(is_discriminative)
        .select(
            F.shiftright("bigram", int(_TOKEN_BITS)).alias("context"),
            (F.col("bigram") % 2**32).alias("token"),
        )
    )


def _fit_bigram_model(
    bigrams: DataFrame, selected_tokens: pa.Table, phrases: pa.Table, discount: float
) -> tuple[_Table, _Table]:
    """Fit per-context backoff weights and the probabilities of phrases and discriminative token pairs."""
    tokens_df, phrases_df = map(
        bigrams.sparkSession.createDataFrame,
        (selected_tokens.select(["token"]), phrases),
    )
    contexts_df = tokens_df.toDF("context")
    bigrams = bigrams.join(
        F.broadcast(contexts_df.union(phrases_df.select("context"))),
        "context",
        "left_semi",
    )
    context_counts = bigrams.groupBy("context").agg(*_class_sum_columns()).toArrow()
    pairs = bigrams.join(F.broadcast(contexts_df), "context").join(
        F.broadcast(tokens_df), "token"
    )
    pairs = (
        pairs.unionByName(bigrams.join(F.broadcast(phrases_df), ["context", "token"]))
        .distinct()
        .toArrow()
    )
    pairs = pairs.sort_by([("context", "ascending"), ("token", "ascending")])

    contexts, tokens = (
        pairs[name].to_numpy().astype(np.uint64) for name in ("context", "token")
    )
    totals = _Table.of(
        context_counts["context"].to_numpy(),
        _stack_class_columns(context_counts),
        default=0.0,
    ).get(contexts)
    probs = np.maximum(_stack_class_columns(pairs) - discount, 0) / np.maximum(
        totals, 1
    )
    keys, inverse = np.unique(contexts, return_inverse=True)
    backoff_weights = 1.0 - np.stack([np.bincount(inverse, row) for row in probs])
    return _Table.of(keys, backoff_weights, default=1.0), _Table.of(
        contexts << _TOKEN_BITS | tokens, probs, default=0.0
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Map a score of 0.5 to the margin that minimizes training error, using the widest gap's midpoint on ties."""
    margin = F.round((F.col("toxic") - F.col("ordinary")) / _MARGIN_STEP) * _MARGIN_STEP
    histogram = (
        model.likelihoods(examples, "is_toxic")
        .filter("n_words > 0")
        .groupBy(margin.alias("margin"))
        .agg(
            F.count_if(~F.col("is_toxic")).alias("ordinary"),
            F.count_if("is_toxic").alias("toxic"),
        )
        .toArrow()
        .sort_by("margin")
    )
    margins, (ordinary, toxic) = histogram["margin"].to_numpy(), _stack_class_columns(
        histogram
    )
    if len(margins) < 2 or not ordinary.any() or not toxic.any():
        return replace(
            model, intercept=math.log((toxic.sum() + 0.5) / (ordinary.sum() + 1))
        )
    errors = (np.cumsum(toxic) - np.cumsum(ordinary))[:-1]
    best_split = np.lexsort((-np.diff(margins), errors))[0]
    threshold = margins[best_split : best_split + 2].mean()
    # Scale so that the odds are e^4 to 1 at the closer class's mean distance from the threshold.
    slope = 4 / min(
        np.average(np.abs(margins - threshold), weights=counts)
        for counts in (ordinary, toxic)
    )
    return replace(model, slope=float(slope), intercept=float(-slope * threshold))
