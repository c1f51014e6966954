"""Naive Bayes classification of collections from the words in their name and description.

Counts and scores are integers, so sums are order-independent and results are exactly reproducible.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradeprep.dataset import Dataset
from tradeprep.models.holdout import collection_train_test_split
from tradeprep.operators.scratch import materialize, materialize_with_metrics
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.metadata import get_collection_categories

_SCORE_SCALE = 1_000_000


def classify_collections(
    metadata: DataFrame, min_collections_per_word: int = 2
) -> DataFrame:
    """Return each collection's labelled ``category``, ``split`` and ``predicted`` category.

    The model is fitted on the 'train' split only; 'test' estimates the accuracy on 'unlabelled'. Words
    in fewer than ``min_collections_per_word`` training collections are ignored, since a word unique to
    one collection generalizes poorly. Ties go to the label that sorts last.
    """
    split = F.when(F.col("category").isNull(), "unlabelled").otherwise(
        collection_train_test_split()
    )
    collections = materialize(
        metadata.select("collection")
        .distinct()
        .join(get_collection_categories(metadata), "collection", "left")
        .withColumn("split", split)
    )
    train = collections.filter("split = 'train'").drop("split")
    words = materialize(_extract_weighted_words(metadata))
    word_counts, vocab_size = _count_words_by_category(
        skew_join(words, train, ["collection"]), min_collections_per_word
    )
    category_params = materialize(
        _compute_category_params(train, word_counts, vocab_size)
    )

    in_vocab_words = materialize(
        skew_join(words, word_counts.select("word").distinct(), ["word"], "left_semi")
    )
    doc_lengths = materialize(
        in_vocab_words.groupBy("collection").agg(F.sum("weight").alias("length"))
    )
    match_scores = (
        skew_join(in_vocab_words, word_counts, ["word"])
        .groupBy("collection", "category")
        .agg(
            F.sum(F.col("weight") * _fixed_point_log(F.col("count") + 1)).alias("gain")
        )
    )
    score = F.expr("prior + gain - length * cost").alias("score")
    best_matches = (
        skew_join(match_scores, category_params, ["category"])
        .join(doc_lengths, "collection")
        .groupBy("collection", "length")
        .agg(F.max(F.struct(score, "category")).alias("best"))
    )
    predicted = F.greatest("best", _best_baseline_score(category_params))[
        "category"
    ].alias("predicted")
    return collections.join(best_matches, "collection", "left").select(
        *collections.columns, predicted
    )


def classify_collection_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every collection from its name and description.

    Use ``predicted`` where ``split`` is 'unlabelled'; on the 'test' rows it can be compared with the
    labelled ``category``.
    """
    return classify_collections(Dataset(spark, data_dir).collection_metadata)


def _extract_weighted_words(metadata: DataFrame) -> DataFrame:
    """Tokenize each collection's distinct texts. A word's ``weight`` is ``1 + floor(log2(count))``."""
    text = F.lower(F.concat_ws(" ", "name", "description"))
    words = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return (
        metadata.select("collection", text.alias("text"))
        .distinct()
        .select("collection", F.explode(words).alias("word"))
        .groupBy("collection", "word")
        .agg(F.length(F.bin(F.count("*"))).alias("weight"))
    )


def _count_words_by_category(
    train_words: DataFrame, min_collections: int
) -> tuple[DataFrame, int]:
    """Return the weighted ``count`` of each observed (word, category) pair, and the vocabulary size."""
    frequent_words = (
        train_words.groupBy("word").count().filter(F.col("count") >= min_collections)
    )
    vocabulary, metrics = materialize_with_metrics(
        frequent_words.select("word"), n_words=F.count("*")
    )
    in_vocab_words = skew_join(train_words, vocabulary, ["word"], "left_semi")
    word_counts = in_vocab_words.groupBy("word", "category").agg(
        F.sum("weight").alias("count")
    )
    return materialize(word_counts), metrics["n_words"]


def _compute_category_params(
    train: DataFrame, word_counts: DataFrame, vocab_size: int
) -> DataFrame:
    """Compute each category's log ``prior`` and ``cost``, the score penalty for a word unseen in it."""
    totals = word_counts.groupBy("category").agg(F.sum("count").alias("total"))
    cost = _fixed_point_log(F.zeroifnull("total") + max(vocab_size, 1)).alias("cost")
    priors = train.groupBy("category").agg(
        _fixed_point_log(F.count("*")).alias("prior")
    )
    return priors.join(totals, "category", "left").select("category", "prior", cost)


def _best_baseline_score(category_params: DataFrame) -> Column:
    """Return the best score and category for a document of a given ``length``, treating all words as unseen.

    Among categories of equal size only the lowest-cost one can win, and n collections yield fewer than
    sqrt(2n) distinct sizes. The candidate set therefore stays small regardless of the number of labels.
    """
    lowest_cost = F.max(F.struct((-F.col("cost")).alias("slope"), "category")).alias(
        "line"
    )
    candidates = (
        category_params.groupBy("prior").agg(lowest_cost).select("prior", "line.*")
    )
    candidates_json = F.lit(json.dumps(candidates.toArrow().to_pylist()))

    def score_candidate(candidate: Column) -> Column:
        score = candidate["prior"] + F.zeroifnull("length") * candidate["slope"]
        return F.struct(score.alias("score"), candidate["category"].alias("category"))

    return F.array_max(
        F.transform(
            F.from_json(candidates_json, ArrayType(candidates.schema)), score_candidate
        )
    )


def _fixed_point_log(value: Column) -> Column:
    return F.floor(F.log(value) * _SCORE_SCALE)
