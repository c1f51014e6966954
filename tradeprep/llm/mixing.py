"""Temperature-based source mixing, using only built-in DataFrame functions.

Each source's weight is its token share raised to an exponent and normalised. An exponent of 1 keeps
the original distribution and 0 makes it uniform. Entropy and repetition both decrease as the
exponent increases, so the target exponent can be found by bisection.

A source's token quota is its weight times the budget. The quota is filled in epochs, each using a
different permutation of the source's document blocks, and the last epoch is truncated at the quota.
The cutoff is computed from token counts alone, so the document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeprep.llm.frames import store, store_with_metrics
from tradeprep.llm.words import WORD_PATTERN
from tradeprep.operators.frames import temp_column_name
from tradeprep.operators.ordering import with_positions
from tradeprep.operators.scratch import MeasuredFrame, materialize_with_size
from tradeprep.operators.skew import skew_join

_BISECTION_STEPS_PER_JOB = 7
_BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        target_entropy: Target entropy of the weights, as a fraction of the entropy of uniform
            weights. 0 keeps the original distribution; at 1, only ``max_epochs`` limits flattening.
        max_epochs: Maximum number of epochs per source. Takes precedence over ``target_entropy``.
        budget: Output token count, as a multiple of the input token count.
        block_tokens: Approximate number of tokens per block.
        seed: Seed for block assignment and permutations.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 0.8
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and at most max_epochs")


def count_words(text_column: str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    tokens: Column | None = None,
    output: str = "mix",
) -> DataFrame:
    """Upsample or downsample each source to its token quota, to within one document.

    A null source is treated as its own source. Zero-token documents use no quota and are selected
    with their block; a source with no tokens has no weight and is dropped. Within a source, rows
    sharing a ``doc_id`` (including null) are kept or dropped together. Empty input gives empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``source``; all columns are preserved.
        config: Mixing targets and limits.
        tokens: Token count per document. Defaults to the word count of ``text``.
        output: Output column name. Replaces any existing column with that name.

    Returns:
        One row per document occurrence, with a struct holding the zero-based ``epoch``, ``block``,
        ``block_order`` (the sort key within an epoch), source ``weight`` and ``exponent``.
    """
    tokens = (
        count_words() if tokens is None else F.greatest(tokens.cast("long"), F.lit(0))
    )
    key = F.xxhash64("doc_id", F.lit(config.seed))
    token_counts = store(
        docs.select("source", key.alias("key"), tokens.alias("tokens"))
    )
    plan = materialize_with_size(compute_source_weights(token_counts, config))
    cutoffs = skew_join(
        plan.rows,
        _find_last_epoch_cutoffs(token_counts, plan, config),
        ["source"],
        "left",
        match_nulls=True,
    )

    plan_column = temp_column_name()
    epoch_column = temp_column_name()
    source_plan = F.col(plan_column)
    block = F.pmod(key, source_plan["n_blocks"])
    order = _block_sort_key(block, F.col(epoch_column), config)
    within_cutoff = (order < source_plan["stop_order"]) | (
        order == source_plan["stop_order"]
    ) & (key <= source_plan["stop_key"])
    mix_metadata = F.struct(
        F.col(epoch_column).alias("epoch"),
        block.alias("block"),
        order.alias("block_order"),
        source_plan["weight"].alias("weight"),
        source_plan["exponent"].alias("exponent"),
    )
    return (
        skew_join(
            docs,
            cutoffs.select("source", F.struct("*").alias(plan_column)),
            ["source"],
            match_nulls=True,
        )
        .withColumn(
            epoch_column, F.explode(F.sequence(F.lit(0), source_plan["full_epochs"]))
        )
        .filter((F.col(epoch_column) < source_plan["full_epochs"]) | within_cutoff)
        .withColumn(output, mix_metadata)
        .drop(plan_column, epoch_column)
    )


def compute_source_weights(
    token_counts: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute sampling weights and token quotas from a DataFrame with ``source`` and ``tokens``.

    Returns:
        One row per source with ``exponent``, ``weight``, ``n_blocks`` and the quota, expressed as
        ``full_epochs`` plus ``rest_tokens`` for the final partial epoch.
    """
    source_sizes, metrics = store_with_metrics(
        token_counts.groupBy("source")
        .agg(F.sum("tokens").alias("size"))
        .filter("size > 0"),
        n_sources=F.count("*"),
        n_tokens=F.sum("size"),
    )
    budget = config.budget * (metrics["n_tokens"] or 0)
    exponent, total = 1.0, metrics["n_tokens"] or 1
    if metrics["n_sources"] > 1:
        exponent, total = _bisect_exponent(source_sizes, budget, config)
    weight = F.pow("size", exponent) / total
    quota = F.round(weight * budget).cast("long")
    return source_sizes.withColumn("quota", quota).select(
        "source",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        F.ceil(F.col("size") / config.block_tokens).alias("n_blocks"),
        F.expr("int(quota div size)").alias("full_epochs"),
        F.expr("quota % size").alias("rest_tokens"),
    )


def _bisect_exponent(
    source_sizes: DataFrame, budget: float, config: MixConfig
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalising constant.

    Each aggregation evaluates all candidate midpoints for several bisection steps at once.
    """
    raw_weight = F.pow("size", "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = budget * F.max(raw_weight / F.col("size")) / F.sum(raw_weight)
    within_limits = (entropy <= config.target_entropy * F.log(F.count("*"))) & (
        epochs <= config.max_epochs
    )

    high, step_size, n_steps = 1.0, 1.0, 1 << _BISECTION_STEPS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        step_size /= n_steps
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(n_steps)), lambda step: high - step * step_size
        )
        candidates = (
            source_sizes.withColumn("exponent", F.explode(midpoints))
            .groupBy("exponent")
            .agg(F.sum(raw_weight).alias("total"), within_limits.alias("allowed"))
            .filter(F.col("allowed") | (F.col("exponent") == high))
        )
        high, total, _ = candidates.orderBy("exponent").first()
    return high, total


def _block_sort_key(block: Column, epoch: Column, config: MixConfig) -> Column:
    return F.xxhash64("source", block, epoch, F.lit(config.seed))


def _find_last_epoch_cutoffs(
    token_counts: DataFrame, plan: MeasuredFrame, config: MixConfig
) -> DataFrame:
    """Find the block where each source reaches its quota and the last document to include from it."""
    order = _block_sort_key(F.pmod("key", "n_blocks"), F.col("full_epochs"), config)
    docs_with_order = skew_join(
        token_counts, plan, ["source"], match_nulls=True
    ).withColumn("stop_order", order)
    blocks = docs_with_order.groupBy("source", "stop_order", "rest_tokens").agg(
        F.sum("tokens").alias("tokens")
    )
    cutoff_blocks = materialize_with_size(
        with_positions(blocks, ["source"], ["stop_order"], weight="tokens")
        .withColumn("room", F.expr("rest_tokens - (position - tokens)"))
        .filter("room > 0 AND room <= tokens")
        .select("source", "stop_order", "room")
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "stop_order").orderBy("key")
    )
    return (
        skew_join(
            docs_with_order, cutoff_blocks, ["source", "stop_order"], match_nulls=True
        )
        .groupBy("source", "stop_order", "room", "key")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "mostly_fits", cumulative_tokens - F.col("tokens") / 2 <= F.col("room")
        )
        .groupBy("source", "stop_order")
        .agg(F.max(F.when(F.col("mostly_fits"), F.col("key"))).alias("stop_key"))
    )
