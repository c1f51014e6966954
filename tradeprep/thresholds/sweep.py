"""Parameter sweep measuring how much data the pipeline retains under alternative periods and thresholds."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import epoch_day
from tradeprep.functions.numbers import is_number
from tradeprep.operators.frames import create_local_dataframe, union_all
from tradeprep.operators.ordering import with_positions
from tradeprep.operators.quantiles import exact_quantiles
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.prepare.rates import DATED_RATES_SQL, normalize_rates_for_days

# Maximum number of days from the Unix epoch that a timestamp can represent.
_MAX_EPOCH_DAY = 106_751_991
# Each study adds two aggregate columns; this batch size stays within Spark's codegen limits.
_STUDIES_PER_PASS = 20
_PARAMETERS = (
    "start_date",
    "end_date",
    "max_price_usd",
    "min_active_weeks",
    "quantile_resolution",
    "quantile_offset",
)
_COUNT_COLUMNS = ("n_priced", "n_prefilter", "n_filtered", "n_collections")


class Thresholds(NamedTuple):
    """A study's parameters, with the period in epoch days so it can extend past the year 9999."""

    days: range
    max_price_usd: float
    min_active_weeks: int
    cutoff_fraction: Fraction

    def in_period(self) -> Column:
        """Return a predicate for trades within the study period."""
        return epoch_day(F.unix_seconds("timestamp")).between(
            self.days[0], self.days[-1]
        )


def count_retained_by_stage(
    trades: DataFrame, rates_raw: DataFrame, studies: Sequence[Thresholds]
) -> DataFrame:
    """Count the rows retained after each stage, and the final collections, for a small batch of studies.

    All studies share the same scans, and those with the same period share a cutoff computation.
    Counts are computed as columns of a single aggregation to avoid duplicating the trades per study.

    Returns:
        ``study_no`` (the index in ``studies``) and the four counts.
    """
    start_day = min(study.days.start for study in studies)
    stop_day = max(study.days.stop for study in studies)
    day_range = range(max(start_day, -_MAX_EPOCH_DAY), min(stop_day, _MAX_EPOCH_DAY))
    priced_trades = add_usd_values(
        trades, normalize_rates_for_days(rates_raw, day_range)
    ).filter(is_number("price_usd"))
    trades_with_cutoffs = skew_join(
        priced_trades,
        _compute_cutoffs_by_study(priced_trades, studies),
        ["collection"],
        "left",
    )

    weekly_aggs = []
    collection_aggs = []
    total_aggs = []
    for i, study in enumerate(studies):
        in_period = study.in_period()
        price_limit = F.least(f"cutoff_{i}", F.lit(float(study.max_price_usd)))
        weekly_aggs += [
            F.count_if(in_period).alias(f"priced_{i}"),
            F.count_if(in_period & (F.col("price_usd") <= price_limit)).alias(
                f"kept_{i}"
            ),
        ]
        collection_aggs += [
            F.expr(f"sum(priced_{i}) AS priced_{i}"),
            F.expr(f"sum(kept_{i}) AS kept_{i}"),
            F.expr(f"count_if(kept_{i} > 0 AND week_start IS NOT NULL) AS weeks_{i}"),
        ]
        is_active = F.col("collection").isNotNull() & (
            F.col(f"weeks_{i}") >= study.min_active_weeks
        )
        final_count = F.when(is_active, F.col(f"kept_{i}"))
        counts = (
            F.sum(f"priced_{i}"),
            F.sum(f"kept_{i}"),
            F.sum(final_count),
            F.count_if(final_count > 0),
        )
        named_counts = zip(_COUNT_COLUMNS, counts, strict=True)
        total_aggs.append(
            F.struct(*[F.zeroifnull(count).alias(name) for name, count in named_counts])
        )

    return (
        trades_with_cutoffs.groupBy("collection", "week_start")
        .agg(*weekly_aggs)
        .groupBy("collection")
        .agg(*collection_aggs)
        .agg(F.array(*total_aggs).alias("studies"))
        .select(F.posexplode("studies").alias("study_no", "counts"))
        .select("study_no", "counts.*")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades and collections retained for each row of the study_settings table.

    Null parameters fall back to their defaults. Invalid settings are flagged and get null counts.
    """
    dataset = Dataset(spark, data_dir)
    settings = _resolve_settings(dataset.table("study_settings"))
    distinct_studies = settings.filter("is_valid").select("study").distinct()
    studies = materialize(
        with_positions(distinct_studies, [], ["study"]).select("study", "position")
    )

    batch_results = [
        create_local_dataframe(
            spark,
            [],
            ", ".join(f"{name} bigint" for name in ("position", *_COUNT_COLUMNS)),
        )
    ]
    for batch_start in range(1, studies.count() + 1, _STUDIES_PER_PASS):
        rows = studies.filter(
            F.col("position").between(batch_start, batch_start + _STUDIES_PER_PASS - 1)
        ).collect()
        batch = [
            Thresholds(
                range(start, end), max_price, min_weeks, Fraction(offset, resolution)
            )
            for (start, end, max_price, min_weeks, resolution, offset), _ in sorted(
                rows, key=lambda row: row.position
            )
        ]
        counts = count_retained_by_stage(dataset.trades, dataset.rates_raw, batch)
        batch_results.append(
            materialize(
                counts.select(
                    (F.col("study_no") + batch_start).alias("position"), *_COUNT_COLUMNS
                )
            )
        )
    study_counts = studies.join(union_all(batch_results), "position")
    return settings.join(study_counts, "study", "left").select(
        "setting_id", "is_valid", *_COUNT_COLUMNS
    )


def _resolve_settings(settings: DataFrame) -> DataFrame:
    """Build each setting's ``study`` struct and ``is_valid`` flag, with defaults for nulls and dates as epoch days."""

    def resolve_parameter(name: str) -> Column:
        value = F.coalesce(name, F.lit(getattr(DEFAULT_STUDY, name)))
        return (F.unix_date(value) if name.endswith("_date") else value).alias(name)

    is_valid = """start_date < end_date AND NOT isnan(max_price_usd) AND quantile_resolution > 0
        AND quantile_offset BETWEEN 0 AND quantile_resolution AS is_valid"""
    resolved = settings.select("setting_id", *map(resolve_parameter, _PARAMETERS))
    return resolved.select(
        "setting_id", F.struct(*_PARAMETERS).alias("study"), F.expr(is_valid)
    )


def _compute_cutoffs_by_study(
    priced_trades: DataFrame, studies: Sequence[Thresholds]
) -> DataFrame:
    """Return one row per collection, with its cutoff for study n in column ``cutoff_n``."""
    study_by_period = {study.days: study for study in studies}
    periods = list(study_by_period)
    fractions = list(dict.fromkeys(study.cutoff_fraction for study in studies))
    period_flags = F.array(*[study.in_period() for study in study_by_period.values()])
    prices = priced_trades.select(
        "collection",
        "price_usd",
        F.posexplode(period_flags).alias("period_no", "inside"),
    ).filter("inside AND collection IS NOT NULL")

    def build_cutoff_agg(study: Thresholds) -> Column:
        period_index = periods.index(study.days)
        fraction_index = fractions.index(study.cutoff_fraction)
        matches_study = (F.col("period_no") == period_index) & (
            F.col("fraction_no") == fraction_index
        )
        return F.max(F.when(matches_study, F.col("quantile")))

    return (
        exact_quantiles(prices, ["collection", "period_no"], "price_usd", fractions)
        .filter("n_above > 0")
        .groupBy("collection")
        .agg(
            *[
                build_cutoff_agg(study).alias(f"cutoff_{i}")
                for i, study in enumerate(studies)
            ]
        )
    )


THRESHOLD_SWEEP_SQL = f"""
WITH settings AS (
    SELECT setting_id, coalesce(start_date, DATE '2017-10-19') AS opens,
           coalesce(end_date, DATE '2025-04-01') AS closes, coalesce(max_price_usd, 5000000) AS cap,
           coalesce(min_active_weeks, 8) AS weeks, coalesce(quantile_resolution, 1000) AS steps,
           coalesce(quantile_offset, 999) AS step,
           opens < closes AND NOT isnan(cap) AND steps > 0 AND step BETWEEN 0 AND steps AS is_valid
    FROM study_settings
), prices AS (
    SELECT s.*, collection, t.week_start, price_eth * usd_eth_rate AS price
    FROM trades t
    JOIN ({DATED_RATES_SQL}) r ON r.date = CAST(make_timestamp(epoch_us(t.timestamp)) AS DATE)
    JOIN (SELECT * FROM settings WHERE is_valid) s ON r.date >= opens AND r.date < closes
    WHERE NOT isnan(price)
), cutoffs AS (
    SELECT setting_id, collection,
           list_sort(list(price))[greatest(1, (count(*) * step + steps - 1) // steps)] AS cutoff
    FROM prices GROUP BY setting_id, collection, step, steps
), judged AS (
    SELECT setting_id, collection, price <= least(cap, cutoff) AS kept,
           kept AND collection IS NOT NULL AND weeks <= count(DISTINCT week_start) FILTER (kept)
               OVER (PARTITION BY setting_id, collection) AS stays
    FROM prices LEFT JOIN cutoffs USING (setting_id, collection)
)
SELECT setting_id, is_valid, if(is_valid, count(kept), NULL) AS n_priced,
       if(is_valid, count(*) FILTER (kept), NULL) AS n_prefilter,
       if(is_valid, count(*) FILTER (stays), NULL) AS n_filtered,
       if(is_valid, count(DISTINCT collection) FILTER (stays), NULL) AS n_collections
FROM settings LEFT JOIN judged USING (setting_id) GROUP BY setting_id, is_valid
"""
