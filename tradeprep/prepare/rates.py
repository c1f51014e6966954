"""Step 1: normalize raw epoch-based exchange rates to dated rates within the study period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.dates import SECONDS_PER_DAY, week_start_date, utc_date
from tradeprep.functions.numbers import is_positive_finite


def normalize_rates(
    rates_raw: DataFrame, study: Study = DEFAULT_STUDY, *extra_columns: str
) -> DataFrame:
    """Return the study period's rates as ``timestamp``, ``date``, ``week_start`` and ``usd_eth_rate``.

    Dates are derived from the epoch time because the date string is unreliable. Rates are not
    cleaned, deduplicated or gap-filled. ``extra_columns`` are appended unchanged.
    """
    return normalize_rates_for_days(rates_raw, study.days, *extra_columns)


def normalize_rates_for_days(
    rates_raw: DataFrame, days: range, *extra_columns: str
) -> DataFrame:
    """Normalize rates for a range of days since the Unix epoch. See ``normalize_rates``."""
    # Filtering on raw seconds allows predicate pushdown and avoids converting out-of-range epoch values.
    seconds = F.col("unix_time").cast("bigint")
    in_range = (seconds >= days.start * SECONDS_PER_DAY) & (
        seconds < days.stop * SECONDS_PER_DAY
    )
    timestamp = F.timestamp_seconds(F.when(in_range, seconds))
    return rates_raw.filter(in_range).select(
        timestamp.alias("timestamp"),
        utc_date(timestamp).alias("date"),
        week_start_date(utc_date(timestamp)).alias("week_start"),
        F.col("value").cast("double").alias("usd_eth_rate"),
        *extra_columns,
    )


def get_daily_closes(rates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest positive, finite rate per ``date`` and ``keys``, breaking ties by highest rate."""
    return (
        rates.filter(is_positive_finite("usd_eth_rate"))
        .groupBy("date", *keys)
        .agg(
            F.max(F.struct("timestamp", "usd_eth_rate"))["usd_eth_rate"].alias(
                "usd_eth_rate"
            )
        )
    )


DATED_RATES_SQL = """
SELECT to_timestamp(unix_time) AS timestamp,
       CAST(make_timestamp(unix_time * 1000000) AS DATE) AS date,
       CAST(date_trunc('week', date) AS DATE) AS week_start, value AS usd_eth_rate
FROM rates_raw WHERE unix_time BETWEEN -62135596800 AND 253402300799
"""

RATES_BASE_SQL = (
    f"{DATED_RATES_SQL} AND unix_time >= 1508371200 AND unix_time < 1743465600"
)

DAILY_CLOSES_SQL = f"""
SELECT date, week_start, usd_eth_rate FROM ({RATES_BASE_SQL})
WHERE usd_eth_rate > 0 AND isfinite(usd_eth_rate)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY timestamp DESC, usd_eth_rate DESC) = 1
"""
