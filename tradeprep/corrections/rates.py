"""Apply exchange rate corrections from later downloads and reprice the affected trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import Dataset
from tradeprep.functions.dates import (
    SECONDS_PER_DAY,
    TRADE_DAY_SQL,
    week_start_date,
    utc_date,
)
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join
from tradeprep.plans.loads import create_warehouse_from_dir
from tradeprep.plans.restatement import restate_days
from tradeprep.plans.stages import (
    RATE_CORRECTIONS,
    RATES_BASE,
    TRADES_USD,
    override_rates,
)
from tradeprep.prepare.rates import (
    DAILY_CLOSES_SQL,
    RATES_BASE_SQL,
    get_daily_closes,
    normalize_rates,
)
from tradeprep.sources.rate_downloads import (
    DOWNLOADED_RATES_SQL,
    classify_download_lines,
    parse_valid_lines,
)
from tradeprep.sources.warehouse import Warehouse

DAILY_RATES = "rates_daily"


def store_daily_rates(warehouse: Warehouse, rates: DataFrame) -> None:
    """Initialize the daily rates table from the normalized original rates.

    In addition to ``date`` and ``usd_eth_rate``, the table stores the source ``file_name`` (null
    for original rates) and the ``original_rate``, so that merges are order-independent.
    """
    daily_rates = get_daily_closes(rates).selectExpr(
        "date",
        "CAST(NULL AS STRING) AS file_name",
        "usd_eth_rate",
        "usd_eth_rate AS original_rate",
    )
    warehouse.replace(DAILY_RATES, daily_rates)


def merge_downloads(
    warehouse: Warehouse, downloads: DataFrame, study: Study = DEFAULT_STUDY
) -> None:
    """Upsert downloads into the daily rates by date, preferring the file name that sorts last.

    The merge is idempotent and independent of file order and batching.
    """
    quotes = warehouse.read(DAILY_RATES).unionByName(
        _get_daily_closes_by_file(downloads, study), allowMissingColumns=True
    )
    merged = quotes.groupBy("date").agg(
        F.max(F.struct("file_name", "usd_eth_rate")).alias("winner"),
        F.max("original_rate").alias("original_rate"),
    )
    warehouse.replace(DAILY_RATES, merged.select("date", "winner.*", "original_rate"))


def describe_daily_rates(warehouse: Warehouse) -> DataFrame:
    """Return the stored daily rates with their source and outcome (inserted, updated or unchanged)."""
    outcome = (
        F.when(F.col("original_rate").isNull(), "inserted")
        .when(F.col("original_rate") != F.col("usd_eth_rate"), "updated")
        .otherwise("unchanged")
    )
    source = F.coalesce("file_name", F.lit("rates_raw"))
    return warehouse.read(DAILY_RATES).select(
        "date", "usd_eth_rate", source.alias("source_name"), outcome.alias("outcome")
    )


def reprice(
    warehouse: Warehouse, downloads: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Restate rates_base and trades_usd for days whose rate changed and return the repriced trades.

    A downloaded day is unchanged only if it has exactly one rate and that matches the latest download.
    The operation is idempotent: a rerun finds no changes. New rates are persisted in rate_corrections,
    an input to rates_base, so they are preserved when the study period changes. The filtered tables
    become outdated; refresh them with ``build_outdated`` or a resumed rebuild.
    """
    if not RATES_BASE.is_current(warehouse, study):
        raise ValueError(
            "rates_base is not up to date for this study; resume the rebuild first"
        )
    changed_rates = materialize(
        _find_changed_rates(warehouse.read("rates_base"), downloads, study)
    )
    if not changed_rates.isEmpty():
        corrections = (
            warehouse.read(RATE_CORRECTIONS)
            if warehouse.find(RATE_CORRECTIONS)
            else changed_rates
        )
        warehouse.replace(RATE_CORRECTIONS, override_rates(corrections, changed_rates))
        restate_days(warehouse, changed_rates, study)
    trades = warehouse.read("trades_usd").select(
        "trade_id",
        utc_date("timestamp").alias("date"),
        "usd_eth_rate",
        "price_usd",
        "fee_usd",
    )
    return skew_join(trades, changed_rates.select("date"), ["date"], "left_semi")


def upsert_rate_downloads(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one rate per day after upserting later downloads to fill gaps and correct values."""
    dataset = Dataset(spark, data_dir, study)
    warehouse = Warehouse.scratch(spark)
    store_daily_rates(warehouse, dataset.rates_base)
    merge_downloads(warehouse, _read_downloads(dataset), study)
    return describe_daily_rates(warehouse)


def reprice_changed_days(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build trades_usd, apply rate changes from later downloads and return the repriced trades."""
    warehouse = create_warehouse_from_dir(spark, data_dir, "trades", "rates_raw")
    RATES_BASE.run(warehouse, study)
    TRADES_USD.run(warehouse, study, by_week=True)
    return reprice(warehouse, _read_downloads(Dataset(spark, data_dir, study)), study)


def _read_downloads(dataset: Dataset) -> DataFrame:
    return parse_valid_lines(classify_download_lines(dataset.table("rate_csv_lines")))


def _get_daily_closes_by_file(downloads: DataFrame, study: Study) -> DataFrame:
    return get_daily_closes(normalize_rates(downloads, study, "file_name"), "file_name")


def _find_changed_rates(
    rates: DataFrame, downloads: DataFrame, study: Study
) -> DataFrame:
    """Return each changed day's latest downloaded rate as a rates_base row at midnight UTC."""
    latest_rates = (
        _get_daily_closes_by_file(downloads, study)
        .groupBy("date")
        .agg(F.max_by("usd_eth_rate", "file_name").alias("usd_eth_rate"))
    )
    single_rate = F.when(F.count("*") == 1, F.max("usd_eth_rate")).alias("usd_eth_rate")
    changed_rates = latest_rates.join(
        rates.groupBy("date").agg(single_rate), ["date", "usd_eth_rate"], "left_anti"
    )
    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * SECONDS_PER_DAY)
    return changed_rates.select(
        midnight.alias("timestamp"),
        "date",
        week_start_date("date").alias("week_start"),
        "usd_eth_rate",
    )


NEWEST_DOWNLOADED_RATES_SQL = f"""
SELECT DATE '1970-01-01' + CAST(unix_time // 86400 AS INT) AS date, value, file_name
FROM ({DOWNLOADED_RATES_SQL})
WHERE unix_time >= 1508371200 AND unix_time < 1743465600 AND value > 0 AND isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY unix_time // 86400 ORDER BY file_name DESC, unix_time DESC, value DESC) = 1
"""

MERGED_DAILY_RATES_SQL = f"""
SELECT date, coalesce(new.value, old.usd_eth_rate) AS usd_eth_rate,
       coalesce(new.file_name, 'rates_raw') AS source_name,
       CASE WHEN old.usd_eth_rate IS NULL THEN 'inserted'
            WHEN old.usd_eth_rate <> new.value THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({DAILY_CLOSES_SQL}) old FULL JOIN ({NEWEST_DOWNLOADED_RATES_SQL}) new USING (date)
"""

REPRICED_TRADES_SQL = f"""
WITH old AS (SELECT date, list(usd_eth_rate) AS rates FROM ({RATES_BASE_SQL}) GROUP BY date),
changed AS (
    SELECT date, value FROM ({NEWEST_DOWNLOADED_RATES_SQL}) LEFT JOIN old USING (date)
    WHERE rates IS DISTINCT FROM [value]
)
SELECT trade_id, date, value AS usd_eth_rate, price_eth * value AS price_usd,
       fee_eth * value AS fee_usd
FROM trades JOIN changed ON date = {TRADE_DAY_SQL}
"""
