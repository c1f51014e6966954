"""Extend the study period of existing tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.plans.loads import create_warehouse_from_dir
from tradeprep.plans.restatement import restate_days
from tradeprep.plans.stages import RATES_BASE, build_outdated
from tradeprep.prepare.activity import trades_filtered_sql
from tradeprep.prepare.conversion import trades_usd_sql
from tradeprep.prepare.rates import DATED_RATES_SQL
from tradeprep.sources.warehouse import Warehouse


def extend_period(
    warehouse: Warehouse, study: Study, by_week: Sequence[str] = ()
) -> None:
    """Extend the stored tables to ``study.end_date``, with the same result as a full rebuild.

    Only trades on the added days are converted. Both filters rerun over the full history, because
    cutoffs and week counts span the whole period, so existing trades may become included or excluded.
    Extending to the current end date is a no-op.
    """
    old_end = date.fromisoformat(warehouse.version("rates_base").recipe["end_date"])
    if study.end_date < old_end:
        raise ValueError(
            f"the tables reach to {old_end}; rebuild them to shorten the period"
        )
    if not RATES_BASE.is_current(warehouse, replace(study, end_date=old_end)):
        raise ValueError(
            "the start date or the raw rates have changed too; resume the rebuild"
        )
    if study.end_date > old_end:
        new_rates = RATES_BASE.rows(warehouse, replace(study, start_date=old_end))
        restate_days(warehouse, new_rates, study)
    build_outdated(warehouse, study, by_week)


def extend_study_period(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    new_end_date: date = date(2025, 7, 1),
) -> DataFrame:
    """Build the tables from ``data_dir``, extend their period and return the new analysis table."""
    warehouse = create_warehouse_from_dir(spark, data_dir, "trades", "rates_raw")
    build_outdated(warehouse, study, by_week=["trades_usd"])
    extend_period(warehouse, replace(study, end_date=new_end_date))
    return warehouse.read("trades_filtered")


EXTENDED_TRADES_FILTERED_SQL = trades_filtered_sql(
    trades_usd_sql(
        rates=f"{DATED_RATES_SQL} AND unix_time >= 1508371200 AND unix_time < 1751328000"
    )
)
