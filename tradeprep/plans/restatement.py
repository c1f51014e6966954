"""Restate the rates for specific days and recompute USD values for only the affected trades."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeprep.config import Study
from tradeprep.functions.dates import utc_date
from tradeprep.operators.scratch import (
    MeasuredFrame,
    materialize,
    materialize_with_size,
)
from tradeprep.operators.skew import skew_join
from tradeprep.plans.layout import (
    WEEK_COLUMN,
    arrange,
    arrange_converted,
    read_trades_for_days,
)
from tradeprep.plans.stages import RATES_BASE, TRADES_USD, override_rates
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def restate_days(warehouse: Warehouse, new_rates: DataFrame, study: Study) -> None:
    """Upsert ``new_rates`` into rates_base, replacing all rates on those days, and update trades_usd.

    The affected days are recomputed from the base trades, which also removes duplicates caused by
    multiple old rates per day, and their week partitions are overwritten. If trades_usd is outdated
    or not yet partitioned by week, it is fully rewritten with weekly partitions.

    Args:
        warehouse: The warehouse containing trades, rates_base and trades_usd.
        new_rates: Replacement rates with the rates_base schema.
        study: The study configuration that both tables reflect after the update.
    """
    rates = materialize(override_rates(warehouse.read("rates_base"), new_rates))

    # Write the rates last, so a retry after a partial failure detects and reprocesses the same days.
    rates_version_id = uuid.uuid4().hex
    trades_lineage = TRADES_USD.recipe(warehouse, study) | {
        "rates_base": rates_version_id
    }
    if (
        TRADES_USD.is_current(warehouse, study)
        and warehouse.version("trades_usd").partition_column
    ):
        days = materialize_with_size(
            new_rates.select(F.unix_date("date").alias("_date")).distinct()
        )
        trades_usd = arrange(
            _recompute_affected_weeks(warehouse, days, rates), WEEK_COLUMN
        )
        warehouse.replace_partitions(
            "trades_usd", trades_usd, WEEK_COLUMN, trades_lineage
        )
    else:
        trades_usd = arrange_converted(
            add_usd_values(warehouse.read("trades"), rates), WEEK_COLUMN
        )
        warehouse.replace("trades_usd", trades_usd, trades_lineage, WEEK_COLUMN)
    rates_lineage = RATES_BASE.recipe(warehouse, study)
    warehouse.replace(
        "rates_base",
        rates.orderBy("timestamp"),
        rates_lineage,
        version_id=rates_version_id,
    )


def _recompute_affected_weeks(
    warehouse: Warehouse, days: MeasuredFrame, rates: DataFrame
) -> DataFrame:
    """Return the updated contents of the week partitions that contain trades on the given days.

    A trade's week_start may be wrong or null, so the weeks are looked up rather than computed. Collecting
    them is safe: they are a subset of the table's partitions, which the driver already lists.
    """

    def filter_by_days(trades: DataFrame, how: str) -> DataFrame:
        trades_with_date = trades.withColumn(
            "_date", F.unix_date(utc_date("timestamp"))
        )
        return skew_join(trades_with_date, days, ["_date"], how).drop("_date")

    day_range = (
        (0, -1)
        if days.is_empty
        else days.rows.agg(F.min("_date"), F.max("_date")).first()
    )
    affected_trades = filter_by_days(
        read_trades_for_days(warehouse, *day_range), "left_semi"
    )
    weeks = (
        affected_trades.select(F.unix_date(WEEK_COLUMN))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    log.info("writing %d weeks of trades_usd again", len(weeks))
    partition_filter = F.unix_date(WEEK_COLUMN).isin(weeks) | (
        F.col(WEEK_COLUMN).isNull() & F.lit(None in weeks)
    )
    unaffected_trades = filter_by_days(
        warehouse.read("trades_usd", partitions=partition_filter), "left_anti"
    )
    return unaffected_trades.unionByName(add_usd_values(affected_trades, rates))
