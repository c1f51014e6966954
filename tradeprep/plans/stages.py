"""Pipeline stages for the four derived tables, with their dependencies and staleness checks."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.dates import in_period
from tradeprep.operators.scratch import temporary_scratch
from tradeprep.operators.skew import skew_join
from tradeprep.plans.layout import WEEK_COLUMN, arrange, arrange_converted
from tradeprep.prepare import (
    add_usd_values,
    drop_price_outliers,
    keep_active_collections,
    normalize_rates,
)
from tradeprep.sources.schemas import EXPECTED_TYPES, require_schemas
from tradeprep.sources.warehouse import Lineage, Warehouse

log = logging.getLogger(__name__)

RATE_CORRECTIONS = "rate_corrections"


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that builds one derived table.

    Attributes:
        table: The output table name.
        inputs: The required upstream tables.
        parameters: The study attributes that the output depends on.
        derive: Computes the output from the input DataFrames, the study and any existing optional inputs.
        optional_inputs: Additional upstream tables, used if they exist.
        lay_out: Repartitions and sorts the output for a given partition column.
    """

    table: str
    inputs: tuple[str, ...]
    parameters: tuple[str, ...]
    derive: Callable[..., DataFrame]
    optional_inputs: tuple[str, ...] = ()
    lay_out: Callable[[DataFrame, str | None], DataFrame] = arrange

    def run(
        self, warehouse: Warehouse, study: Study = DEFAULT_STUDY, by_week: bool = False
    ) -> None:
        """Fully rebuild the table from the stored inputs."""
        lineage = self.recipe(warehouse, study)
        column = WEEK_COLUMN if by_week else None
        with temporary_scratch(warehouse.spark):
            warehouse.replace(
                self.table,
                self.lay_out(self.rows(warehouse, study), column),
                lineage,
                column,
            )
        log.info("built %s", self.table)

    def rows(self, warehouse: Warehouse, study: Study) -> DataFrame:
        """Validate the input schemas and return the stage's output without writing the table."""
        inputs = {name: warehouse.read(name) for name in self.inputs}
        require_schemas(
            {name: inputs[name].schema for name in inputs if name in EXPECTED_TYPES}
        )
        return self.derive(
            *inputs.values(), study, *map(warehouse.read, self._present(warehouse))
        )

    def recipe(self, warehouse: Warehouse, study: Study) -> Lineage:
        """Return the lineage for a new build: the current input versions and study parameters."""
        params = {name: getattr(study, name) for name in self.parameters}
        return {
            name: warehouse.version(name).id
            for name in (*self.inputs, *self._present(warehouse))
        } | {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in params.items()
        }

    def is_current(self, warehouse: Warehouse, study: Study) -> bool:
        """Check whether the table was built from the current input versions and study parameters."""
        version = warehouse.find(self.table)
        if version is None or not all(map(warehouse.find, self.inputs)):
            return False
        return version.recipe == self.recipe(warehouse, study)

    def _present(self, warehouse: Warehouse) -> list[str]:
        return [name for name in self.optional_inputs if warehouse.find(name)]


def override_rates(rates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert ``overrides`` into ``rates`` by date, replacing all existing rates on matching dates."""
    return skew_join(
        rates, overrides.select("date").distinct(), ["date"], "left_anti"
    ).unionByName(overrides)


def _build_rates_base(
    rates_raw: DataFrame, study: Study, corrections: DataFrame | None = None
) -> DataFrame:
    rates = normalize_rates(rates_raw, study)
    if corrections is not None:
        rates = override_rates(rates, corrections.filter(in_period("timestamp", study)))
    return rates.orderBy("timestamp")


RATES_BASE = Stage(
    "rates_base",
    ("rates_raw",),
    ("start_date", "end_date"),
    _build_rates_base,
    (RATE_CORRECTIONS,),
)
TRADES_USD = Stage(
    "trades_usd",
    ("trades", "rates_base"),
    (),
    lambda trades, rates, study: add_usd_values(trades, rates),
    lay_out=arrange_converted,
)
TRADES_PREFILTER = Stage(
    "trades_prefilter",
    ("trades_usd",),
    ("max_price_usd", "quantile_resolution", "quantile_offset", "approximate_cutoffs"),
    drop_price_outliers,
)
TRADES_FILTERED = Stage(
    "trades_filtered",
    ("trades_prefilter",),
    ("min_active_weeks",),
    keep_active_collections,
)
STAGES = (RATES_BASE, TRADES_USD, TRADES_PREFILTER, TRADES_FILTERED)


def list_up_to_date_tables(warehouse: Warehouse, study: Study) -> list[str]:
    """List the derived tables that are up to date and have no outdated upstream stage."""
    current_stages = takewhile(lambda stage: stage.is_current(warehouse, study), STAGES)
    return [stage.table for stage in current_stages]


def build_outdated(
    warehouse: Warehouse, study: Study = DEFAULT_STUDY, by_week: Sequence[str] = ()
) -> None:
    """Build missing or outdated derived tables in dependency order, skipping up-to-date ones.

    Tables listed in ``by_week`` are partitioned by week.
    """
    warehouse.register_all()
    for stage in STAGES:
        if not stage.is_current(warehouse, study):
            stage.run(warehouse, study, stage.table in by_week)
