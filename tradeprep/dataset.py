"""Read access to a study's tables for reports and models."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.functions.numbers import is_positive_finite
from tradeprep.operators.skew import skew_join
from tradeprep.plans.stages import list_up_to_date_tables
from tradeprep.prepare.activity import TRADES_FILTERED_SQL, evaluate_collection_filters
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.prepare.outliers import drop_price_outliers, within_limits
from tradeprep.prepare.rates import normalize_rates
from tradeprep.sources.release import read_table
from tradeprep.sources.warehouse import Warehouse


class Dataset:
    """The source and derived tables of a data directory.

    The directory contains either ``<table>.parquet`` files or a warehouse. A derived table is read
    from the warehouse if it is up to date for the study, and otherwise computed from the sources.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.study = study
        self._warehouse = Warehouse(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a stored table by name without transforming it."""
        if self._warehouse.find(name):
            return self._warehouse.read(name)
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def trades(self) -> DataFrame:
        """Raw trades, priced in ETH."""
        return self.table("trades")

    @cached_property
    def collection_metadata(self) -> DataFrame:
        """Labels and token standards; one row per collection is expected."""
        return self.table("collection_metadata")

    @cached_property
    def rates_raw(self) -> DataFrame:
        """Raw USD-per-ETH rates by Unix time; one row per day is expected."""
        return self.table("rates_raw")

    @cached_property
    def rates_base(self) -> DataFrame:
        """Normalized rates for the study period, with date columns."""
        if "rates_base" in self._stored:
            return self.table("rates_base")
        return normalize_rates(self.rates_raw, self.study)

    @cached_property
    def trades_usd(self) -> DataFrame:
        """Trades with their USD amounts."""
        if "trades_usd" in self._stored:
            return self.table("trades_usd")
        return add_usd_values(self.trades, self.rates_base)

    @cached_property
    def trades_prefilter(self) -> DataFrame:
        """USD trades with price outliers removed."""
        if "trades_prefilter" in self._stored:
            return self.table("trades_prefilter")
        return drop_price_outliers(self.trades_usd, self.study)

    @cached_property
    def trades_filtered(self) -> DataFrame:
        """The analysis table: USD trades of active collections, with price outliers removed."""
        return self._keep_analysed(lambda trades: trades)

    def sales(self, *extra_columns: str, reread: bool = False) -> DataFrame:
        """Return analysis trades with a positive price and a non-null week, for use in market studies.

        Selects ``collection``, ``week_start``, ``price_usd`` and ``extra_columns``. Set ``reread``
        if the result will be scanned multiple times, so that any shuffle join runs only once.
        """

        def select_sales(trades: DataFrame) -> DataFrame:
            valid_sales = trades.filter(
                is_positive_finite("price_usd") & F.col("week_start").isNotNull()
            )
            return valid_sales.select(
                "collection", "week_start", "price_usd", *extra_columns
            )

        return self._keep_analysed(select_sales, reread)

    def _keep_analysed(
        self, prune: Callable[[DataFrame], DataFrame], reread: bool = False
    ) -> DataFrame:
        """Return the analysis trades, pruning rows and columns before the join to shuffle less data."""
        if "trades_filtered" in self._stored:
            return prune(self.table("trades_filtered"))
        active_collections = (
            evaluate_collection_filters(self.trades_usd, self.study)
            .filter("is_active")
            .drop("is_active")
        )
        pruned_trades = prune(
            self.trades_usd.filter(F.col("price_usd") <= self.study.max_price_usd)
        )
        joined = skew_join(
            pruned_trades, active_collections, ["collection"], reread=reread
        )
        return joined.filter(within_limits(self.study)).drop("cutoff_usd")

    @cached_property
    def _stored(self) -> list[str]:
        return list_up_to_date_tables(self._warehouse, self.study)


SALES_SQL = f"SELECT * FROM ({TRADES_FILTERED_SQL}) WHERE price_usd > 0 AND week_start IS NOT NULL"
