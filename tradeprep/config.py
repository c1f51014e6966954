"""Central configuration for the data preparation pipeline."""

from __future__ import annotations

import math
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction


@dataclass(frozen=True)
class Study:
    """Date range and thresholds used to select trades for the analysis table.

    Attributes:
        start_date: Start of the period (UTC, inclusive).
        end_date: End of the period (UTC, exclusive).
        max_price_usd: Maximum USD price to retain (inclusive).
        min_active_weeks: Minimum number of distinct weeks with retained trades per collection.
        quantile_resolution: Number of quantiles into which a collection's prices are divided.
        quantile_offset: Quantile used as the price cutoff; 999 of 1000 is the 99.9th percentile.
        approximate_cutoffs: Estimate the cutoffs in one pass instead of computing them exactly.
    """

    start_date: date = date(2017, 10, 19)
    end_date: date = date(2025, 4, 1)
    max_price_usd: float = 5_000_000.0
    min_active_weeks: int = 8
    quantile_resolution: int = 1000
    quantile_offset: int = 999
    approximate_cutoffs: bool = False

    def __post_init__(self) -> None:
        if self.start_date >= self.end_date:
            raise ValueError(
                f"start_date {self.start_date} must precede end_date {self.end_date}"
            )
        if math.isnan(self.max_price_usd):
            raise ValueError("max_price_usd must not be NaN")
        if self.quantile_resolution <= 0:
            raise ValueError("quantile_resolution must be positive")
        if not 0 <= self.quantile_offset <= self.quantile_resolution:
            raise ValueError(
                "quantile_offset must lie between 0 and quantile_resolution"
            )

    @property
    def days(self) -> range:
        """The study period as a range of epoch days."""
        return range(
            *[(day - date(1970, 1, 1)).days for day in (self.start_date, self.end_date)]
        )

    @property
    def cutoff_fraction(self) -> Fraction:
        """The fraction of a collection's prices at or below its cutoff."""
        return Fraction(self.quantile_offset, self.quantile_resolution)


DEFAULT_STUDY = Study()
DEFAULT_DATABASE = "tradeprep"


@dataclass(frozen=True)
class BuildConfig:
    """Input sources, output location and study parameters for a rebuild.

    Specify exactly one trade source and one rate source.

    Attributes:
        location: Root directory for the stored tables.
        database: Catalog database in which the tables are registered.
        trades_folder: Directory of Parquet files containing the released trades.
        trades_table: Catalog table or view containing the trades, read in place.
        metadata_file: Optional Parquet file containing the released collection metadata.
        rates_csv: Well-formed CSV file containing the daily exchange rates.
        rate_downloads: Directory of rate files that may overlap and contain malformed lines.
        rates_table: Catalog table or view containing the raw rates.
        line_separator: Line separator of the downloads; defaults to any standard line ending.
        trades_by_month: Partition the loaded trades by month of sale, enabling partition pruning
            when extending or repricing a period.
        by_week: Derived trade tables to partition by week and cluster by collection. This speeds up
            date range scans and, for trades_usd, lets updates rewrite only the affected weeks.
        study: Date range and thresholds.
    """

    location: str
    database: str = DEFAULT_DATABASE
    trades_folder: str | None = None
    trades_table: str | None = None
    metadata_file: str | None = None
    rates_csv: str | None = None
    rate_downloads: str | None = None
    rates_table: str | None = None
    line_separator: str | None = None
    trades_by_month: bool = False
    by_week: Sequence[str] = ()
    study: Study = DEFAULT_STUDY

    def __post_init__(self) -> None:
        for source_fields in (
            ("trades_folder", "trades_table"),
            ("rates_csv", "rate_downloads", "rates_table"),
        ):
            if sum(getattr(self, name) is not None for name in source_fields) != 1:
                raise ValueError(f"name exactly one of {', '.join(source_fields)}")
        unknown_tables = set(self.by_week) - {
            "trades_usd",
            "trades_prefilter",
            "trades_filtered",
        }
        if unknown_tables:
            raise ValueError(
                f"by_week names tables that are not derived trades: {sorted(unknown_tables)}"
            )

    @classmethod
    def from_toml(cls, path: str) -> BuildConfig:
        """Load a TOML file whose keys match the attributes, with study parameters under ``[study]``."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        return cls(**settings | {"study": Study(**settings.get("study", {}))})
