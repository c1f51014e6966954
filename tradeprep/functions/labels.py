"""Normalization of labels with inconsistent case and surrounding spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def is_blank(column: str) -> Column:
    """Check whether a string is empty or contains only spaces; null for null input."""
    return F.trim(column) == ""


def clean_label(column: str) -> Column:
    """Trim and lowercase a label, returning null if it is blank."""
    return F.when(~is_blank(column), F.lower(F.trim(column)))


def market_name() -> Column:
    """Return the normalized marketplace name used in reports, defaulting to ``unknown``."""
    return F.coalesce(clean_label("market"), F.lit(UNKNOWN)).alias("market")


MARKET_NAME_SQL = "coalesce(nullif(lower(trim(market, ' ')), ''), 'unknown')"
