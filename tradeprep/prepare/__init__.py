"""DataFrame transformations for the four steps from raw rates and trades to the analysis table."""

from tradeprep.prepare.activity import keep_active_collections
from tradeprep.prepare.conversion import add_usd_values
from tradeprep.prepare.outliers import drop_price_outliers
from tradeprep.prepare.rates import normalize_rates

__all__ = [
    "add_usd_values",
    "drop_price_outliers",
    "keep_active_collections",
    "normalize_rates",
]
