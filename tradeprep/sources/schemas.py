"""Expected source table schemas and schema validation."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql.types import StructType

TRADE_SCHEMA = (
    "trade_id bigint, timestamp timestamp, week_start date, market string, token_type string, "
    "collection string, token_id string, seller_id bigint, buyer_id bigint, price_eth double, "
    "fee_eth double, delivered_on date"
)
TRADE_COLUMNS = tuple(field.split()[0] for field in TRADE_SCHEMA.split(", "))
REVISION_SCHEMA = f"revision_id bigint, change_type string, {TRADE_SCHEMA}"

# Columns added by USD conversion. Raw trades must not already contain them.
USD_COLUMNS = ("usd_eth_rate", "price_usd", "fee_usd")

# The documented columns of each source table. Extra columns are allowed and passed through.
EXPECTED_TYPES = {
    "trades": {
        "timestamp": "timestamp",
        "week_start": "date",
        "market": "string",
        "token_type": "string",
        "collection": "string",
        "price_eth": "double",
        "fee_eth": "double",
    },
    "collection_metadata": {"category": "string", "confidence": "double"},
    "rates_raw": {"date_utc": "string", "unix_time": "bigint", "value": "double"},
}


class SchemaError(ValueError):
    """Raised when a source column is missing, has the wrong type or uses a reserved name."""


class ColumnFinding(NamedTuple):
    """The result of validating one column against the expected schema."""

    table_name: str
    column_name: str
    expected_type: str | None
    found_type: str | None
    status: str

    @property
    def is_fault(self) -> bool:
        """Whether this finding would make downstream tables incorrect or impossible to build."""
        return self.status in ("clash", "missing", "wrong_type")


def compare_schemas(schemas: Mapping[str, StructType]) -> list[ColumnFinding]:
    """Return one finding per expected or actual source column, matching names case-insensitively."""
    findings = []
    for table, schema in schemas.items():
        expected = EXPECTED_TYPES[table]
        actual = {field.name.lower(): field.dataType.simpleString() for field in schema}
        for column in actual | expected:
            if table == "trades" and column in USD_COLUMNS:
                status = "clash"
            elif column not in actual:
                status = "missing"
            elif column not in expected:
                status = "extra"
            else:
                status = "ok" if actual[column] == expected[column] else "wrong_type"
            findings.append(
                ColumnFinding(
                    table, column, expected.get(column), actual.get(column), status
                )
            )
    return findings


def require_schemas(schemas: Mapping[str, StructType]) -> None:
    """Validate the source schemas, raising a single ``SchemaError`` that lists all errors."""
    errors = [finding for finding in compare_schemas(schemas) if finding.is_fault]
    if errors:
        raise SchemaError(_format_schema_errors(errors))


def _format_schema_errors(errors: Iterable[ColumnFinding]) -> str:
    return "; ".join(
        f"{error.table_name}.{error.column_name}: {error.status} "
        f"(expected {error.expected_type or 'none'}, found {error.found_type or 'none'})"
        for error in errors
    )
