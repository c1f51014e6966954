"""Readers for a data release: trades, collection metadata and the exchange-rate export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each header in the rate export to its column name and type in rates_raw.
RATE_CSV_FIELDS = {
    "Date(UTC)": ("date_utc", "string"),
    "UnixTimeStamp": ("unix_time", "bigint"),
    "Value": ("value", "double"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory's ``.parquet`` files, ignoring others such as notes and checksums."""
    return spark.read.parquet(
        folder, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )


def read_metadata_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the collection metadata with the file's own schema."""
    return spark.read.parquet(path)


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed rate export, failing on an unexpected header or a malformed line.

    Use ``tradeprep.sources.rate_downloads`` for downloads that may be corrupt.
    """
    raw_rates = spark.read.csv(
        path,
        schema=", ".join(f"`{header}` string" for header in RATE_CSV_FIELDS),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # Use a sentinel absent from the data so only unquoted empty fields are null; "" stays a string.
        nullValue="\0",
    )
    columns = []
    for header, (name, data_type) in RATE_CSV_FIELDS.items():
        raw_value = F.col(f"`{header}`")
        value = (
            raw_value
            if data_type == "string"
            else F.nullif(raw_value, F.lit("")).cast(data_type)
        )
        columns.append(value.alias(name))
    return raw_rates.select(*columns)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.concat_ws(":", F.count("*"), F.hex(digest))).first()[0]
