"""Read and validate downloaded rate files, which may contain malformed lines.

Lines are validated against the exact format before casting, because a permissive CSV reader would
parse a value such as "1,5" or a line with a fourth field into a wrong rate. Both classifiers return
``file_name``, ``line`` and ``status``; headers and empty lines are marked as skipped.
"""

from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeprep.operators.scratch import new_scratch_path
from tradeprep.operators.skew import skew_join
from tradeprep.sources.files import Folder

LINE_STATUSES = ("good", "rejected", "skipped")

# Three fields, each unquoted or fully quoted: any text, integer epoch seconds, a plain decimal.
_VALID_LINE_PATTERN = (
    r'\A("[^"]*"|[^",]*),("?)([0-9]{0,18})\2,("?)((?:[0-9]+(?:\.[0-9]+)?)?)\4\z'
)
_DATE_GROUP, _TIME_GROUP, _VALUE_GROUP = 1, 3, 5
_CSV_GLOB = "*.[cC][sS][vV]"


def read_download_lines(
    spark: SparkSession, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Read lines from a directory's ``.csv`` files (case-insensitive), accepting any line ending by default."""

    def read_lines(path: str, prefix: str = "") -> DataFrame:
        # Spark URI-encodes the file name. Escape literal plus signs so they are not decoded as spaces.
        name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
        return spark.read.text(
            path, lineSep=line_separator, pathGlobFilter=_CSV_GLOB
        ).select(
            F.substr(name, F.lit(len(prefix) + 1)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
        )

    # Spark ignores files whose names start with an underscore or a dot, so read those from renamed copies.
    source = Folder(spark, folder)
    hidden_files = [
        name
        for name in source.names()
        if name.startswith(("_", ".")) and fnmatch(name, _CSV_GLOB)
    ]
    lines = read_lines(folder).filter(~F.col("file_name").isin(hidden_files))
    if not hidden_files:
        return lines
    staging_dir = Folder(spark, new_scratch_path(spark))
    prefix = "copy"
    for name in hidden_files:
        staging_dir.copy_in(source, name, prefix + name)
    return lines.union(read_lines(staging_dir.path, prefix))


def classify_file_lines(lines: DataFrame) -> DataFrame:
    """Classify the lines returned by ``read_download_lines``."""
    # Each block is read by one task, so a window partition is no larger than an input split.
    row_in_block = F.row_number().over(
        Window.partitionBy("file_name", "block").orderBy("line_id")
    )
    return _classify_lines(lines, (F.col("block") == 0) & (row_in_block == 1))


def classify_download_lines(lines: DataFrame) -> DataFrame:
    """Classify lines already loaded into a table with ``line_id``, ``file_name`` and ``line`` columns."""
    headers = lines.groupBy("file_name").agg(F.min("line_id").alias("header_id"))
    return _classify_lines(
        skew_join(lines, headers, ["file_name"]), F.col("line_id") == F.col("header_id")
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``file_name`` and the rates_raw columns. Empty fields become null."""

    def extract_field(group: int) -> Column:
        text = F.btrim(F.regexp_extract("line", _VALID_LINE_PATTERN, group), F.lit('"'))
        return F.nullif(text, F.lit(""))

    return lines.filter("status = 'good'").select(
        "file_name",
        extract_field(_DATE_GROUP).alias("date_utc"),
        extract_field(_TIME_GROUP).cast("bigint").alias("unix_time"),
        extract_field(_VALUE_GROUP).cast("double").alias("value"),
    )


def _classify_lines(lines: DataFrame, is_header: Column) -> DataFrame:
    status = (
        F.when(is_header | (F.col("line") == ""), "skipped")
        .when(F.col("line").rlike(_VALID_LINE_PATTERN), "good")
        .otherwise("rejected")
    )
    return lines.select("file_name", "line", status.alias("status"))


DOWNLOADED_RATES_SQL = r"""
WITH body AS (
    SELECT * FROM rate_csv_lines QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
), split AS (
    SELECT file_name, regexp_extract(
        line, '^("[^"]*"|[^",]*),("[^"]*"|[^",]*),("[^"]*"|[^",]*)$', ['day', 'time', 'rate']) AS f
    FROM body
    WHERE regexp_full_match(line, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*)){2}')
), bare AS (
    SELECT file_name, trim(f.day, '"') AS a, trim(f.time, '"') AS b, trim(f.rate, '"') AS c
    FROM split
)
SELECT file_name, nullif(a, '') AS date_utc, TRY_CAST(b AS BIGINT) AS unix_time,
       TRY_CAST(c AS DOUBLE) AS value
FROM bare
WHERE regexp_full_match(b, '[0-9]{0,18}') AND regexp_full_match(c, '([0-9]+(\.[0-9]+)?)?')
"""
