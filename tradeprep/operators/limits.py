"""Size thresholds that operators use to choose a plan. They affect speed and memory, never results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tradeprep.broadcastBytes"
GROUP_ROWS_KEY = "spark.tradeprep.groupRows"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group sent to a single task. Larger groups count as skewed."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
