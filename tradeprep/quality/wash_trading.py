"""Detect likely wash trades, which inflate volume at plausible prices and so pass the price filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.config import DEFAULT_STUDY, Study
from tradeprep.dataset import SALES_SQL, Dataset
from tradeprep.functions.dates import SECONDS_PER_DAY
from tradeprep.operators.components import connected_components
from tradeprep.operators.scratch import materialize
from tradeprep.operators.skew import skew_join

_TRANSFER_KEYS = ["collection", "token_id", "seller_id", "buyer_id"]
_SALE_COLUMNS = ["trade_id", "timestamp", *_TRANSFER_KEYS]
_WALLET_PAIR_KEYS = ["collection", "token_id", "wallet_a", "wallet_b"]
_MICROS_PER_SECOND = 1_000_000


def flag_round_trips(
    trades: DataFrame, within_seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Return distinct self-sales and round trips, with ``pattern`` set to 'self' or 'round_trip'.

    A round trip is a sale with a reverse sale at most ``within_seconds`` away. A self-join would be
    quadratic for high-volume wallet pairs, so sales are grouped into time buckets of that length and
    reduced to the first and last timestamp per direction. A sale matches if and only if it is within
    ``within_seconds`` of such a range in the reverse direction, in the same or an adjacent bucket.
    """
    sales = materialize(
        _find_round_trip_candidates(trades).select(*_SALE_COLUMNS).distinct()
    ).withColumns(
        {
            "micros": F.unix_micros("timestamp"),
            "span": F.floor(F.unix_seconds("timestamp") / within_seconds),
        }
    )
    cross_wallet_sales = sales.filter("seller_id <> buyer_id")
    reverse_ranges = (
        cross_wallet_sales.groupBy(*_TRANSFER_KEYS, "span")
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .selectExpr(
            "collection",
            "token_id",
            "buyer_id AS seller_id",
            "seller_id AS buyer_id",
            "explode(sequence(span - 1, span + 1)) AS span",
            "first",
            "last",
        )
    )
    gap_micros = F.expr("greatest(first - micros, micros - last)")
    round_trips = skew_join(
        cross_wallet_sales, reverse_ranges, [*_TRANSFER_KEYS, "span"]
    )
    round_trips = (
        round_trips.filter(gap_micros <= within_seconds * _MICROS_PER_SECOND)
        .select(*_SALE_COLUMNS)
        .distinct()
    )
    self_sales = sales.filter("seller_id = buyer_id").select(*_SALE_COLUMNS)
    return self_sales.withColumn("pattern", F.lit("self")).unionByName(
        round_trips.withColumn("pattern", F.lit("round_trip"))
    )


def group_linked_wallets(trades: DataFrame) -> DataFrame:
    """Group wallets that have sold the same token to each other into connected components.

    ``group_id`` is the smallest wallet id in the component, and ``n_links`` is the wallet's degree.
    """
    edges = materialize(
        _with_wallet_pair(trades)
        .groupBy(*_WALLET_PAIR_KEYS)
        .agg(F.expr("min(seller_id) < max(seller_id) AS both_sold"))
        .filter("both_sold")
        .select("wallet_a", "wallet_b")
        .distinct()
    )
    degrees = (
        edges.select(F.explode(F.array("wallet_a", "wallet_b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_links"))
    )
    wallets = materialize(connected_components(edges).join(degrees, "node"))
    groups = wallets.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(wallets, groups, ["component"]).select(
        F.col("node").alias("wallet_id"), "group_id", "group_size", "n_links"
    )


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report self-sales and both legs of round trips completed within a week.

    Returns one row per distinct matching sale in the raw trades, at any price, with its ``pattern``.
    """
    return flag_round_trips(Dataset(spark, data_dir).trades)


def weekly_wash_volume(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report the share of the analysis table's weekly USD volume from self-sales and round trips.

    Round trips are detected in the raw trades, so a sale counts even if its other leg was filtered
    out.
    """
    dataset = Dataset(spark, data_dir, study)
    sales = dataset.sales(
        "trade_id", "timestamp", "token_id", "seller_id", "buyer_id", reread=True
    )
    flagged = skew_join(sales, flag_round_trips(dataset.trades), _SALE_COLUMNS, "left")
    return (
        flagged.groupBy("week_start")
        .agg(
            F.count("*").alias("n_trades"),
            F.count("pattern").alias("n_wash"),
            F.sum("price_usd").alias("volume_usd"),
            F.expr("sum(IF(pattern IS NULL, 0, price_usd))").alias("wash_usd"),
        )
        .withColumn("wash_share", F.expr("wash_usd / volume_usd"))
    )


def wash_trading_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of wallets connected by selling the same tokens to each other.

    Two wallets are linked if each has sold the other the same token, at any time. Returns one row per
    linked wallet, with the ``group_id`` and ``group_size`` of its connected component.
    """
    return group_linked_wallets(Dataset(spark, data_dir).trades)


def _with_wallet_pair(trades: DataFrame) -> DataFrame:
    return trades.dropna(subset=_TRANSFER_KEYS).selectExpr(
        "*",
        "least(seller_id, buyer_id) AS wallet_a",
        "greatest(seller_id, buyer_id) AS wallet_b",
    )


def _find_round_trip_candidates(trades: DataFrame) -> DataFrame:
    """Prefilter to sales whose wallet pair traded the token in both directions, including self-sales.

    The token and wallets are hashed into a single shuffle key. A collision only adds a false
    positive, which the exact check removes later.
    """
    sales = _with_wallet_pair(trades.dropna(subset="timestamp")).withColumn(
        "pair", F.xxhash64(*_WALLET_PAIR_KEYS)
    )
    is_bidirectional = F.expr(
        "bool_or(seller_id = wallet_a) AND bool_or(seller_id = wallet_b) AS both_ways"
    )
    pairs = (
        sales.groupBy("pair").agg(is_bidirectional).filter("both_ways").select("pair")
    )
    return skew_join(sales, pairs, ["pair"], "left_semi")


ROUND_TRIP_TRADES_SQL = """
WITH sales AS (
    SELECT * FROM (
        SELECT DISTINCT trade_id, timestamp, collection, token_id, seller_id, buyer_id FROM trades)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, CASE WHEN seller_id = buyer_id THEN 'self' ELSE 'round_trip' END AS pattern
FROM sales a
WHERE EXISTS (
    SELECT 1 FROM sales b
    WHERE a.collection = b.collection AND a.token_id = b.token_id
      AND a.seller_id = b.buyer_id AND a.buyer_id = b.seller_id
      AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 604800000000)
"""

WEEKLY_WASH_VOLUME_SQL = f"""
SELECT week_start, count(*) AS n_trades, count(pattern) AS n_wash, sum(price_usd) AS volume_usd,
       sum(if(pattern IS NULL, 0, price_usd)) AS wash_usd, wash_usd / volume_usd AS wash_share
FROM ({SALES_SQL}) LEFT JOIN ({ROUND_TRIP_TRADES_SQL})
     USING (trade_id, timestamp, collection, token_id, seller_id, buyer_id)
GROUP BY week_start
"""

WASH_TRADING_GROUPS_SQL = """
WITH RECURSIVE deals AS (
    SELECT DISTINCT collection, token_id, seller_id, buyer_id FROM trades WHERE seller_id <> buyer_id
), links AS (
    SELECT DISTINCT a.seller_id AS wallet_id, a.buyer_id AS partner
    FROM deals a JOIN deals b USING (collection, token_id)
    WHERE a.seller_id = b.buyer_id AND a.buyer_id = b.seller_id
), reach AS (
    SELECT wallet_id, wallet_id AS reached FROM links
    UNION
    SELECT reach.wallet_id, links.partner FROM reach JOIN links ON links.wallet_id = reach.reached
)
SELECT wallet_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.wallet_id = reach.wallet_id) AS n_links
FROM reach GROUP BY wallet_id
"""
