"""Test the streaming jobs across restarts and replayed batches."""

import math
import struct
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.tables import make_arrow_table, make_df, make_rate, make_trade, values, week
from tradeprep import Study
from tradeprep.prepare import add_usd_values, normalize_rates
from tradeprep.sources.schemas import REVISION_SCHEMA, TRADE_SCHEMA
from tradeprep.streaming import activity, alerts, revisions, trades, volume
from tradeprep.streaming.deliveries import await_all, read_deliveries


@pytest.fixture
def rates(spark):
    return normalize_rates(
        make_df(spark, "rates_raw", [make_rate("2021-01-04", 100.0)])
    )


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes an input file, runs a job on it and replays the batch. The batch's
    commit log entry is deleted before the rerun to simulate a crash just before the commit.
    """

    def deliver_and_replay(start_job, rows, table="trades") -> None:
        batch_id = len(list(tmp_path.iterdir()))
        pq.write_table(make_arrow_table(table, rows), tmp_path / f"{batch_id}.parquet")
        schema = TRADE_SCHEMA if table == "trades" else REVISION_SCHEMA
        await_all(start_job(read_deliveries(spark, str(tmp_path), schema)))
        commit_dirs = list(
            Path(warehouse.location.removeprefix("file:")).glob("*/_progress/commits")
        )
        assert commit_dirs
        for commit_dir in commit_dirs:
            (commit_dir / str(batch_id)).unlink()
            (commit_dir / f".{batch_id}.crc").unlink(missing_ok=True)
        await_all(start_job(read_deliveries(spark, str(tmp_path), schema)))

    return deliver_and_replay


def test_converted_trades_are_appended_exactly_once(spark, warehouse, rates, deliver):
    first_batch = [make_trade(1), make_trade(1), make_trade(2, timestamp=None)]
    second_batch = [make_trade(1), make_trade(3, "2010-01-01")]
    for rows in (first_batch, second_batch):
        deliver(lambda stream: trades.convert_trades(stream, rates, warehouse), rows)
    expected_df = add_usd_values(
        make_df(spark, "trades", first_batch + second_batch), rates
    )
    assert_same_rows(warehouse.read(trades.CONVERTED_TRADES), expected_df)


def test_duplicates_are_dropped_regardless_of_lateness(warehouse, deliver):
    noncanonical_nan = struct.unpack(">d", bytes.fromhex("fff8000000000001"))[0]
    first_batch = [make_trade(1)] * 3 + [
        make_trade(2, price_eth=math.nan),
        make_trade(3, price_eth=0.0, timestamp=None),
    ]
    duplicate_rows = [
        make_trade(1),
        make_trade(2, price_eth=noncanonical_nan),
        make_trade(3, price_eth=-0.0, timestamp=None),
    ]
    distinct_rows = [
        make_trade(1, "2021-01-04 12:00:00.000001"),
        make_trade(1, market="north "),
        make_trade(2, price_eth=None),
        make_trade(4, market=None, token_type=""),
        make_trade(4, market="", token_type=None),
    ]
    for rows in (
        first_batch,
        [
            row | {"delivered_on": date(2030, 1, 1)}
            for row in duplicate_rows + distinct_rows
        ],
    ):
        deliver(lambda stream: trades.deduplicate_trades(stream, warehouse), rows)
    assert values(warehouse.read(trades.DISTINCT_TRADES), "trade_id") == [
        1,
        1,
        1,
        2,
        2,
        3,
        4,
        4,
    ]
    state_dir = Path(
        warehouse.path(trades.DISTINCT_TRADES).removeprefix("file:"),
        "_progress",
        "state",
    )
    assert any(state_dir.rglob("*.changelog")), "the state is not kept in RocksDB"


def test_late_rows_are_counted_and_stored_separately(warehouse, rates, deliver):
    def deliver_and_read_totals(*rows):
        deliver(
            lambda stream: volume.track_weekly_volume(stream, rates, warehouse), rows
        )
        return values(
            warehouse.read(volume.WEEKLY_VOLUME),
            "market",
            "n_trades",
            "volume_usd",
            "n_late",
        )

    assert deliver_and_read_totals(make_trade(1), make_trade(2, price_eth=0.0)) == [
        ("north", 1, 100, 0)
    ]
    assert deliver_and_read_totals(
        make_trade(3, market=" NORTH", delivered_on=date(2021, 1, 18)),
        make_trade(4, market=None, delivered_on=date(2021, 1, 19)),
    ) == [("north", 2, 200, 0), ("unknown", 0, 0, 1)]
    assert values(warehouse.read(volume.LATE_TRADES), "trade_id") == [4]


def test_active_collection_is_emitted_once_in_qualifying_batch(
    warehouse, rates, deliver
):
    study = Study(min_active_weeks=3)

    def deliver_and_read_active(*week_day_pairs):
        rows = [
            make_trade(week_start=week(week_index), delivered_on=date(2021, 6, day))
            for week_index, day in week_day_pairs
        ]
        deliver(
            lambda stream: activity.emit_active_collections(
                stream, rates, warehouse, study
            ),
            rows,
        )
        active_df = warehouse.read(activity.ACTIVE_COLLECTIONS)
        return values(active_df, *active_df.columns)

    expected = [("A", date(2021, 6, 1), date(2021, 6, 5), 1)]
    assert deliver_and_read_active((5, 1), (6, 2), (5, 3)) == []
    assert deliver_and_read_active((6, 4), (0, 5), (7, 6), (0, 7)) == expected
    assert (
        deliver_and_read_active(*[(week_index, 8) for week_index in range(9, 99)])
        == expected
    )
    assert values(warehouse.read(activity.PENDING_WEEKS), "week_start") == [
        week(5),
        week(6),
    ]


def test_alerts_use_fixed_historical_cutoffs(
    spark, warehouse, rates, deliver, either_scale
):
    history = [
        make_trade(collection=name, price_eth=2.0)
        for name in [None, *"ABCDEFGHIJKLMNOP"]
    ]
    alerts.store_history_cutoffs(
        warehouse, add_usd_values(make_df(spark, "trades", history), rates)
    )
    batches = [
        [
            make_trade(1, price_eth=2.0),
            make_trade(2, price_eth=9.0),
            make_trade(3, price_eth=math.nan),
        ],
        [
            make_trade(4, price_eth=3.0),
            make_trade(5, collection=None, price_eth=9.0),
            make_trade(6, price_eth=1e9),
        ],
    ]
    for batch in batches:
        rows = [row | {"delivered_on": date(2022, 1, 1)} for row in batch] + [
            make_trade(7, price_eth=1e9)
        ]
        deliver(
            lambda stream: alerts.emit_outlier_alerts(stream, rates, warehouse), rows
        )
    assert values(
        warehouse.read(alerts.ALERTS), "trade_id", "cutoff_usd", "reason"
    ) == [
        (2, 200, "above_cutoff"),
        (4, 200, "above_cutoff"),
        (6, 200, "above_cap"),
    ]


def test_upsert_keeps_latest_revisions_in_any_order_and_skips_replays(
    spark, warehouse, deliver
):
    def start_job(stream):
        return revisions.upsert_latest_revisions(stream, warehouse)

    rows = sorted(
        generate_edge_case_tables()["trade_revisions"],
        key=lambda row: row["delivered_on"],
    )
    for batch in (rows[:150], rows[150:], rows[:20]):
        deliver(start_job, batch, "trade_revisions")
    valid_rows = [row for row in rows if row["change_type"] in ("upsert", "delete")]
    latest_by_trade_id = {
        row["trade_id"]: row
        for row in sorted(valid_rows, key=lambda row: row["revision_id"])
    }
    assert_same_rows(
        revisions.read_latest_revisions(warehouse),
        make_df(spark, "trade_revisions", latest_by_trade_id.values()),
    )
    assert warehouse.version(revisions.REVISION_LOG).number == 3


def test_revisions_are_written_incrementally_until_compaction(
    spark, warehouse, deliver
):
    def deliver_and_count_written(release: int, n_trades: int) -> int:
        rows = [
            make_trade(i, revision_id=1000 * release + i, change_type="delete")
            for i in range(n_trades)
        ]
        deliver(
            lambda stream: revisions.upsert_latest_revisions(stream, warehouse),
            rows,
            "trade_revisions",
        )
        return spark.read.parquet(
            warehouse.version(revisions.REVISION_LOG).folders[-1]
        ).count()

    assert [
        deliver_and_count_written(1, 100),
        deliver_and_count_written(2, 3),
        deliver_and_count_written(3, 200),
    ] == [100, 3, 200]
    assert values(warehouse.read(revisions.REVISION_LOG), "revision_id") == list(
        range(3000, 3200)
    )


def test_stream_rejects_existing_batch_table_as_sink(spark, warehouse, rates, tmp_path):
    warehouse.replace(trades.CONVERTED_TRADES, spark.range(1))
    with pytest.raises(ValueError, match="no stream has written"):
        trades.convert_trades(read_deliveries(spark, str(tmp_path)), rates, warehouse)
