"""A small synthetic dataset with deliberate data quality issues and key skew."""

import math
import random
from datetime import date, timedelta

from tests.tables import Record, parse_utc, make_rate, make_trade

_START = parse_utc("2021-10-04")
_DAYS = 210
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.5,
    1e-9,
    2500.0,
    1e18,
]
_EDGE_CASE_TRADE_VALUES = {
    "timestamp": [
        None,
        parse_utc("1969-12-31 23:59:59.5"),
        parse_utc("2017-10-18 23:59:59.999999"),
        parse_utc("2017-10-19"),
        parse_utc("2025-03-31 23:59:59.999999"),
        parse_utc("2025-04-01"),
        parse_utc("2025-06-30 12:00"),
    ],
    "week_start": [None, date(2021, 11, 3), date(2021, 11, 10), date(2020, 1, 6)],
    "market": [None, "", "  ", " North", "SOUTH ", "\twest", "Été"],
    "token_type": [None, "erc721", "erc1155", "ERC20", "ERC721 "],
    "collection": [None, "", " ", "0XHOT", "0xhot "],
    "token_id": [None, "", "01", "9" * 78],
    "seller_id": [None, -(2**63), 2**63 - 1],
    "buyer_id": [None, -(2**63), 2**63 - 1],
    "price_eth": _EDGE_CASE_AMOUNTS,
    "fee_eth": _EDGE_CASE_AMOUNTS,
}
_HEADER = '"Date(UTC)","UnixTimeStamp","Value"'
_CSV_LINE_TEMPLATES = [
    "1/1/2022,{time},{value}",
    '"1/1/2022, UTC","{time}",{value}',
    ',"{time}","{value}"',
    '"",,""',
    '"x","{time}",',
    '"x","{time}","0"',
    '"x","{time}","1,5"',
    '"x","{time}","n/a"',
    '"x","{time}","1e3"',
    '"x","{time}","12."',
    '"x","{time}", {value}',
    '"x","{time}","{value}',
    '"x","{time}","{value}",',
    '"a""b","{time}","{value}"',
    '"x","-{time}","{value}"',
    '"x","1234567890123456789","{value}"',
    '"x","999999999999999999","{value}"',
    '"x","{time}","٣"',
    '"x","{time}"',
    "<p>export stopped</p>",
    " ",
    "",
    _HEADER,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate all six tables. One hot collection has half of the trades, mostly for a single token."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    return {
        "trades": trades,
        "rates_raw": _generate_rates(rng),
        "collection_metadata": _generate_metadata(rng),
        "rate_csv_lines": _generate_download_lines(rng),
        "trade_revisions": _generate_revisions(rng, trades),
        "study_settings": _generate_settings(),
    }


def _generate_trades(rng: random.Random) -> list[Record]:
    rows = []
    for trade_id in range(5000):
        is_hot = rng.random() < 0.5
        collection_idx = int(45 * rng.random() ** 3)
        traded_at = _START + timedelta(
            hours=rng.randrange(24 * (_DAYS if collection_idx < 36 else 50))
        )
        seller_id = rng.randrange(60)
        row = make_trade(
            trade_id,
            traded_at,
            collection="0xhot" if is_hot else f"0x{collection_idx:02x}",
            market=rng.choice(["north", "south", "west"]),
            token_type=rng.choice(["ERC721"] * 4 + ["ERC1155"]),
            token_id="7" if is_hot and rng.random() < 0.7 else str(rng.randrange(9)),
            seller_id=seller_id,
            buyer_id=seller_id + rng.choice([-1, 0, 1] + [100] * 30),
            price_eth=(1 + (traded_at.month in (1, 2)) * 9)
            * rng.randrange(1, 400)
            / 128,
        )
        row["delivered_on"] += timedelta(days=rng.choice([0] * 9 + [rng.randrange(90)]))
        for column, edge_values in _EDGE_CASE_TRADE_VALUES.items():
            if rng.random() < (0.004 if is_hot and column == "price_eth" else 0.02):
                row[column] = rng.choice(edge_values)
        rows.append(row)

    for original in rng.sample(rows, 200):
        column = rng.choice(list(_EDGE_CASE_TRADE_VALUES))
        value_override = {column: rng.choice(_EDGE_CASE_TRADE_VALUES[column])}
        redelivery = {
            "delivered_on": original["delivered_on"]
            + timedelta(days=rng.choice([0, 300]))
        }
        rows.append(original | redelivery | rng.choice([{}, value_override]))
    rows += [
        make_trade(9000, "2021-12-01 08:00", collection="0x01", price_eth=0.75)
    ] * 400
    rng.shuffle(rows)
    return rows


def _generate_rates(rng: random.Random) -> list[Record]:
    days = [_START + timedelta(days=day) for day in range(_DAYS) if not 40 <= day < 50]
    boundary_dates = [
        "1969-12-30",
        "2017-10-18",
        "2017-10-19",
        "2025-03-31",
        "2025-04-01",
        "2025-06-30",
    ]
    rows = [make_rate(day, 2000.0) for day in boundary_dates]
    for day in days:
        edge_value = rng.choice([None, math.nan, 0.0, -3.0, 30000.0])
        rows.append(
            make_rate(
                day,
                edge_value if rng.random() < 0.06 else float(rng.randrange(1500, 2500)),
            )
        )
        if rng.random() < 0.06:
            rows.append(
                rng.choice([rows[-1], make_rate(day + timedelta(hours=23), 1800.0)])
            )
    rows.append(make_rate("2019-05-05", math.inf))
    return (
        rows
        + [
            {"unix_time": unix_time, "value": 1.0}
            for unix_time in (None, 2**63 - 1, -(2**63))
        ]
        + [{}]
    )


def _generate_metadata(rng: random.Random) -> list[Record]:
    collections = ["0xhot", "", "0xunused", *[f"0x{i:02x}" for i in range(2, 45)]]
    return [
        {
            "collection": collection,
            "name": rng.choice([None, "", "Plain Name", 'Quoted "name"\nwith a break']),
            "description": rng.choice([None, "", "päinted pixel " * 3000, "fast game"]),
            "category": rng.choice(
                [None, "", " ", "art", " Art ", "GAME", "music", "unknown"]
            ),
            "confidence": rng.choice(
                [None, math.nan, math.inf, -1.0, 0.5, 0.5, 0.9, 85.0]
            ),
            "is_erc721": rng.choice([None, True, False]),
            "is_erc1155": rng.choice([None, True, False]),
            "royalty_percent": rng.choice(
                [None, math.nan, -2.0, 0.0, 2.5, 100.0, 750.0]
            ),
        }
        for collection in collections
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]


def _generate_download_lines(rng: random.Random) -> list[Record]:
    lines = []
    for file_name in (
        "rates_2025-08-01.csv",
        "rates 2025+07.csv",
        "rates_2025-07-01.csv",
    ):
        lines.append((file_name, "﻿" + _HEADER))
        for template in _CSV_LINE_TEMPLATES + ['"1/1/2022","{time}","{value}"'] * 40:
            unix_time = int(_START.timestamp()) + 43_200 * rng.randrange(2 * 70)
            lines.append(
                (
                    file_name,
                    template.format(
                        time=unix_time, value=rng.randrange(6000, 9000) / 4
                    ),
                )
            )
    rows = [
        {"line_id": 3 * i, "file_name": file_name, "line": line}
        for i, (file_name, line) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_revisions(rng: random.Random, trades: list[Record]) -> list[Record]:
    deletes = [("delete", row) for row in trades if row["collection"] == "0x1e"]
    backfills = [
        (
            "upsert",
            make_trade(
                20_000 + i, _START + timedelta(weeks=10 + i), collection="0xnew"
            ),
        )
        for i in range(14)
    ]
    change_types = ["upsert"] * 5 + ["delete", "delete", "UPSERT", "", None]
    corrections = [
        (
            rng.choice(change_types),
            rng.choice(trades) | {"trade_id": rng.randrange(4900, 5020)},
        )
        for _ in range(300)
    ]
    rows = [
        {"revision_id": i, "change_type": change_type}
        | ({"trade_id": row["trade_id"]} if change_type == "delete" else row)
        | {"delivered_on": date(2025, 10, rng.randint(1, 31))}
        for i, (change_type, row) in enumerate(deletes + backfills + corrections)
    ]
    return rows + rng.sample(rows, 30)


def _generate_settings() -> list[Record]:
    overrides = [
        {},
        {"quantile_offset": 0},
        {"quantile_resolution": 2, "quantile_offset": 1, "min_active_weeks": 0},
        {"quantile_resolution": 2**31 - 1, "quantile_offset": 2**30},
        {
            "start_date": date(1900, 1, 1),
            "end_date": date(9999, 12, 31),
            "max_price_usd": math.inf,
        },
        {
            "start_date": date(2022, 1, 1),
            "max_price_usd": 3000.0,
            "min_active_weeks": 3,
        },
        {"start_date": date(2001, 1, 1), "end_date": date(2001, 1, 2)},
        {"max_price_usd": -1.0, "min_active_weeks": -5},
        {"max_price_usd": math.nan},
        {"quantile_resolution": 0, "quantile_offset": 0},
        {"quantile_offset": -1},
        {"start_date": date(2025, 4, 1)},
    ]
    return [{"setting_id": i} | override for i, override in enumerate(overrides)]
