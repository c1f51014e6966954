"""Test the quality, correction and threshold reports on small inputs against hand-computed results."""

from datetime import date
from math import inf, nan

from tests.tables import make_rate, make_trade, week
from tradeprep import Study
from tradeprep.corrections.duplicates import dedupe_trades
from tradeprep.corrections.last_known_rate import trades_usd_last_known_rate
from tradeprep.corrections.revisions import revision_impact
from tradeprep.quality import funnel, rates, wash_trading
from tradeprep.quality.lateness import delivery_lags
from tradeprep.quality.metadata import metadata_coverage
from tradeprep.quality.profile import trade_column_profile
from tradeprep.thresholds import activity
from tradeprep.thresholds.cutoffs import price_cutoffs
from tradeprep.thresholds.history import point_in_time_cutoffs
from tradeprep.thresholds.sweep import threshold_sweep


def january(day):
    return date(2021, 1, day)


# Require two active weeks per collection and keep prices up to its 75th percentile, capped at 100 USD.
STRICT_STUDY = Study(
    january(2),
    january(9),
    100,
    min_active_weeks=2,
    quantile_resolution=4,
    quantile_offset=3,
)
TRADES_FOR_ALL_OUTCOMES = [
    make_trade(1, timestamp=None, week_start=None),
    make_trade(2, "2021-01-09"),
    make_trade(3, "2021-01-08 23:59:59"),
    make_trade(4, price_eth=nan),
    make_trade(5, price_eth=100.5, collection=None),
    make_trade(6, price_eth=100, collection=None),
    make_trade(7, price_eth=4),
    make_trade(8, collection="a"),
    make_trade(9, price_eth=3),
    make_trade(10, price_eth=0, week_start=None),
    make_trade(11, price_eth=-1, week_start=week(1)),
]


def test_dropped_trades_report_first_matching_reason(report):
    actual = report(
        funnel.trade_drop_reasons,
        "trade_id",
        "reason",
        study=STRICT_STUDY,
        trades=TRADES_FOR_ALL_OUTCOMES,
    )
    assert [reason for _, reason in actual] == [
        "no_timestamp",
        "outside_period",
        "no_rate",
        "no_price",
        "above_cap",
        "no_collection",
        "above_cutoff",
        "few_weeks",
    ]


def test_funnel_counts_rate_join_duplicates_and_null_week(report):
    actual = report(
        funnel.weekly_filter_funnel,
        study=STRICT_STUDY,
        trades=TRADES_FOR_ALL_OUTCOMES,
        rates_raw=[make_rate("2021-01-04", 1)] * 2,
    )
    assert actual == [
        (None, 2, 3, 2, 2, 2),
        (week(0), 8, 14, 10, 6, 2),
        (week(1), 1, 2, 2, 2, 2),
    ]


def test_cutoffs_and_active_weeks_treat_null_collection_as_group(report):
    cutoffs = report(price_cutoffs, study=STRICT_STUDY, trades=TRADES_FOR_ALL_OUTCOMES)
    assert cutoffs == [(None, 2, 100.5, 0), ("A", 4, 3, 1), ("a", 1, 1, 0)]
    active_weeks = report(
        activity.collection_active_weeks,
        study=STRICT_STUDY,
        trades=TRADES_FOR_ALL_OUTCOMES,
    )
    assert active_weeks == [(None, 1, 1, False), ("A", 3, 2, True), ("a", 1, 1, False)]


def test_trades_with_rare_spelling_variant_are_filtered_out(report):
    actual = report(
        funnel.collection_spelling_variants,
        study=STRICT_STUDY,
        trades=TRADES_FOR_ALL_OUTCOMES,
    )
    assert actual == [("A", 8, 3, "A", 2), ("a", 1, 0, "A", 2)]


def test_threshold_sweep_handles_invalid_extreme_and_many_settings(report):
    beyond_year_9999 = 2_000_000_000
    settings = [
        {},
        {
            "min_active_weeks": 2,
            "max_price_usd": 100,
            "quantile_resolution": 4,
            "quantile_offset": 3,
        },
        {
            "min_active_weeks": 1,
            "start_date": -beyond_year_9999,
            "end_date": beyond_year_9999,
        },
        {"min_active_weeks": 0, "quantile_offset": 0},
        {"end_date": january(4)},
        {"start_date": date(2025, 4, 1)},
        {"max_price_usd": nan},
        {"quantile_offset": 1001},
        {"quantile_resolution": 0, "quantile_offset": 0},
        *[{"min_active_weeks": 3 + i % 18} for i in range(12_000)],
    ]
    settings = [setting | {"setting_id": i} for i, setting in enumerate(settings)]
    assert [
        row[1:]
        for row in report(
            threshold_sweep, trades=TRADES_FOR_ALL_OUTCOMES, study_settings=settings
        )
    ] == [
        (True, 7, 7, 0, 0),
        (True, 7, 5, 3, 1),
        (True, 7, 7, 5, 2),
        (True, 7, 4, 2, 2),
        (True, 0, 0, 0, 0),
        *[(False, None, None, None, None)] * 4,
        *[(True, 7, 7, 0, 0)] * 12_000,
    ]


def test_point_in_time_cutoffs_ignore_trades_from_later_months(report):
    rows = [
        make_trade(price_eth=1),
        make_trade(price_eth=9, week_start=week(1)),
        make_trade(price_eth=nan),
    ]
    rows += [make_trade(sold="2021-03-01", price_eth=2, week_start=None)] * 2
    study = Study(min_active_weeks=2, quantile_resolution=4, quantile_offset=3)
    quotes = [make_rate("2021-01-04", 1), make_rate("2021-03-01", 1)]
    actual = report(point_in_time_cutoffs, study=study, trades=rows, rates_raw=quotes)
    assert actual == [
        ("A", january(1), 2, 9, 2, True),
        ("A", date(2021, 3, 1), 4, 2, 1, False),
    ]


def test_lifecycles_count_streaks_and_gaps_in_whole_weeks(report):
    weeks = [week(0), january(10), week(1), week(5), week(7), week(8), week(9), None]
    rows = [make_trade(week_start=day, price_eth=None) for day in weeks] + [
        make_trade(collection="B"),
        make_trade(collection=None),
    ]
    assert report(activity.collection_lifecycles, trades=rows) == [
        ("A", week(0), week(9), 6, 3, 3, 3),
        ("B", week(0), week(0), 1, 1, 1, 0),
    ]


def test_cohorts_use_utc_month_and_count_reactivated_collections(report):
    rows = [
        make_trade(sold="2020-12-31 23:59:59"),
        make_trade(sold="2021-02-01"),
        make_trade(sold="2020-12-01", collection="B"),
    ]
    assert report(
        activity.cohort_survival,
        trades=[*rows, make_trade(collection="C", timestamp=None)],
    ) == [
        (date(2020, 12, 1), 0, 2, 2, 1),
        (date(2020, 12, 1), 2, 1, 2, 0.5),
    ]


def test_dedupe_keeps_latest_delivery_and_breaks_ties_by_greatest_row(report):
    rows = [
        make_trade(1, price_eth=9),
        make_trade(1, price_eth=2, delivered_on=january(9)),
    ]
    rows += [make_trade(2, price_eth=price) for price in (None, nan, inf)]
    rows += [
        make_trade(3, price_eth=nan, market=None, delivered_on=january(day))
        for day in (5, 6)
    ]
    rows += [make_trade(4, market="North", price_eth=7), make_trade(4, price_eth=None)]
    assert report(
        dedupe_trades, "trade_id", "price_eth", "n_copies", "has_conflict", trades=rows
    ) == [
        (1, 2, 2, True),
        (2, nan, 3, True),
        (3, nan, 2, False),
        (4, None, 2, True),
    ]


def test_last_known_rate_expires_after_seven_days_and_allows_later_same_day_quotes(
    report,
):
    quotes = [
        make_rate("2010-01-04", 9),
        make_rate("2010-01-04 23:00", 2),
        make_rate("2010-01-04 23:00", 3),
        make_rate("2010-01-05", 0),
    ]
    timestamps = ["2010-01-03 23:59", "2010-01-04", "2010-01-11 23:59", "2010-01-12"]
    rows = [make_trade(i, sold_at) for i, sold_at in enumerate(timestamps)] + [
        make_trade(4, timestamp=None)
    ]
    assert report(
        trades_usd_last_known_rate,
        "trade_id",
        "rate_date",
        "price_usd",
        trades=rows,
        rates_raw=quotes,
    ) == [
        (0, None, None),
        (1, date(2010, 1, 4), 3),
        (2, date(2010, 1, 4), 3),
        (3, None, None),
        (4, None, None),
    ]


def test_revision_impact_labels_collections_as_entered_left_or_changed(report):
    rows = [make_trade(i, collection=name) for i, name in enumerate("ABC")]
    revisions = [
        {"trade_id": 0, "revision_id": 1, "change_type": "delete"},
        make_trade(1, collection="B", price_eth=2, revision_id=2, change_type="upsert"),
        make_trade(2, collection="C", revision_id=3, change_type="upsert"),
        make_trade(9, collection="D", revision_id=4, change_type="upsert"),
    ]
    assert report(revision_impact, trades=rows, trade_revisions=revisions) == [
        ("A", 1, 0, 1, None, "left"),
        ("B", 1, 1, 1, 2, "changed"),
        ("D", 0, 1, None, 1, "entered"),
    ]


def test_reports_duplicate_missing_and_invalid_rates(report):
    quotes = [make_rate("2021-01-04", value) for value in (2, 2, 5, nan)] + [
        make_rate("2021-01-09", 1)
    ] * 2
    quotes += [
        make_rate("2021-01-05", nan),
        make_rate("2021-01-05", None),
        make_rate("2021-01-06", 0),
    ]
    rows = [make_trade(sold=f"2021-01-0{day}") for day in (4, 4, 5, 6, 7, 9)] + [
        make_trade(timestamp=None)
    ]
    report_kwargs = {"study": STRICT_STUDY, "trades": rows, "rates_raw": quotes}
    assert report(rates.rate_duplicate_dates, **report_kwargs) == [
        (january(4), 4, 2, 5, 2, 6),
        (january(5), 2, None, None, 1, 1),
    ]
    assert report(rates.rate_gaps, **report_kwargs) == [
        (january(2), january(3), 2, 0),
        (january(5), january(8), 4, 3),
    ]
    assert report(rates.rate_coverage_by_day, **report_kwargs) == [
        (None, 1, 0, "no_timestamp"),
        (january(4), 2, 4, "covered"),
        (january(5), 1, 2, "null_rate"),
        (january(6), 1, 1, "covered"),
        (january(7), 1, 0, "no_rate"),
        (january(9), 1, 0, "outside_period"),
    ]


def test_rate_spike_requires_deviation_above_factor_of_two_within_three_days(report):
    quotes = [make_rate("2021-01-04", value) for value in (10, 10, 10, 5, 20, 0, nan)]
    quotes += [
        make_rate("2021-01-07", 21),
        make_rate("2020-12-31", 99),
        make_rate("2021-02-01", -1),
    ]
    actual = report(rates.rate_spikes, trades=[make_trade()], rates_raw=quotes)
    assert actual == [(january(4), 0, 10, 1), (january(7), 21, 10, 0)]


def test_profile_counts_nans_and_signed_zeros_as_one_distinct_value_each(report):
    price_market_pairs = [
        (0.0, ""),
        (-0.0, "  "),
        (nan, "\t"),
        (nan, "a"),
        (None, "A"),
        (1, None),
    ]
    actual = report(
        trade_column_profile,
        trades=[
            make_trade(price_eth=price, market=market)
            for price, market in price_market_pairs
        ],
    )
    assert len(actual) == 12
    assert {
        ("market", 6, 1, 0, 2, 5),
        ("price_eth", 6, 1, 2, 0, 3),
        ("trade_id", 6, 0, 0, 0, 1),
    } < set(actual)


def test_token_type_conflicts_only_if_flag_is_false_and_never_true(report):
    flags = [
        ("A", False, None),
        ("B", False, False),
        ("B", True, None),
        ("C", None, None),
    ]
    metadata = [
        {"collection": name, "is_erc721": is_erc721, "is_erc1155": is_erc1155}
        for name, is_erc721, is_erc1155 in flags
    ]
    token_types = ("erc721", "ERC1155", None)
    rows = [
        make_trade(collection=name, token_type=token_type)
        for name in ("A", "B", "c", None)
        for token_type in token_types
    ]
    assert report(metadata_coverage, trades=rows, collection_metadata=metadata) == [
        ("A", 3, 1, "ok", 1),
        ("B", 3, 2, "repeated_metadata", 1),
        ("C", 0, 1, "never_traded", 0),
        ("c", 3, 0, "no_metadata", 0),
    ]


def test_round_trip_window_is_one_week_inclusive(report):
    reversed_parties = {"seller_id": 2, "buyer_id": 1}
    rows = [
        make_trade(1),
        make_trade(1),
        make_trade(2, "2021-01-11 12:00", **reversed_parties),
        make_trade(3, "2021-01-11 12:00:00.000001", **reversed_parties),
    ]
    rows += [
        make_trade(4, buyer_id=1),
        make_trade(5, buyer_id=1, token_id=None),
        make_trade(6, token_id="2", price_eth=2, **reversed_parties),
    ]
    actual = report(wash_trading.round_trip_trades, "trade_id", "pattern", trades=rows)
    assert actual == [(1, "round_trip"), (2, "round_trip"), (4, "self")]
    assert report(wash_trading.weekly_wash_volume, trades=rows) == [
        (week(0), 5, 3, 6, 3, 0.5)
    ]


def test_wash_trading_groups_link_wallets_only_through_same_token(report):
    sales = [
        (5, 3, "1"),
        (3, 5, "1"),
        (5, 7, "2"),
        (7, 5, "2"),
        (7, 8, "1"),
        (8, 7, "2"),
        (9, 9, "1"),
    ]
    rows = [
        make_trade(seller_id=seller, buyer_id=buyer, token_id=token)
        for seller, buyer, token in sales * 2
    ]
    assert report(wash_trading.wash_trading_groups, trades=rows) == [
        (3, 3, 3, 1),
        (5, 3, 3, 2),
        (7, 3, 3, 1),
    ]


def test_delivery_lags_ignore_redeliveries(report):
    rows = [make_trade(i) for i in range(19)] + [
        make_trade(0, delivered_on=january(31)),
        make_trade(19, delivered_on=january(14)),
    ]
    assert report(delivery_lags, trades=[*rows, make_trade(20, timestamp=None)]) == [
        (january(1), 20, 1, 1, 10, 10)
    ]
