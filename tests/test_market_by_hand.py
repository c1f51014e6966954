"""Tests for the market reports, using small inputs and hand-calculated expected results."""

from datetime import date
from math import inf, log, nan, sqrt

from tests.tables import make_rate, make_trade, week
from tradeprep.market import (
    categories,
    concentration,
    marketplaces,
    panel,
    returns,
    wallets,
)
from tradeprep.market.rates import weekly_rates
from tradeprep.market.repeat_sales import repeat_sale_pairs
from tradeprep.market.summary import price_summary


def make_sale(week_index, price, collection="A", **overrides):
    return (
        make_trade(collection=collection, week_start=week(week_index), price_eth=price)
        | overrides
    )


def make_weekly_sales(collection, *prices):
    """Return one sale per week starting at week 0, skipping weeks whose price is None."""
    return [
        make_sale(i, price, collection)
        for i, price in enumerate(prices)
        if price is not None
    ]


def make_category_metadata(**category_by_collection):
    return [
        {"collection": collection, "category": category}
        for collection, category in category_by_collection.items()
    ]


INVALID_SALES = [
    make_sale(0, 0),
    make_sale(0, -1),
    make_sale(0, nan),
    make_sale(0, None),
    make_sale(0, 1, week_start=None),
    make_sale(0, 1, None),
]


def test_weekly_rates_use_latest_valid_quote_per_day(report):
    monday_rates = [
        make_rate("2021-01-04", 9),
        make_rate("2021-01-04 08:00", 1),
        make_rate("2021-01-04 08:00", 2),
    ]
    invalid_rates = [
        make_rate("2021-01-04 23:00", value) for value in (0, nan, inf, None)
    ]
    later_rates = [
        make_rate("2021-01-10 23:59:59", 4),
        make_rate("2021-01-11", 8),
        make_rate("2021-01-25", 5),
        make_rate("2025-04-01", 1),
    ]
    assert report(
        weekly_rates, rates_raw=monday_rates + invalid_rates + later_rates
    ) == [
        (week(0), 2, 2, 4, 2, 4, 3, None),
        (week(1), 1, 8, 8, 8, 8, 8, log(2)),
        (week(3), 1, 5, 5, 5, 5, 5, None),
    ]


def test_panel_uses_lower_median_and_breaks_ties_by_id_then_price(report):
    rows = [
        make_sale(0, 5),
        make_sale(0, 4, buyer_id=None),
        make_sale(0, 1, trade_id=2),
        make_sale(0, 3, trade_id=2, buyer_id=7),
    ]
    assert report(panel.collection_week_panel, trades=rows + INVALID_SALES) == [
        ("A", week(0), 4, 2, 13, 1, 3, 5, 4, 3)
    ]


def test_filled_panel_forward_fills_prices_and_truncates_weeks_to_monday(report):
    rows = [
        make_sale(0, 2),
        make_sale(0, 6, week_start=date(2021, 1, 10)),
        make_sale(3, 7),
    ]
    assert [row[1:] for row in report(panel.filled_week_panel, trades=rows)] == [
        (week(0), 2, 8, 2, 0),
        (week(1), 0, 0, 2, 1),
        (week(2), 0, 0, 2, 2),
        (week(3), 1, 7, 7, 0),
    ]


def test_returns_are_null_after_gaps_and_volatility_requires_four_returns_in_77_days(
    report,
):
    rows = make_weekly_sales("A", 1, 2, 1, 2, 1) + [make_sale(12, 4), make_sale(14, 3)]
    columns = ("week_start", "log_return", "volatility", "drawdown")
    assert report(returns.collection_weekly_returns, *columns, trades=rows) == [
        (week(0), None, None, 0),
        (week(1), log(2), None, 0),
        (week(2), -log(2), None, 0.5),
        (week(3), log(2), None, 0),
        (week(4), -log(2), log(2) * sqrt(4 / 3), 0.5),
        (week(12), None, log(2) * sqrt(4 / 3), 0),
        (week(14), None, None, 0.25),
    ]


def test_price_index_weights_by_both_weeks_and_is_flat_without_returns(report):
    rows = make_weekly_sales("A", 1, 4, None, 6, 3) + make_weekly_sales("B", 10, 10)
    assert report(returns.weekly_price_index, trades=rows) == [
        (week(1), 2, log(2), log(4) * 5 / 25, 200),
        (week(4), 1, -log(2), -log(2), 100),
    ]


def test_beta_requires_eight_weeks_and_nonconstant_rate(report):
    def make_weekly_rates(*closes):
        return [make_rate("2021-01-04", 1)] + [
            make_rate(f"{week(i)} 09:00", close) for i, close in enumerate(closes)
        ]

    rows = make_weekly_sales(
        "A", 1, 12, 9, 108, 81, 972, 729, 8748, 6561
    ) + make_weekly_sales("B", *range(1, 9))
    assert report(
        returns.collection_eth_betas,
        trades=rows,
        rates_raw=make_weekly_rates(*[1, 2] * 5),
    ) == [("A", 8, 2, log(3))]
    assert (
        report(
            returns.collection_eth_betas,
            trades=rows,
            rates_raw=make_weekly_rates(*[3] * 10),
        )
        == []
    )


def test_momentum_breaks_ties_by_name_and_skips_weeks_with_fewer_than_five_collections(
    report,
):
    price_series = {
        "A": (1, 2, 2, 1),
        "B": (1, 2, 6, 1),
        "C": (2, 1, 4, 1),
        "D": (1, 3, 3, 1),
        "E": (1, 4, 2),
        "F": (1, 5, 1),
    }
    rows = [
        row
        for name, prices in price_series.items()
        for row in make_weekly_sales(name, *prices)
    ]
    assert report(returns.momentum_portfolios, trades=rows) == [
        (week(2), 1, 2, 1.25, 2.5),
        (week(2), 2, 1, 2, 3),
        (week(2), 3, 1, 3, 1),
        (week(2), 4, 1, 4, 0.5),
        (week(2), 5, 1, 5, 0.2),
    ]


def test_top_collections_break_ties_by_code_point_and_omit_previous_rank_outside_top_ten(
    report,
):
    rows = [make_sale(0, 1, name) for name in "aBCDEFGHIJK"] + [
        make_sale(1, 2, "a"),
        make_sale(1, 1, "K"),
        make_sale(3, 1, "K"),
    ]
    assert report(concentration.weekly_top_collections, trades=rows)[9:] == [
        (week(0), 10, "K", 1, 1, None),
        (week(1), 1, "a", 2, 1, None),
        (week(1), 2, "K", 1, 1, 10),
        (week(3), 1, "K", 1, 1, None),
    ]


def test_concentration_with_unequal_equal_and_near_zero_volumes(report):
    rows = [
        make_sale(0, 1),
        make_sale(0, 3, "B"),
        *[make_sale(1, 5, f"c{i}") for i in range(20)],
        make_sale(2, 1e-200),
    ]
    assert report(concentration.weekly_concentration, trades=rows) == [
        (week(0), 2, 0.625, 1, 0.25),
        (week(1), 20, 0.05, 0.5, 0),
        (week(2), 1, 1, 1, 0),
    ]


def test_four_week_shares_include_inactive_markets_for_21_days(report):
    rows = [
        make_sale(0, 1, market=None),
        make_sale(0, 2, market=" "),
        make_sale(0, 1, market="North "),
        make_sale(3, 4),
        make_sale(4, 2),
    ]
    assert report(marketplaces.weekly_market_shares, trades=rows + INVALID_SALES) == [
        (week(0), "north", 1, 1, 0.25, 0.25),
        (week(0), "unknown", 2, 3, 0.75, 0.75),
        (week(3), "north", 1, 4, 1, 0.625),
        (week(4), "north", 1, 2, 1, 1),
    ]


def test_out_of_range_fees_and_royalties_are_ignored(report):
    rows = [make_sale(0, 10, fee_eth=fee) for fee in (0, 10, 10.1, -1, nan)] + [
        make_sale(0, 3, "B", fee_eth=None, market="x")
    ]
    royalties = [
        {"collection": "A", "royalty_percent": percent}
        for percent in (2, 10, 250, nan, None)
    ]
    assert report(
        marketplaces.fees_and_royalties, trades=rows, collection_metadata=royalties
    ) == [
        ("north", date(2021, 1, 1), 50, 10, 0.5, 5),
        ("x", date(2021, 1, 1), 3, 0, None, 0),
    ]


def test_price_summary_distinguishes_null_token_type_from_totals(report):
    rows = [
        make_sale(0, 1),
        make_sale(0, 2, token_type="erc721"),
        make_sale(0, 3, "B"),
        make_sale(0, 10, token_type=None),
    ]
    overall_stats = (4, 2, 4, sqrt(50 / 3), 1, 2, 3, 10)
    erc721_stats = (3, 2, 2, 1, 1, 2, 3, 3)
    null_type_stats = (1, 1, 10, None, 10, 10, 10, 10)
    assert report(price_summary, trades=rows + INVALID_SALES) == [
        ("all", None, None, *overall_stats),
        ("type", None, None, *null_type_stats),
        ("type", None, "ERC721", *erc721_stats),
        ("year", 2021, None, *overall_stats),
        ("year_type", 2021, None, *null_type_stats),
        ("year_type", 2021, "ERC721", *erc721_stats),
    ]


def test_repeat_sales_are_deduplicated_and_paired_with_previous_sale(report):
    rows = [
        make_trade(2, price_eth=4),
        make_trade(1, price_eth=9),
        make_trade(1, price_eth=2),
        make_trade(0, "2021-01-05", price_eth=1),
    ]
    rows += [
        make_trade(5, token_id="01"),
        make_trade(6, token_type="ERC1155"),
        make_trade(7, token_id=None),
        make_trade(8, token_id=None),
    ]
    assert report(
        repeat_sale_pairs,
        trades=rows,
        rates_raw=[make_rate("2021-01-04", 1), make_rate("2021-01-05", 1)],
    ) == [
        ("A", "1", 0, 1, 2, 4, 1, -log(4)),
        ("A", "1", 2, 4, 1, 2, 0, log(2)),
    ]


def test_metadata_join_takes_all_columns_from_highest_confidence_row(report):
    rows = [
        ("A", " Game", 0.9, 1),
        ("A", "ART ", 0.9, nan),
        ("A", "art", 0.9, 5),
        ("A", "a", nan, 0),
    ]
    columns = ("collection", "category", "confidence", "royalty_percent")
    metadata = [
        dict(zip(columns, row, strict=True)) for row in [*rows, ("B", " ", nan, nan)]
    ]
    trades = [make_sale(0, -1, name) for name in "ABa"]
    actual = report(
        categories.trades_with_metadata, trades=trades, collection_metadata=metadata
    )
    assert [row[2:] for row in actual] == [
        ("A", -1, True, "art", 0.9, 5),
        ("B", -1, True, None, None, None),
        ("a", -1, False, None, None, None),
    ]


def test_category_volume_defaults_to_unknown_and_deduplicates_labels(report):
    rows = [make_sale(0, 1), make_sale(0, 2, "B"), make_sale(0, 9, "C")]
    metadata = make_category_metadata(A="Art", B="art ", C="") * 2
    assert report(
        categories.category_weekly_volume, trades=rows, collection_metadata=metadata
    ) == [
        (week(0), "art", 2, 2, 3, 1, 0.25),
        (week(0), "unknown", 1, 1, 9, 9, 0.75),
    ]


def test_correlations_require_eight_weeks_and_are_null_for_constant_series(report):
    rows = (
        make_weekly_sales("A", *[1, 2] * 5)
        + make_weekly_sales("B", *[3, 1] * 5)
        + make_weekly_sales("C", *[5] * 9)
        + make_weekly_sales("D", *range(1, 9))
    )
    metadata = make_category_metadata(A="a", B="b", D="d")
    actual = report(
        categories.category_return_correlations,
        trades=rows,
        collection_metadata=metadata,
    )
    assert actual == [
        ("a", "b", 9, -1),
        ("a", "unknown", 8, None),
        ("b", "unknown", 8, None),
    ]


def test_rank_test_corrects_for_ties(report):
    def run_rank_test(*rows):
        return report(
            categories.category_price_rank_test,
            trades=rows,
            collection_metadata=make_category_metadata(A="a"),
        )

    actual = run_rank_test(
        make_sale(0, 1), make_sale(0, 2), make_sale(0, 2, "B"), make_sale(0, 3, "B")
    )
    assert actual == [("a", 2, 1.75, 1.5), ("unknown", 2, 3.25, 1.5)]
    assert run_rank_test(make_sale(0, 2), make_sale(0, 2, "B")) == [
        ("a", 1, 1.5, None),
        ("unknown", 1, 1.5, None),
    ]


def test_buyer_counts_as_returning_after_more_than_four_weeks(report):
    rows = [
        make_sale(0, 1),
        make_sale(0, 1),
        make_sale(4, 1),
        make_sale(4, 1, buyer_id=None),
        make_sale(9, 1),
        make_sale(9, 1, buyer_id=3),
    ]
    assert report(wallets.weekly_buyer_flows, trades=rows) == [
        (week(0), 1, 1, 0, 0),
        (week(4), 1, 0, 1, 0),
        (week(9), 2, 1, 0, 1),
    ]


def test_gains_require_seller_to_match_previous_buyer_and_mismatches_are_ownership_gaps(
    report,
):
    sales = [
        (1, 2, 10),
        (2, 3, 15),
        (3, 3, 20),
        (3, 2, 20),
        (9, 4, 1),
        (None, 2, 7),
        (2, 5, 4),
    ]
    rows = [
        make_trade(i, seller_id=seller, buyer_id=buyer, price_eth=price)
        for i, (seller, buyer, price) in enumerate(sales)
    ]
    assert report(wallets.wallet_realized_gains, trades=rows) == [
        (2, 2, 1, 17, 2),
        (3, 1, 0, 20, 0),
    ]
    assert report(wallets.ownership_gaps, trades=rows) == [("A", 5, 1, 0.2)]
