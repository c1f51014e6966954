"""Check that every job expressible in plain SQL matches its reference query."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tradeprep.corrections import duplicates, last_known_rate, revisions
from tradeprep.corrections import rates as rate_corrections
from tradeprep.market import (
    categories,
    concentration,
    marketplaces,
    panel,
    repeat_sales,
    returns,
    wallets,
)
from tradeprep.market import rates as market_rates
from tradeprep.market.summary import PRICE_SUMMARY_SQL, price_summary
from tradeprep.plans import extension, tables
from tradeprep.prepare.activity import TRADES_FILTERED_SQL
from tradeprep.prepare.conversion import TRADES_USD_SQL
from tradeprep.prepare.outliers import TRADES_PREFILTER_SQL
from tradeprep.prepare.rates import RATES_BASE_SQL
from tradeprep.quality import (
    funnel,
    lateness,
    metadata,
    profile,
    quarantine,
    rates,
    wash_trading,
)
from tradeprep.reports import REPORTS
from tradeprep.thresholds import activity, cutoffs, history, sweep

REFERENCE_SQL = {
    tables.rates_base: RATES_BASE_SQL,
    tables.trades_usd: TRADES_USD_SQL,
    tables.trades_prefilter: TRADES_PREFILTER_SQL,
    tables.trades_filtered: TRADES_FILTERED_SQL,
    tables.store_trades_by_week: tables.WEEK_PARTITIONS_SQL,
    tables.partition_base_trades: tables.SALE_DAYS_SQL,
    extension.extend_study_period: extension.EXTENDED_TRADES_FILTERED_SQL,
    revisions.apply_trade_revisions: revisions.REVISED_TRADES_SQL,
    revisions.revision_impact: revisions.REVISION_IMPACT_SQL,
    rate_corrections.upsert_rate_downloads: rate_corrections.MERGED_DAILY_RATES_SQL,
    rate_corrections.reprice_changed_days: rate_corrections.REPRICED_TRADES_SQL,
    duplicates.dedupe_trades: duplicates.DEDUPED_TRADES_SQL,
    last_known_rate.trades_usd_last_known_rate: last_known_rate.LAST_KNOWN_RATE_SQL,
    rates.rate_duplicate_dates: rates.RATE_DUPLICATE_DATES_SQL,
    rates.rate_coverage_by_day: rates.RATE_COVERAGE_SQL,
    rates.rate_gaps: rates.RATE_GAPS_SQL,
    rates.rate_spikes: rates.RATE_SPIKES_SQL,
    funnel.trade_drop_reasons: funnel.DROP_REASONS_SQL,
    funnel.weekly_filter_funnel: funnel.WEEKLY_FUNNEL_SQL,
    funnel.collection_spelling_variants: funnel.COLLECTION_SPELLING_VARIANTS_SQL,
    quarantine.quarantine_bad_trades: quarantine.INVALID_TRADES_SQL,
    profile.trade_column_profile: profile.TRADE_COLUMN_PROFILE_SQL,
    metadata.metadata_coverage: metadata.METADATA_COVERAGE_SQL,
    lateness.delivery_lags: lateness.DELIVERY_LAGS_SQL,
    wash_trading.round_trip_trades: wash_trading.ROUND_TRIP_TRADES_SQL,
    wash_trading.weekly_wash_volume: wash_trading.WEEKLY_WASH_VOLUME_SQL,
    wash_trading.wash_trading_groups: wash_trading.WASH_TRADING_GROUPS_SQL,
    cutoffs.price_cutoffs: cutoffs.PRICE_CUTOFFS_SQL,
    history.point_in_time_cutoffs: history.POINT_IN_TIME_CUTOFFS_SQL,
    activity.collection_active_weeks: activity.COLLECTION_ACTIVE_WEEKS_SQL,
    activity.collection_lifecycles: activity.COLLECTION_LIFECYCLES_SQL,
    activity.cohort_survival: activity.COHORT_SURVIVAL_SQL,
    sweep.threshold_sweep: sweep.THRESHOLD_SWEEP_SQL,
    market_rates.weekly_rates: market_rates.WEEKLY_RATES_SQL,
    panel.collection_week_panel: panel.COLLECTION_WEEK_PANEL_SQL,
    panel.filled_week_panel: panel.FILLED_WEEK_PANEL_SQL,
    returns.collection_weekly_returns: returns.COLLECTION_WEEKLY_RETURNS_SQL,
    returns.weekly_price_index: returns.WEEKLY_PRICE_INDEX_SQL,
    returns.collection_eth_betas: returns.COLLECTION_ETH_BETAS_SQL,
    returns.momentum_portfolios: returns.MOMENTUM_PORTFOLIOS_SQL,
    concentration.weekly_top_collections: concentration.WEEKLY_TOP_COLLECTIONS_SQL,
    concentration.weekly_concentration: concentration.WEEKLY_CONCENTRATION_SQL,
    marketplaces.weekly_market_shares: marketplaces.WEEKLY_MARKET_SHARES_SQL,
    marketplaces.fees_and_royalties: marketplaces.FEES_AND_ROYALTIES_SQL,
    categories.trades_with_metadata: categories.TRADES_WITH_METADATA_SQL,
    categories.category_weekly_volume: categories.CATEGORY_WEEKLY_VOLUME_SQL,
    categories.category_return_correlations: categories.CATEGORY_RETURN_CORRELATIONS_SQL,
    categories.category_price_rank_test: categories.CATEGORY_PRICE_RANK_TEST_SQL,
    price_summary: PRICE_SUMMARY_SQL,
    repeat_sales.repeat_sale_pairs: repeat_sales.REPEAT_SALE_PAIRS_SQL,
    wallets.weekly_buyer_flows: wallets.WEEKLY_BUYER_FLOWS_SQL,
    wallets.wallet_realized_gains: wallets.WALLET_REALIZED_GAINS_SQL,
    wallets.ownership_gaps: wallets.OWNERSHIP_GAPS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data, job):
    input_dir = data.built if job in REPORTS.values() else data.files
    expected = run_sql(data.files, REFERENCE_SQL[job])
    assert expected.num_rows > 0
    assert_same_rows(job(spark, input_dir), expected)


@pytest.mark.parametrize("report", REPORTS.values())
def test_report_handles_empty_tables(spark, empty, report):
    result = report(spark, empty.built)
    if report in REFERENCE_SQL:
        assert_same_rows(result, run_sql(empty.files, REFERENCE_SQL[report]))
    else:
        assert result.isEmpty() != (report.__name__ == "check_base_schemas")
