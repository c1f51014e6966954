"""Registry of reports and models that can be run by name. Each takes a session and a data directory."""

from tradeprep.corrections import duplicates, last_known_rate, revisions
from tradeprep.market import categories as market_categories
from tradeprep.market import (
    concentration,
    marketplaces,
    panel,
    repeat_sales,
    returns,
    sampling,
    summary,
    wallets,
)
from tradeprep.market import rates as market_rates
from tradeprep.models import (
    breaks,
    categories,
    clusters,
    factors,
    indexes,
    prices,
    states,
    survival,
)
from tradeprep.quality import (
    funnel,
    lateness,
    metadata,
    profile,
    rates,
    schemas,
    wash_trading,
)
from tradeprep.thresholds import activity, clipping, cutoffs, history, summaries, sweep

SECTIONS = {
    "Data quality": (
        schemas.check_base_schemas,
        profile.trade_column_profile,
        metadata.metadata_coverage,
        lateness.delivery_lags,
        rates.rate_duplicate_dates,
        rates.rate_coverage_by_day,
        rates.rate_gaps,
        rates.rate_spikes,
        funnel.trade_drop_reasons,
        funnel.weekly_filter_funnel,
        funnel.collection_spelling_variants,
        wash_trading.round_trip_trades,
        wash_trading.weekly_wash_volume,
        wash_trading.wash_trading_groups,
    ),
    "Corrections": (
        duplicates.dedupe_trades,
        last_known_rate.trades_usd_last_known_rate,
        revisions.revision_impact,
    ),
    "Thresholds": (
        cutoffs.price_cutoffs,
        cutoffs.cutoff_estimate_errors,
        cutoffs.price_quantile_grid,
        history.point_in_time_cutoffs,
        summaries.cutoffs_from_yearly_summaries,
        clipping.clip_prices_until_stable,
        activity.collection_active_weeks,
        activity.collection_lifecycles,
        activity.cohort_survival,
        sweep.threshold_sweep,
    ),
    "Market": (
        market_rates.weekly_rates,
        panel.collection_week_panel,
        panel.filled_week_panel,
        returns.collection_weekly_returns,
        returns.weekly_price_index,
        returns.collection_eth_betas,
        returns.momentum_portfolios,
        concentration.weekly_top_collections,
        concentration.weekly_concentration,
        marketplaces.weekly_market_shares,
        marketplaces.fees_and_royalties,
        marketplaces.distinct_wallets_approx,
        market_categories.trades_with_metadata,
        market_categories.category_weekly_volume,
        market_categories.category_return_correlations,
        market_categories.category_price_rank_test,
        summary.price_summary,
        repeat_sales.repeat_sale_pairs,
        wallets.weekly_buyer_flows,
        wallets.wallet_realized_gains,
        wallets.ownership_gaps,
        sampling.stratified_trade_sample,
    ),
    "Models": (
        indexes.repeat_sales_index,
        indexes.week_price_effects,
        breaks.volume_change_points,
        breaks.collection_price_breaks,
        factors.latent_return_factors,
        states.weekly_hidden_states,
        categories.classify_collection_category,
        clusters.cluster_collections,
        survival.predict_collection_survival,
        prices.estimate_missing_prices,
    ),
}

REPORTS = {
    report.__name__: report for section in SECTIONS.values() for report in section
}
