"""The models against brute force, planted structure or held-out rows."""

import math
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.tables import (
    make_df,
    make_rate,
    collect_records,
    make_trade,
    values,
    week,
    write_tables,
)
from tradeprep import Dataset
from tradeprep.dataset import SALES_SQL
from tradeprep.market.panel import WEEKLY_PRICES_SQL
from tradeprep.market.repeat_sales import CONSECUTIVE_SALES_SQL
from tradeprep.market.returns import compute_weekly_returns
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
from tradeprep.models.convergence import ConvergenceWarning
from tradeprep.models.holdout import collection_train_test_split
from tradeprep.models.weekly import Panel, pack_series
from tradeprep.operators.frames import create_local_dataframe

SERIES = st.lists(st.sampled_from([0.1, 0.1, 1.1, 3.0]), min_size=1, max_size=12).map(
    np.array
)


def enumerate_segmentations(
    series: np.ndarray, shortest: int, penalty: float = 0.0
) -> list[list[int]]:
    """Every allowed list of edges, from best to worst; ties have fewer, then earlier cuts first."""
    inner = range(1, len(series))
    options = [
        [0, *cuts, len(series)]
        for n in range(len(series))
        for cuts in combinations(inner, n)
    ]
    allowed = [
        edges for edges in options if len(edges) == 2 or min(np.diff(edges)) >= shortest
    ]

    def cost(edges: list[int]) -> float:
        return round(
            sum(series[a:b].var() * (b - a) + penalty for a, b in pairwise(edges)), 8
        )

    return sorted(allowed, key=cost)


def log_levels(index: pd.DataFrame) -> pd.Series:
    return np.log(index.set_index("week_start").index_level / 100)


def r_squared(fit, returns: pd.DataFrame) -> float:
    rows = fit.toPandas()
    loadings = rows[rows.kind == "loading"].pivot(
        index="collection", columns="factor_no", values="value"
    )
    weekly = rows[rows.kind == "factor"].pivot(
        index="week_start", columns="factor_no", values="value"
    )
    products = loadings.reindex(returns.collection).to_numpy() * weekly.reindex(
        returns.week_start
    )
    errors = returns.log_return - np.nansum(products, axis=1)
    return 1 - (errors**2).sum() / (returns.log_return**2).sum()


def test_repeat_sales_index_is_the_least_squares_fit(spark, data):
    pairs = data.query(
        f"FROM ({CONSECUTIVE_SALES_SQL}) WHERE week_start <> previous_week"
    )
    index = indexes.repeat_sales_index(spark, data.built).toPandas()
    weeks = index.week_start.to_numpy()
    design = 1.0 * (pairs.week_start.to_numpy()[:, None] == weeks)
    design -= pairs.previous_week.to_numpy()[:, None] == weeks
    assert list(index.n_pairs) == list(np.abs(design).sum(axis=0))
    assert index.n_pairs.sum() == 2 * len(pairs)
    best = pd.Series(np.linalg.lstsq(design, pairs.log_return)[0], weeks)
    np.testing.assert_allclose(
        log_levels(index), best - best[index.base_week].to_numpy(), atol=1e-8
    )


def test_week_effects_leave_no_mean_residual_in_any_week(spark, data):
    sales = data.query(
        f"SELECT collection, week_start, ln(price_usd) AS y FROM ({SALES_SQL})"
    )
    index = indexes.week_price_effects(spark, data.built).toPandas()
    assert dict(zip(index.week_start, index.n_trades, strict=True)) == dict(
        sales.week_start.value_counts()
    )
    rest = sales.y - sales.week_start.map(log_levels(index))
    residuals = rest - rest.groupby(sales.collection).transform("mean")
    np.testing.assert_allclose(residuals.groupby(sales.week_start).sum(), 0, atol=1e-8)


@pytest.mark.parametrize("fit", [indexes.fit_repeat_sales, indexes.fit_week_effects])
def test_unconnected_weeks_get_a_base_of_their_own(spark, fit):
    sold = [
        ("A", 0, 1),
        ("A", 4, 3),
        ("B", 2, 5),
        ("B", 4, 10),
        ("C", 1, 8),
        ("C", 3, 2),
    ]
    rows = [
        make_trade(no, f"{week(number)} 12:00", collection=name, price_eth=float(price))
        for no, (name, number, price) in enumerate(sold)
    ]
    index = fit(
        make_df(spark, "trades", rows).withColumn("price_usd", F.col("price_eth"))
    )
    index = index.withColumn("index_level", F.round("index_level", 6))
    assert values(index, "week_start", "base_week", "index_level") == [
        (week(0), week(0), 100),
        (week(1), week(1), 100),
        (week(2), week(0), 150),
        (week(3), week(1), 25),
        (week(4), week(0), 300),
    ]


@settings(deadline=None, database=None)
@given(SERIES, st.integers(1, 3), st.integers(1, 4))
def test_a_fixed_number_of_cuts_equals_trying_all(series, shortest, most):
    n_segments = min(most, max(1, len(series) // shortest))
    best = next(
        edges
        for edges in enumerate_segmentations(series, shortest)
        if len(edges) == n_segments + 1
    )
    assert breaks.segment_by_count(series, n_segments, shortest) == best


@settings(deadline=None, database=None)
@given(SERIES, st.integers(1, 3), st.sampled_from([0.0, 0.5, 1.0, 2.5]))
def test_penalized_cuts_equal_trying_all(series, shortest, penalty):
    assert (
        breaks.segment_with_penalty(series, penalty, shortest)
        == enumerate_segmentations(series, shortest, penalty)[0]
    )


def test_volume_phases(spark, data):
    series = data.query(
        f"SELECT week_start, ln(sum(price_usd)) AS y FROM ({SALES_SQL}) GROUP BY 1 ORDER BY 1"
    )
    edges = breaks.segment_by_count(series.y.to_numpy(), min(6, len(series) // 8), 8)
    phases = breaks.volume_change_points(spark, data.built)
    assert values(phases, *phases.columns) == [
        (
            no,
            series.week_start[a],
            series.week_start[b - 1],
            b - a,
            pytest.approx(series.y[a:b].mean()),
        )
        for no, (a, b) in enumerate(pairwise(edges), start=1)
    ]


def test_price_breaks(spark, data):
    expected = []
    for name, series in data.query(
        f"FROM ({WEEKLY_PRICES_SQL}) ORDER BY week_start"
    ).groupby("collection"):
        weeks, logs = list(series.week_start), np.log(series.median_usd.to_numpy())
        expected += [
            (
                name,
                weeks[a],
                weeks[b - 1],
                b - a,
                pytest.approx(math.exp(logs[a:b].mean())),
            )
            for a, b in pairwise(
                breaks.segment_with_penalty(logs, math.log(len(logs)), 4)
            )
        ]
    found = breaks.collection_price_breaks(spark, data.built)
    assert values(found, *found.columns) == expected


def test_factors_recover_planted_structure_in_unseen_cells(spark):
    dice = np.random.default_rng(4)
    loadings = np.column_stack([dice.normal(1, 0.3, 300), dice.normal(0, 1, 300)])
    cells = loadings @ dice.normal(0, 0.15, (2, 60)) + dice.normal(0, 0.05, (300, 60))
    panel = pd.DataFrame(
        [
            (f"c{row}", week(column), value)
            for (row, column), value in np.ndenumerate(cells)
        ],
        columns=["collection", "week_start", "log_return"],
    )
    seen = dice.random(len(panel)) < 0.3
    schema = "collection string, week_start date, log_return double"
    fit = factors.fit_return_factors(
        create_local_dataframe(spark, panel[seen].to_numpy(), schema)
    )
    assert r_squared(fit, panel[~seen]) > 0.85
    assert set(values(fit, "factor_no", "is_supported")) == {
        (1, True),
        (2, True),
        (3, False),
    }


@pytest.mark.filterwarnings("error::tradeprep.models.convergence.ConvergenceWarning")
def test_further_passes_no_longer_move_the_factors(spark, sample):
    returns = compute_weekly_returns(Dataset(spark, sample.built).sales())

    def fitted(**settings) -> list[float]:
        weekly = factors.fit_return_factors(returns, **settings).where(
            "kind = 'factor'"
        )
        return [row[-1] for row in values(weekly, "factor_no", "week_start", "value")]

    assert np.std(np.subtract(fitted(), fitted(tolerance=1e-5))) < 0.002
    with pytest.warns(ConvergenceWarning, match="8 iterations"):
        fitted(max_passes=8)


def test_weekly_models_bear_thousands_of_distinct_weeks(spark, tmp_path):
    prices = np.repeat([1.0, 9.0, 2.0, 8.0, 1.0, 9.0], 1000)
    rows = [
        make_trade(no, token_id=str(no), week_start=week(no), price_eth=prices[no])
        for no in range(6000)
    ]
    rows += [make_trade(-no, token_id=str(no), price_eth=1.0) for no in range(1, 6000)]
    folder = write_tables(
        tmp_path, trades=rows, rates_raw=[make_rate("2021-01-04", 1.0)]
    )
    for index in (indexes.repeat_sales_index, indexes.week_price_effects):
        levels = [
            level
            for _, level in values(index(spark, folder), "week_start", "index_level")
        ]
        np.testing.assert_allclose(levels, 100 * prices)
    for cuts in (breaks.volume_change_points, breaks.collection_price_breaks):
        assert values(cuts(spark, folder), "first_week") == [
            week(no) for no in range(0, 6000, 1000)
        ]
    assert factors.latent_return_factors(spark, folder).count() == 3 * 5999 + 3

    weeks = (
        states.weekly_hidden_states(spark, folder).toPandas().sort_values("week_start")
    )
    assert len(weeks) == 6000
    assert (
        weeks.mean_return.iloc[1000]
        == weeks.volatility.iloc[1000]
        == pytest.approx(math.log(9) / 4)
    )


def test_factors_beat_guessing_zero_on_held_out_returns(spark, sample):
    returns = compute_weekly_returns(Dataset(spark, sample.built).sales()).where(
        "abs(log_return) < 2"
    )
    held_out = F.pmod(F.xxhash64("collection", "week_start"), F.lit(5)) == 0
    fit = factors.fit_return_factors(returns.where(~held_out))
    assert r_squared(fit, returns.where(held_out).toPandas()) > 0


def test_factors_of_awkward_returns_are_finite(spark, awkward):
    fit = factors.latent_return_factors(spark, awkward.built).toPandas()
    assert set(fit.kind) == {"factor", "loading"} and set(fit.factor_no) == {1, 2, 3}
    assert np.isfinite(fit.value).all()


@pytest.mark.parametrize(("middle", "volatility"), [("calm", 0.1), ("turbulent", 0.8)])
def test_states_recover_planted_spells_despite_missing_returns(
    spark, middle, volatility
):
    dice = np.random.default_rng(5)
    typical = {
        "slump": (-0.1, 0.4, -1.0),
        middle: (0.0, volatility, 0.0),
        "boom": (0.1, 0.3, 1.0),
    }
    planted = np.repeat([middle, "boom", "slump", middle, "slump", "boom", middle], 20)
    rows = [
        [week(no), *dice.normal(typical[state], (0.06, 0.08, 0.5))]
        for no, state in enumerate(planted)
    ]
    for row in rows[::9]:
        row[1:3] = None, None
    schema = (
        "week_start date, mean_return double, volatility double, relative_volume double"
    )
    found = (
        states.assign_states(create_local_dataframe(spark, rows, schema))
        .toPandas()
        .sort_values("week_start")
    )
    assert (found.state == planted).mean() > 0.95
    for few in (rows[:1], rows[:2]):
        chances = values(
            states.assign_states(create_local_dataframe(spark, few, schema)),
            "probability",
        )
        assert len(chances) == len(few) and all(0 < chance <= 1 for chance in chances)


def test_every_week_gets_a_state_that_lasts_and_recurs(spark, sample):
    weeks = (
        states.weekly_hidden_states(spark, sample.built)
        .toPandas()
        .sort_values("week_start")
    )
    assert len(weeks) == len(
        sample.query(f"SELECT DISTINCT week_start FROM ({SALES_SQL})")
    )
    spells = weeks.state[weeks.state != weeks.state.shift()]
    assert (
        len(spells) < len(weeks) / 4
        and spells.nunique() == 3
        and all(spells.value_counts() > 1)
    )
    volume = weeks.groupby("state").relative_volume.mean()
    assert volume["slump"] < volume["boom"]


def test_categories_are_learned_from_train_collections_only(spark, sample):
    result = categories.classify_collection_category(spark, sample.built)
    found = result.toPandas()
    train = found[found.split == "train"]
    test = found[found.split == "test"]
    assert found.collection.is_unique and set(found.predicted) <= set(train.category)
    guessing = (test.category == train.category.mode()[0]).mean()
    assert (test.predicted == test.category).mean() > guessing + 0.3

    spoiled = F.when(collection_train_test_split() == "test", "nonsense").otherwise(
        F.col("category")
    )
    metadata = Dataset(spark, sample.built).collection_metadata.withColumn(
        "category", spoiled
    )
    again = categories.classify_collections(metadata.repartition(3))
    assert_same_rows(
        again.select("collection", "predicted"),
        result.select("collection", "predicted"),
    )


def test_classifier_reads_whole_texts_and_bears_missing_ones(spark, either_scale):
    texts = {"art": "Paint brush", "game": "dice pawn"}
    train = [
        {"collection": f"{name}{no}", "category": name, "name": text}
        for name, text in texts.items()
        for no in (8, 9)
    ]
    others = [
        {"collection": "long", "description": "filler " * 9000 + "PAINT"},
        {"collection": "bare"},
    ]
    result = categories.classify_collections(
        make_df(spark, "collection_metadata", train + others)
    )
    predicted = dict(values(result, "collection", "predicted"))
    assert predicted["long"] == "art" and predicted["bare"] in texts
    unlearned = categories.classify_collections(
        make_df(spark, "collection_metadata", others)
    )
    assert values(unlearned, "split", "predicted") == [("unlabelled", None)] * 2
    wordless = categories.classify_collections(
        make_df(spark, "collection_metadata", train[:1] + others)
    )
    assert values(wordless, "predicted") == ["art"] * 3


def test_classifier_bears_fifteen_hundred_labels(spark):
    rows = [
        {
            "collection": f"c{no}-{3 + no // 1500}",
            "category": f"k{no % 1500}",
            "name": f"kind{no % 100} w{no % 1500}",
        }
        for no in range(6000)
    ]
    found = categories.classify_collections(
        make_df(spark, "collection_metadata", rows), 1
    ).toPandas()
    learned = found[found.category.isin(found.category[found.split == "train"])]
    assert (
        learned.category.nunique() > 1400
        and (learned.predicted == learned.category).all()
    )


def test_clusters_are_tight_and_numbered_by_size(spark, sample):
    found = clusters.cluster_collections(spark, sample.built).toPandas()
    traits = found[["log_trades", "log_weeks", "log_price"]]
    points = (traits - traits.mean()) / traits.std(ddof=0)
    centres = points.groupby(found.cluster_no).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centres) ** 2).sum(axis=2)
    sizes = found.groupby("cluster_no").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5, 6] and sizes.is_monotonic_decreasing
    assert (
        distances[np.arange(len(found)), found.cluster_no - 1].sum() < 0.3 * points.size
    )
    assert (distances.argmin(axis=1) + 1 == found.cluster_no).mean() > 0.97


def test_clusters_do_not_depend_on_the_order_of_rows(spark, sample):
    traits = clusters.build_collection_features(Dataset(spark, sample.built).trades)
    assert_same_rows(
        clusters.cluster_by_features(traits),
        clusters.cluster_by_features(traits.repartition(5)),
    )


def test_equal_collections_share_a_cluster(spark):
    rows = [make_trade(collection=name) for name in "ABC"] + [
        make_trade(collection="D", price_eth=9.0)
    ]
    found = clusters.cluster_by_features(
        clusters.build_collection_features(make_df(spark, "trades", rows))
    )
    assert values(found, "collection", "cluster_no") == [
        ("A", 1),
        ("B", 1),
        ("C", 1),
        ("D", 2),
    ]


def test_survival_is_predicted_from_early_rows_only(spark, sample):
    found = (
        survival.predict_collection_survival(spark, sample.built)
        .toPandas()
        .set_index("collection")
    )
    test = found[found.split == "test"]
    lived = test.score[test.survived].to_numpy()
    died = test.score[~test.survived].to_numpy()
    assert found.score.between(0, 1).all()
    assert (np.sign(lived[:, None] - died).mean() + 1) / 2 > 0.8

    early = "unix_micros(timestamp) < min(unix_micros(timestamp)) OVER (PARTITION BY collection) + 28 * 864e8"
    trades = Dataset(spark, sample.built).trades.withColumn("early", F.expr(early))
    cut_short = trades.where(
        F.col("early") | (collection_train_test_split() == "train")
    )
    again = (
        survival.score_survival(survival.build_early_features(cut_short))
        .toPandas()
        .set_index("collection")
    )
    np.testing.assert_allclose(again.score[found.index], found.score, atol=1e-9)


def test_early_rows_end_just_before_day_28(spark):
    rows = [
        make_trade(1, sold)
        for sold in (
            "2021-01-01 12:00",
            "2021-01-29 11:59:59.999999",
            "2021-01-29 12:00",
        )
    ]
    (row,) = collect_records(
        survival.score_survival(
            survival.build_early_features(make_df(spark, "trades", rows))
        )
    )
    assert (row["n_early"], row["survived"]) == (2, False) and 0 < row["score"] < 0.5


def test_estimated_prices_beat_the_collection_mean(spark, sample):
    train = sample.query("""SELECT collection, ln(price_eth) AS y FROM trades
           WHERE price_eth > 0 AND isfinite(price_eth) AND collection IS NOT NULL
             AND epoch_us(timestamp) // 1000000 % 10 <> 0""")
    found = prices.estimate_missing_prices(spark, sample.built).toPandas()
    test = found[found.split == "test"]
    guess = test.collection.map(train.groupby("collection").y.mean()).fillna(
        train.y.mean()
    )
    truth = np.log(test.price_eth)
    assert len(test) > 1000 and found.price_eth[found.split == "missing"].isna().all()
    assert (truth - np.log(test.estimate_eth)).abs().mean() < 0.6 * (
        truth - guess
    ).abs().mean()


def test_estimates_ignore_fees_and_held_out_prices(spark, awkward, either_scale):
    trades = Dataset(spark, awkward.built).trades.withColumn(
        "timestamp", F.expr("timestamp + make_dt_interval(0, 0, 0, trade_id % 10)")
    )
    spoiled = trades.withColumns(
        {
            "fee_eth": F.lit(7.0),
            "price_eth": F.expr("price_eth * IF(second(timestamp) % 10 = 0, 50, 1)"),
        }
    )
    found, again = (
        prices.estimate_prices(each).drop("price_eth") for each in (trades, spoiled)
    )
    assert all(0 < estimate < math.inf for estimate in values(found, "estimate_eth"))
    assert_same_rows(found, again)


def test_estimates_need_some_training_row_of_any_collection(spark):
    unpriced = make_trade(1, collection="unseen", price_eth=None)
    assert values(
        prices.estimate_prices(make_df(spark, "trades", [unpriced])), "estimate_eth"
    ) == [None]
    both = make_df(
        spark, "trades", [unpriced, make_trade(2, "2021-01-04 12:00:01", price_eth=4.0)]
    )
    assert values(prices.estimate_prices(both), "estimate_eth") == [pytest.approx(4.0)]


def test_a_pass_over_a_large_panel_is_one_job_without_a_shuffle(spark, large_scale):
    rows = [
        (f"c{no}", week(later), float(no))
        for no in range(20)
        for later in range(no + 1)
    ]
    panel = Panel(
        pack_series(
            create_local_dataframe(
                spark, rows, "collection string, week_start date, gain double"
            ),
            "gain",
        )
    )
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "one pass")
    try:
        sums = panel.total(
            lambda series: np.array(
                [len(series.starts), len(series.days), series.values.sum()]
            ),
            3,
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sums.tolist() == [20, 210, sum(gain for *_, gain in rows)]
    tracker = context.statusTracker()
    assert [
        len(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup("one pass")
    ] == [1]
