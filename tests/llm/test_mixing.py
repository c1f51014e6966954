"""Test temperature-based mixing: source weights and sampling from permuted blocks."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.llm.corpora import collect_sorted_rows, with_conflicting_columns
from tradeprep.llm.mixing import MixConfig, mix_sources, compute_source_weights
from tradeprep.operators.frames import create_local_dataframe

SOURCE_SIZES = {"web": 90_000, "books": 9000, None: 900, "rare": 100}


def compute_expected_weights(exponent):
    powers = np.array(list(SOURCE_SIZES.values())) ** exponent
    return powers / powers.sum()


def get_planned_weights(spark, config):
    plan = compute_source_weights(
        create_local_dataframe(
            spark, SOURCE_SIZES.items(), "source string, tokens long"
        ),
        config,
    ).collect()
    weights = {row.source: row.weight for row in plan}
    assert [weights[source] for source in SOURCE_SIZES] == pytest.approx(
        compute_expected_weights(plan[0].exponent)
    )
    return compute_expected_weights(plan[0].exponent)


def test_weights_reach_target_entropy(spark):
    weights = get_planned_weights(spark, MixConfig(target_entropy=0.7, max_epochs=1000))
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.7, abs=1e-5
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    epochs = (
        get_planned_weights(spark, MixConfig(target_entropy=1, max_epochs=3, budget=1))[
            -1
        ]
        * 100_000
        / SOURCE_SIZES["rare"]
    )
    assert 2.9999 < epochs <= 3


def test_source_proportions_are_unchanged_when_entropy_exceeds_target(spark):
    assert get_planned_weights(spark, MixConfig(target_entropy=0.1)) == pytest.approx(
        [0.9, 0.09, 0.009, 0.001]
    )


def test_source_quotas_are_filled_with_full_epochs_then_permuted_blocks(
    spark, either_scale
):
    rng = random.Random(10)
    sources = rng.choices(list(SOURCE_SIZES), [70, 20, 8, 2], k=3000)
    rows = [
        (doc_id, source, rng.randrange(40)) for doc_id, source in enumerate(sources)
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, source string, n long")
    )
    config = MixConfig(target_entropy=0.95, max_epochs=5, budget=1, block_tokens=300)
    mixed_df = mix_sources(docs, config, F.col("n"))
    assert mixed_df.columns == [*docs.columns, "mix"]
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_physical_plan(mixed_df))

    mixed_pdf = (
        mixed_df.select("doc_id", "source", "n", "mix.*")
        .toPandas()
        .fillna({"source": "null"})
    )
    docs_pdf = docs.toPandas().fillna({"source": "null"})
    assert (
        mixed_pdf.epoch.max() == 4
        and not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    )
    for source, group in mixed_pdf.groupby("source"):
        assert abs(group.n.sum() - group.weight.iloc[0] * docs_pdf.n.sum()) <= 20
        last_epoch = group.epoch.max()
        assert (
            group[group.epoch < last_epoch].groupby("epoch").size()
            == (docs_pdf.source == source).sum()
        ).all()
        if last_epoch:
            block_sizes = (
                group[group.epoch == last_epoch]
                .groupby(["block_order", "block"])
                .size()
                .droplevel(0)[:-1]
            )
            assert (
                block_sizes
                == group[group.epoch == 0].groupby("block").size()[block_sizes.index]
            ).all()


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "id % 7 > 0 AS source", "repeat('a ', int(id % 9)) AS text"
    )
    mixed_rows = collect_sorted_rows(mix_sources(docs))
    assert mixed_rows == collect_sorted_rows(mix_sources(docs.repartition(3)))
    assert {row[0] for row in mixed_rows} != {
        row[0] for row in collect_sorted_rows(mix_sources(docs, MixConfig(seed=1)))
    }


def test_edge_case_rows(spark):
    schema = "doc_id long, source string, text string, mix int"
    rows = [
        (None, None, "a b", 0),
        (1, "s", "c " * 50_000, 0),
        (1, "s", "c " * 50_000, 0),
        (2, "s", None, 0),
    ]
    proportional_config = MixConfig(target_entropy=0, budget=1)
    mixed_df = mix_sources(
        create_local_dataframe(spark, [*rows, (3, "wordless", " ", 0)], schema),
        proportional_config,
        output="use",
    )
    assert collect_sorted_rows(mixed_df.drop("use")) == sorted(rows, key=repr)
    assert mix_sources(create_local_dataframe(spark, [], schema)).isEmpty()
    assert (
        mix_sources(
            create_local_dataframe(spark, rows[:1], schema), MixConfig(budget=3)
        ).count()
        == 3
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixConfig(budget=5, max_epochs=4)
