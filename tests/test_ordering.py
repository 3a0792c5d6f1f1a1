"""Tests that operators which split skewed keys match naive reference implementations that process each key whole."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from ledgerwind.operators import ordering
from ledgerwind.operators.components import connected_components
from ledgerwind.operators.quantiles import exact_quantiles
from tests.support import to_multiset, frame, collect_sorted, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(1)
    return [
        (i, rng.choice("aaab"), rng.randrange(-90, 90), rng.choice([None, *range(9)]))
        for i in range(300)
    ]


@pytest.fixture
def rows(spark, readings):
    return frame(
        spark, "id int, key string, time long, value long", readings
    ).repartition(5)


def reference_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        (sum(non_null), min(non_null), max(non_null))
        if non_null
        else (None, None, None)
    )


def make_aggregates():
    value = col("value")
    return {
        "sum": ordering.total(value),
        "min": ordering.lowest(value),
        "max": ordering.highest(value),
    }


def test_with_running_aggregates(rows, readings):
    actual_df = ordering.with_running_aggregates(
        rows, ["key"], floor(col("time") / 7), ["time", "id"], **make_aggregates()
    )
    expected = [
        reference_aggregates(
            v for j, k, t, v in readings if k == key and (t, j) < (time, i)
        )
        for i, key, time, _ in readings
    ]
    assert collect_sorted(actual_df, "id", "sum", "min", "max") == expected


@pytest.mark.parametrize("span", [1, 10, 500])
def test_with_rolling_aggregates(rows, readings, span):
    actual_df = ordering.with_rolling_aggregates(
        rows, ["key"], col("time"), span, **make_aggregates()
    )
    expected = [
        reference_aggregates(
            v for _, k, t, v in readings if k == key and 0 <= time - t <= span
        )
        for _, key, time, _ in readings
    ]
    assert collect_sorted(actual_df, "id", "sum", "min", "max") == expected


def test_with_row_numbers_follows_global_sort_order(spark, rows, readings):
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = collect_sorted(
            ordering.with_row_numbers(rows.orderBy("time", "id")),
            "position",
            "position",
            "id",
        )
    assert actual == list(
        enumerate(
            (i for _, i in sorted((time, i) for i, _, time, _ in readings)), start=1
        )
    )


def test_with_row_numbers_counts_each_key_across_partitions(rows, readings):
    actual = to_multiset(
        ordering.with_row_numbers(rows.sortWithinPartitions("value"), ["value"]).select(
            "value", "position", "group_size"
        )
    )
    values = [value for *_, value in readings]
    assert actual == {
        (value, index + 1, values.count(value)): 1
        for value in values
        for index in range(values.count(value))
    }


@pytest.mark.parametrize("batch_size", ["1", "16", "10000"])
def test_connected_components_of_long_chains_stars_and_cycles(spark, batch_size):
    nodes = random.Random(2).sample(range(-1000, 1000), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[5], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        actual = to_multiset(
            connected_components(frame(spark, "a long, b long", edges * 2), "a", "b")
        )
    assert actual == {
        (node, min(component)): 1
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": -rng.random(1001),
        "within one bin": -0.5 - rng.random(300) * 1e-7,
        "within one fine bin": -0.5 - rng.random(300) * 1e-12,
        "many ties": -rng.integers(1, 4, 101) / 4,
        "pair": np.array([-1.0, -0.25]),
        "single": np.array([-0.5]),
    }
    scores_df = frame(
        spark,
        "name string, score double",
        [(name, score) for name, scores in groups.items() for score in scores],
    )
    levels = [0.0, 0.05, 0.07, 0.5, 1.0]
    actual = {
        (row.name, row.level): row.quantile
        for row in exact_quantiles(scores_df, "score", levels, ["name"]).collect()
    }
    expected = {
        (name, level): np.quantile(scores, level)
        for name, scores in groups.items()
        for level in levels
    }
    assert actual == pytest.approx(expected, abs=1e-14, rel=0)
