"""Tests for isolation forest training, scoring and flagging, and the anomaly detection jobs."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerwind.jobs import detection
from ledgerwind.jobs.outcome import VerificationFailed
from ledgerwind.operators import anomalies, forest, reports
from ledgerwind.operators.forest import ForestSettings
from ledgerwind.operators.growth import FEATURE_KEY, GROWTH_FEATURES
from ledgerwind.plans import anomalies as queries
from ledgerwind.plans import anomalies_sql, models, streams, streams_sql
from tests.support import assert_matches_sql, to_multiset, frame

POINT_SCHEMA = "id long, x double, y double"
FEATURE_COLUMNS = ["x", "y"]


def random_points(size, seed=0):
    """Generate log-normal points, with some duplicates and one extreme outlier."""
    points = np.random.default_rng(seed).lognormal(size=(size - 1, 2)).round(1).tolist()
    return [(i, x, y) for i, (x, y) in enumerate([*points, (-300.0, 500.0)])]


def average_path_length(size):
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size
    )


def score_by_traversal(trees, point):
    """Compute a point's anomaly score by traversing each tree from root to leaf."""
    path_lengths = []
    for nodes in trees:
        nodes_by_id = {node["id"]: node for node in nodes}
        node_id = 1
        while nodes_by_id[node_id]["feature"]:
            node_id = 2 * node_id + (
                point[nodes_by_id[node_id]["feature"]]
                > nodes_by_id[node_id]["threshold"]
            )
        path_lengths.append(
            math.floor(math.log2(node_id))
            + average_path_length(nodes_by_id[node_id]["size"])
        )
    return -(2 ** (-np.mean(path_lengths) / average_path_length(trees[0][0]["size"])))


def reference_forest_scores(points):
    """Score points with an independently sampled, recursive reference isolation forest."""
    rng = random.Random(9)
    sample_size = min(256, len(points))

    def compute_path_lengths(sample, rows, depth):
        splittable_columns = [
            column for column in range(2) if len(set(sample[:, column])) > 1
        ]
        if depth == math.ceil(math.log2(sample_size)) or not splittable_columns:
            return np.full(len(rows), float(depth + average_path_length(len(sample))))
        column = rng.choice(splittable_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        path_lengths = np.zeros(len(rows))
        for compare in (np.less_equal, np.greater):
            mask = compare(rows[:, column], threshold)
            path_lengths[mask] = compute_path_lengths(
                sample[compare(sample[:, column], threshold)], rows[mask], depth + 1
            )
        return path_lengths

    mean_path_lengths = np.mean(
        [
            compute_path_lengths(
                points[rng.sample(range(len(points)), sample_size)], points, 0
            )
            for _ in range(100)
        ],
        axis=0,
    )
    return -(2 ** (-mean_path_lengths / average_path_length(sample_size)))


def assert_score_invariants(scored_pdf: pd.DataFrame, features):
    """Assert the score and flag invariants that hold for a forest's training rows."""
    scores = scored_pdf["anomaly_score"]
    points = scored_pdf[features]
    assert scores.between(-1, 0, inclusive="left").all()
    assert (scored_pdf.groupby(features)["anomaly_score"].nunique() == 1).all()
    assert (scored_pdf["is_anomaly"] == (scores < scores.quantile(0.05))).all()
    if len(scored_pdf) > 1:
        assert np.abs(scores - reference_forest_scores(points.to_numpy())).mean() < 0.04
    if len(scored_pdf) >= 200:
        within_iqr = (
            (points >= points.quantile(0.25)) & (points <= points.quantile(0.75))
        ).all(axis=1)
        assert not scored_pdf["is_anomaly"][within_iqr].any()
        assert scores[
            ((points - points.median()) ** 2).sum(axis=1).idxmax()
        ] <= scores.quantile(0.1)


@pytest.mark.parametrize("features", [["x"], FEATURE_COLUMNS, ["x", "y", "z"]])
def test_scores_match_tree_traversal(spark, features):
    df = frame(spark, POINT_SCHEMA, random_points(400)).withColumn(
        "z", col("x") * col("y")
    )
    model, flagged_df = anomalies.fit_and_flag(
        df, ["id"], features, ForestSettings(n_estimators=30)
    )
    trees = [tree["nodes"] for tree in model.trees]
    boundary_df = frame(
        spark,
        "x double, y double, z double",
        [(nodes[0]["threshold"],) * 3 for nodes in trees] + [(math.inf,) * 3],
    )
    for row in flagged_df.collect() + model.apply(boundary_df).collect():
        assert row.anomaly_score == pytest.approx(
            score_by_traversal(trees, row), abs=1e-12
        )


def test_results_are_independent_of_row_order_and_partitioning(spark):
    points = random_points(30_600)
    first_model, first_df = anomalies.fit_and_flag(
        frame(spark, POINT_SCHEMA, points).coalesce(1), ["id"], FEATURE_COLUMNS
    )
    second_model, second_df = anomalies.fit_and_flag(
        frame(spark, POINT_SCHEMA, points[::-1]).repartition(7), ["id"], FEATURE_COLUMNS
    )
    assert first_model == second_model and to_multiset(first_df) == to_multiset(
        second_df
    )
    assert_score_invariants(first_df.toPandas(), FEATURE_COLUMNS)


@pytest.mark.parametrize(("size", "flags"), [(16, 1), (21, 1), (22, 2)])
def test_flags_five_percent_of_small_inputs(spark, size, flags):
    _, flagged_df = anomalies.fit_and_flag(
        frame(spark, POINT_SCHEMA, random_points(size)), ["id"], FEATURE_COLUMNS
    )
    assert tuple(anomalies.summarize_anomalies(flagged_df).first()) == (
        size,
        flags,
        flags / size,
    )
    assert flagged_df.orderBy("anomaly_score").first().id == size - 1


@pytest.mark.parametrize("size", [1, 9])
def test_identical_rows_are_not_flagged(spark, size):
    _, flagged_df = anomalies.fit_and_flag(
        frame(spark, POINT_SCHEMA, [(i, 1.0, 2.0) for i in range(size)]),
        ["id"],
        FEATURE_COLUMNS,
    )
    assert [(row.anomaly_score, row.is_anomaly) for row in flagged_df.collect()] == [
        (pytest.approx(-0.5), False)
    ] * size


def test_extreme_and_adjacent_values_still_split(spark):
    values = [-math.inf, -1e308, 1.0, math.nextafter(1.0, 2), 1e308, math.inf]
    model, flagged_df = anomalies.fit_and_flag(
        frame(spark, POINT_SCHEMA, [(i, x, 0.0) for i, x in enumerate(values)]),
        ["id"],
        FEATURE_COLUMNS,
    )
    assert all(node["size"] > 0 for tree in model.trees for node in tree["nodes"])
    assert all(-1 <= row.anomaly_score < 0 for row in flagged_df.collect())


def test_sharded_group_scores_match_standalone_fit(spark):
    df = frame(spark, POINT_SCHEMA, random_points(500)).withColumn(
        "side", col("id") < 300
    )
    settings = ForestSettings(n_estimators=25)
    trees_df = forest.iforest_fit(
        df, ["id"], FEATURE_COLUMNS, settings, ["side"]
    ).checkpoint()
    grouped_df = forest.iforest_score_by(
        df, trees_df, FEATURE_COLUMNS, ["side"], shard_rows=7
    ).where("side")
    _, standalone_df = anomalies.fit_and_flag(
        df.where("side"), ["id"], FEATURE_COLUMNS, settings
    )
    assert to_multiset(grouped_df.select("id", "anomaly_score")) == to_multiset(
        standalone_df.select("id", "anomaly_score")
    )


def test_saved_model_round_trips_and_validates_input_schema(spark, warehouse):
    df = frame(spark, POINT_SCHEMA, random_points(50))
    model, flagged_df = anomalies.fit_and_flag(df, ["id"], FEATURE_COLUMNS)
    detection.persist_model(warehouse, "points", model, df)
    loaded_model = detection.load_model(warehouse, "points")
    assert loaded_model == model and to_multiset(loaded_model.apply(df)) == to_multiset(
        flagged_df
    )
    assert len(detection.model_store_table(warehouse).read().first().examples) == 5
    for invalid_df in (df.drop("y"), df.withColumn("y", col("y").cast("string"))):
        with pytest.raises(ValueError, match="signature"):
            loaded_model.apply(invalid_df)
    with pytest.raises(LookupError):
        detection.load_model(warehouse, "other")


@pytest.mark.parametrize(
    "changes",
    [
        {"contamination": 0.0},
        {"contamination": 0.6},
        {"n_estimators": 0},
        {"n_estimators": 10**6},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        ForestSettings(**changes)


def test_audit_fails_on_missing_results(spark, warehouse, small_dir):
    assert reports.rank_anomalies(detection.results_table(warehouse).read()).isEmpty()
    summary = detection.detect_anomalies(
        warehouse,
        models.fct_company_financials(spark, small_dir),
        ForestSettings(0.1, 20),
    )
    run = detection.run_log_table(warehouse).read().first()
    assert (
        run.run_id,
        run.n_anomalies,
        run.n_total,
        run.contamination,
        run.n_estimators,
    ) == (*summary, 0.1, 20)
    results_table = detection.results_table(warehouse)
    results_table.replace(results_table.read().where(~col("is_anomaly")))
    with pytest.raises(VerificationFailed):
        detection.audit_results(warehouse)


def test_fitted_trees_are_well_formed(spark, medium_dir):
    trees = queries.iforest_fit(spark, medium_dir).collect()
    assert (
        sorted(tree.tree_id for tree in trees) == list(range(100))
        and len({tree.nodes for tree in trees}) == 100
    )
    assert {tree[1:4] for tree in trees} == {
        (models.yoy_features(spark, medium_dir).count(), 256, 8)
    }
    for tree in trees:
        nodes = {node["id"]: node for node in json.loads(tree.nodes)}
        internal_ids = [
            node_id
            for node_id, node in nodes.items()
            if node["feature"] in GROWTH_FEATURES
        ]
        assert (
            tree.node_count == len(nodes) == 2 * len(internal_ids) + 1
            and nodes[1]["size"] == 256
            and max(nodes) < 512
        )
        assert all(
            nodes[node_id]["size"]
            == nodes[2 * node_id]["size"] + nodes[2 * node_id + 1]["size"]
            for node_id in internal_ids
        )
        assert all(
            node["size"] > 0
            and (node["threshold"] is None) == (node_id not in internal_ids)
            for node_id, node in nodes.items()
        )


def test_detection_job_and_dashboard(spark, medium_dir):
    results_df = queries.anomaly_detection_job(spark, medium_dir)
    assert_matches_sql(
        results_df.select(results_df.columns[:4]),
        anomalies_sql.GROWTH_FEATURES,
        medium_dir,
    )
    assert_score_invariants(results_df.toPandas(), GROWTH_FEATURES)
    assert results_df.select("run_id", "detected_at").dropna().distinct().count() == 1

    dashboard_rows = (
        queries.anomaly_dashboard(spark, medium_dir).orderBy("position").collect()
    )
    expected = sorted(
        results_df.collect(),
        key=lambda row: (
            not row.is_anomaly,
            row.anomaly_score,
            row.ticker,
            row.fiscal_year,
        ),
    )
    assert [(row.position, row.point_label) for row in dashboard_rows] == [
        (i + 1, f"{row.ticker} {row.fiscal_year}") for i, row in enumerate(expected)
    ]
    labels = {(row.is_anomaly, row.series, row.flag_text) for row in dashboard_rows}
    assert labels == {(True, "Anomaly", "Yes"), (False, "Normal", "No")}
    assert (dashboard_rows[0].score_text, dashboard_rows[0].revenue_text) == (
        f"{dashboard_rows[0].anomaly_score:.3f}",
        f"{dashboard_rows[0].revenue_yoy_pct:.1%}",
    )


def test_weather_anomalies(spark, small_dir):
    scored_df = queries.weather_anomalies(spark, small_dir)
    assert_matches_sql(
        scored_df.drop("anomaly_score", "is_anomaly"),
        anomalies_sql.HOURLY_CHANGES,
        small_dir,
    )
    assert_score_invariants(scored_df.toPandas(), ["temperature_f", "change_f"])


def test_anomalies_per_year(spark, small_dir):
    scored_df = queries.anomalies_per_year(spark, small_dir)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:4]),
        anomalies_sql.GROWTH_FEATURES,
        small_dir,
    )
    for _, year_pdf in scored_df.toPandas().groupby("fiscal_year"):
        assert set(year_pdf["peers"]) == {len(year_pdf)}
        assert_score_invariants(year_pdf, GROWTH_FEATURES)


def test_later_years_are_scored_but_excluded_from_training(spark, medium_dir):
    scored_pdf = queries.score_with_saved_model(spark, medium_dir).toPandas()
    training_pdf = scored_pdf[scored_pdf["is_training"]]
    assert training_pdf["fiscal_year"].max() == 2023 < scored_pdf["fiscal_year"].max()
    assert_score_invariants(training_pdf, GROWTH_FEATURES)
    assert list(scored_pdf["threshold"].unique()) == [
        pytest.approx(training_pdf["anomaly_score"].quantile(0.05), abs=1e-14)
    ]
    assert (
        scored_pdf["is_anomaly"]
        == (scored_pdf["anomaly_score"] < scored_pdf["threshold"])
    ).all()


def test_approximate_threshold_is_within_rank_tolerance(spark, medium_dir):
    _, large_df = anomalies.fit_and_flag(
        frame(spark, POINT_SCHEMA, random_points(60_000)).repartition(8),
        ["id"],
        FEATURE_COLUMNS,
        rank_error=1e-4,
    )
    for scored_pdf in (
        large_df.toPandas(),
        queries.flag_anomalies_approx(spark, medium_dir).toPandas(),
    ):
        below_threshold = scored_pdf["anomaly_score"] < scored_pdf["threshold"]
        assert (
            scored_pdf["is_anomaly"] == below_threshold
        ).all() and below_threshold.sum() <= 0.051 * len(scored_pdf) + 1
        assert (
            scored_pdf["anomaly_score"] <= scored_pdf["threshold"]
        ).sum() >= 0.049 * len(scored_pdf) - 1


def test_run_comparison_matches_individual_runs(spark, small_dir):
    features_df = models.yoy_features(spark, small_dir)

    def get_flagged_keys(settings):
        _, flagged_df = anomalies.fit_and_flag(
            features_df, FEATURE_KEY, GROWTH_FEATURES, settings
        )
        return set(to_multiset(flagged_df.where("is_anomaly").select(*FEATURE_KEY)))

    runs = {
        (run.contamination, run.n_estimators): run
        for run in queries.anomaly_run_comparison(spark, small_dir).collect()
    }
    assert len({run.run_id for run in runs.values()}) == 9
    assert {run.n_total for run in runs.values()} == {features_df.count()}
    default_keys = get_flagged_keys(ForestSettings())
    for params in [(0.1, 50), (0.01, 200)]:
        flagged_keys = get_flagged_keys(ForestSettings(*params))
        assert (runs[params].n_anomalies, runs[params].shared_with_default) == (
            len(flagged_keys),
            len(flagged_keys & default_keys),
        )


def test_streamed_snapshots_are_scored_by_forest_trained_on_stored_filings(
    spark, odd_dir
):
    scored_df = streams.stream_score_growth(spark, odd_dir)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:6]),
        streams_sql.MESSAGE_GROWTH_FEATURES,
        odd_dir,
    )
    trees = [
        json.loads(tree.nodes) for tree in queries.iforest_fit(spark, odd_dir).collect()
    ]
    for row in scored_df.collect():
        assert row.anomaly_score == pytest.approx(
            score_by_traversal(trees, row), abs=1e-12
        )
        assert row.is_anomaly == (row.anomaly_score < row.threshold)


def test_every_tree_samples_the_whole_table_independently(spark):
    samples_pdf = forest.sample_rows_per_tree(
        spark.range(500_000), ["id"], ForestSettings(n_estimators=200)
    ).toPandas()
    assert samples_pdf.groupby("tree_id")["id"].nunique().tolist() == [256] * 200
    assert samples_pdf["id"].nunique() == pytest.approx(
        500_000 * (1 - (1 - 256 / 500_000) ** 200), rel=0.005
    )


def test_backtest_has_no_lookahead_and_tracks_first_flagged_date(spark, small_dir):
    results_df = queries.anomaly_backtest_job(spark, small_dir)
    assert_matches_sql(
        results_df.select(results_df.columns[:5]),
        anomalies_sql.BACKTEST_FEATURES,
        small_dir,
    )
    for _, snapshot_pdf in results_df.toPandas().groupby("as_of"):
        assert_score_invariants(snapshot_pdf, GROWTH_FEATURES)
    first_flagged_dates = {}
    for row in results_df.orderBy("as_of").collect():
        if row.is_anomaly:
            first_flagged_dates.setdefault((row.ticker, row.fiscal_year), row.as_of)
        assert row.first_flagged_on == first_flagged_dates.get(
            (row.ticker, row.fiscal_year)
        )
