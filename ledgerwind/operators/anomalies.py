"""Flag the rows with the lowest isolation forest scores, and compare and audit detection runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from ledgerwind.frames import skew_safe_join, materialize
from ledgerwind.operators.forest import (
    ForestSettings,
    collect_trees,
    iforest_fit,
    iforest_score,
    iforest_score_by,
)
from ledgerwind.operators.quantiles import exact_quantiles

DEFAULT_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted forest and the score threshold below which rows are flagged. Both are absent if fitted on no rows."""

    settings: ForestSettings
    features: list[str]
    trees: list[dict]
    threshold: float | None

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``threshold`` and ``is_anomaly``. Every feature must be a double column."""
        dtypes = dict(df.dtypes)
        if mismatches := {
            name: dtypes.get(name, "missing")
            for name in self.features
            if dtypes.get(name) != "double"
        }:
            raise ValueError(
                f"The input does not match the model's signature of double features: {mismatches}"
            )
        return flag_anomalies(
            iforest_score(df, self.trees, self.features), lit(self.threshold)
        )


def flag_anomalies(scored: DataFrame, threshold: Column) -> DataFrame:
    """Add ``threshold`` and ``is_anomaly``, which is true when the score is strictly below the threshold."""
    with_threshold = scored.withColumn("threshold", threshold.cast("double"))
    return with_threshold.withColumn(
        "is_anomaly", col("anomaly_score") < col("threshold")
    )


def fit_and_flag(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
    rank_error: float = 0.0,
) -> tuple[AnomalyModel, DataFrame]:
    """Fit a model, and return it with the training rows scored and flagged.

    The threshold is the ``contamination`` quantile of the scores. It is exact unless ``rank_error``
    is nonzero, in which case it is approximated in one pass with a mergeable sketch.
    """
    df = materialize(df)
    trees = collect_trees(iforest_fit(df, keys, features, settings))
    scored = materialize(iforest_score(df, trees, features))
    if rank_error:
        quantiles = scored.approxQuantile(
            "anomaly_score", [settings.contamination], rank_error
        )
    else:
        quantiles = [
            row.quantile
            for row in exact_quantiles(
                scored, "anomaly_score", [settings.contamination]
            ).collect()
        ]
    model = AnomalyModel(
        settings, list(features), trees, quantiles[0] if quantiles else None
    )
    return model, flag_anomalies(scored, lit(model.threshold))


def flag_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    by: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and flag rows with a separate forest and threshold per ``by`` group. ``peers`` is its training row count."""
    df = materialize(df)
    trees = materialize(iforest_fit(df, keys, features, settings, by))
    scored = materialize(
        iforest_score_by(df, trees, features, by).withColumnRenamed(
            "training_rows", "peers"
        )
    )
    thresholds = exact_quantiles(scored, "anomaly_score", [settings.contamination], by)
    return flag_anomalies(
        skew_safe_join(scored, thresholds, by), col("quantile")
    ).select(*scored.columns, "is_anomaly")


def summarize_anomalies(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_total``, ``n_anomalies`` and ``contamination_rate`` (0 if there are no rows) per ``by`` group."""
    return flagged.groupBy(*by).agg(*_summary_aggregates(col("is_anomaly")))


def _summary_aggregates(is_anomaly: Column) -> list[Column]:
    row_count = count("*")
    anomaly_count = count_if(is_anomaly)
    rate = coalesce(try_divide(anomaly_count, row_count), lit(0.0))
    return [
        row_count.alias("n_total"),
        anomaly_count.alias("n_anomalies"),
        rate.alias("contamination_rate"),
    ]


def compare_settings(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    contaminations: Sequence[float],
    tree_counts: Sequence[int],
    default: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize the anomalies for each contamination and tree count, and their overlap with those of ``default``.

    A smaller forest is a prefix of a larger one with the same seed, so only the largest is fitted.
    """
    sizes = sorted({*tree_counts, default.n_estimators})
    levels = sorted({*contaminations, default.contamination})
    scored = materialize(df)
    trees = collect_trees(
        iforest_fit(
            scored, keys, features, ForestSettings(levels[-1], sizes[-1], default.seed)
        )
    )
    for size in sizes:
        scored = iforest_score(scored, trees[:size], features, f"score_{size}")
    scored = materialize(scored.select(*(f"score_{size}" for size in sizes)))

    quantiles = exact_quantiles(
        scored.unpivot([], scored.columns, "forest", "score"),
        "score",
        levels,
        ["forest"],
    )
    thresholds = {(row.level, row.forest): row.quantile for row in quantiles.collect()}

    def is_flagged(contamination: float, size: int) -> Column:
        return col(f"score_{size}") < lit(
            thresholds.get((contamination, f"score_{size}"))
        )

    flagged_by_default = is_flagged(default.contamination, default.n_estimators)
    runs = [
        struct(
            lit(contamination).alias("contamination"),
            lit(size).alias("n_estimators"),
            *_summary_aggregates(is_flagged(contamination, size)),
            count_if(is_flagged(contamination, size) & flagged_by_default).alias(
                "shared_with_default"
            ),
        )
        for contamination in contaminations
        for size in tree_counts
    ]
    return scored.agg(array(*runs).alias("runs")).select(inline("runs"))


def audit_results(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile stored results per run id: the latest run must match its logged counts, and others have no rows."""
    result_stats = results.groupBy("run_id").agg(
        count("*").alias("result_rows"),
        count_if("is_anomaly").alias("flags"),
        F.max("detected_at").alias("last_detected_at"),
    )
    is_latest = col("run_id").eqNullSafe(
        runs.agg(max_by("run_id", "run_number")).scalar()
    )
    counts_match = (col("result_rows") == col("n_total")) & (
        col("flags") == col("n_anomalies")
    )
    return (
        runs.join(result_stats, "run_id", "full")
        .fillna(0, ["result_rows", "flags"])
        .withColumn("is_latest", is_latest)
        .select(
            "run_id",
            col("n_total").alias("logged_total"),
            "result_rows",
            "last_detected_at",
            "is_latest",
            when(col("is_latest"), counts_match)
            .otherwise(col("result_rows") == 0)
            .alias("consistent"),
        )
    )
