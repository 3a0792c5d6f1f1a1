"""Change history for annual facts: restatements, point-in-time queries and snapshot diffs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from ledgerwind.frames import skew_safe_join, materialize
from ledgerwind.operators import models
from ledgerwind.operators.growth import (
    FEATURE_KEY,
    GROWTH_FEATURES,
    build_growth_features,
)
from ledgerwind.operators.models import ANNUAL_KEY
from ledgerwind.operators.ordering import keep_first_per_key


def build_fact_history(staged_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each annual fact, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Consecutive filings with the same value form one version. Each fact is deduplicated by filing date before windowing.
    """
    filing_key = [*ANNUAL_KEY, "filed_date"]
    candidates_df = (
        models.filter_full_year_filings(staged_df)
        .select(*filing_key, "frame", "value")
        .dropna(subset=filing_key)
    )
    filings_df = keep_first_per_key(
        candidates_df, filing_key, [asc_nulls_last("frame"), asc_nulls_last("value")]
    )

    fact_window = Window.partitionBy(*ANNUAL_KEY)
    date_window = fact_window.orderBy("filed_date")
    numbered_df = filings_df.withColumns(
        {
            "filing": row_number().over(date_window),
            "previous_value": lag("value").over(date_window),
            "all_filings": count("*").over(fact_window),
        }
    )
    version_starts_df = numbered_df.filter(
        (col("filing") == 1) | ~col("value").eqNullSafe(col("previous_value"))
    )
    next_version_start = coalesce(
        lead("filing").over(date_window), col("all_filings") + 1
    )
    return version_starts_df.select(
        *ANNUAL_KEY,
        row_number().over(date_window).alias("version"),
        "value",
        "previous_value",
        col("filed_date").alias("valid_from"),
        lead("filed_date").over(date_window).alias("valid_to"),
        (next_version_start - col("filing")).alias("filings"),
    )


def get_annual_facts_as_of(
    staged_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return point-in-time annual facts for each date, labeled by ``as_of``. Rows with a null filing date are excluded."""
    filed_df = staged_df.filter(col("filed_date") <= max(as_of_dates, default=date.min))
    exploded_df = filed_df.select(
        explode(lit(sorted(set(as_of_dates))).cast("array<date>")).alias("as_of"), "*"
    )
    return models.fct_company_financials(
        exploded_df.filter(col("filed_date") <= col("as_of")), within=["as_of"]
    )


def get_financials_as_of(staged_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return annual facts joined to the company's growth for that fiscal year, both as of ``as_of_date``."""
    annual_df = get_annual_facts_as_of(staged_df, [as_of_date])
    growth_df = build_growth_features(
        get_annual_facts_as_of(models.drop_filing_details(staged_df), [as_of_date])
    )
    return skew_safe_join(annual_df, growth_df, FEATURE_KEY).select(
        *annual_df.columns, *GROWTH_FEATURES
    )


def diff_snapshots(records_df: DataFrame) -> DataFrame:
    """Return the annual facts added, removed or changed in each snapshot relative to the company's previous one.

    ``records_df`` holds filing records with ``run_id`` and ``sent_at``. Runs are ordered by their earliest ``sent_at``.
    """
    records_df = materialize(
        models.drop_filing_details(records_df.filter(col("run_id").isNotNull()))
    )
    batches_df = records_df.groupBy("run_id").agg(F.min("sent_at").alias("opened_at"))
    staged_df = models.stg_company_financials(records_df)
    facts_df = materialize(
        models.fct_company_financials(staged_df, within=["run_id"]).select(
            "run_id", *ANNUAL_KEY, "value"
        )
    )

    run_window = Window.partitionBy("ticker").orderBy("opened_at", "run_id")
    snapshots_df = skew_safe_join(
        facts_df.select("ticker", "run_id").distinct(),
        batches_df.select("run_id", "opened_at"),
        ["run_id"],
    )
    adjacent_runs_df = snapshots_df.withColumns(
        {
            "before": lag("run_id").over(run_window),
            "after": lead("run_id").over(run_window),
        }
    )

    def build_diff_side(
        run_col: str, previous_run_col: str, is_new_side: bool
    ) -> Column:
        run_ids = [
            col(run_col).alias("run_id"),
            col(previous_run_col).alias("previous_run_id"),
        ]
        return struct(*run_ids, lit(is_new_side).alias("is_new"))

    # Each fact is the new side of the diff with the previous run and the old side of the diff with the next.
    diff_sides = array(
        build_diff_side("run_id", "before", is_new_side=True),
        build_diff_side("after", "run_id", is_new_side=False),
    )
    is_new = col("is_new")
    old_value = F.max(when(~is_new, col("value")))
    new_value = F.max(when(is_new, col("value")))
    change_type = (
        when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "removed")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return (
        skew_safe_join(facts_df, adjacent_runs_df, ["ticker", "run_id"])
        .select(*ANNUAL_KEY, "value", inline(diff_sides))
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("ticker", "run_id", "metric", "period_end", "previous_run_id")
        .agg(
            change_type.alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
        )
        .filter(col("change").isNotNull())
    )
