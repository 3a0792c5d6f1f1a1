"""Verify that sort tasks stay bounded in size regardless of input and file size."""

from pyspark.sql.functions import spark_partition_id

from ledgerwind.operators.models import fct_weather_hourly
from tests.support import to_multiset, settings, shuffled_rows_by_task

SMALL_TASK_SETTINGS = {"spark.ledgerwind.rowsPerTask": "1000"}


def make_imports_df(spark, location_expr):
    select_exprs = (
        f"{location_expr} AS location_id",
        "id DIV 20000 AS observation_time",
        "id AS imported_at",
    )
    return spark.range(0, 20_000, numPartitions=2).selectExpr(*select_exprs)


def test_large_scans_are_sorted_in_bounded_tasks(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        hourly_df = fct_weather_hourly(make_imports_df(spark, "id % 10000"))
        assert (
            max(
                row_count
                for _, row_count in hourly_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            <= 1000
        )
        assert to_multiset(hourly_df.select("location_id", "imported_at")) == {
            (n, n + 10_000): 1 for n in range(10_000)
        }


def test_hot_key_does_not_cause_shuffle_skew(spark):
    with settings(spark, SMALL_TASK_SETTINGS), shuffled_rows_by_task(
        spark
    ) as rows_read:
        assert [
            row.imported_at
            for row in fct_weather_hourly(
                make_imports_df(spark, "id DIV 20000")
            ).collect()
        ] == [19_999]
    assert max(rows_read) <= 2
