"""Helpers that the tests share."""

from __future__ import annotations

import itertools
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwind.frames import create_literal_df
from ledgerwind.sources.tables import Table


def frame(
    spark: SparkSession, columns: str | StructType, values: Iterable[tuple]
) -> DataFrame:
    """A DataFrame of ``values``."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return create_literal_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in values], schema
    )


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """The rows as a multiset of tuples, in which NaN equals NaN."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = (
        [value if value == value else "NaN" for value in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns))


def collect_sorted(rows: DataFrame, order: str, *columns: str) -> list:
    """The values of one column, or tuples of several, sorted by the column ``order``."""
    found = [tuple(row) for row in rows.orderBy(order).select(*columns).collect()]
    return found if len(columns) > 1 else [value for (value,) in found]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the datasets in a folder."""
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            database.read_parquet(str(path)).create_view(path.stem)
        return database.sql(statement).to_arrow_table()


def assert_matches_sql(rows: DataFrame, statement: str, data_dir: str) -> None:
    """Columns, types and rows must be exactly those of the statement."""
    found = rows.toArrow()
    expected = run_sql(statement, data_dir)
    assert found.schema.names == expected.schema.names
    assert found.schema.types == expected.schema.types
    found = to_multiset(found)
    expected = to_multiset(expected)
    assert (list(found - expected)[:5], list(expected - found)[:5]) == ([], [])


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change session settings for a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def shuffled_rows_by_task(spark: SparkSession) -> Iterator[list[int]]:
    """Give a list that, once the block has ended, holds how many shuffled rows each of its tasks read."""
    context = spark.sparkContext
    group = uuid.uuid4().hex
    rows_read = []
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield rows_read
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 10_000)
        metrics = (tasks.apply(index).taskMetrics() for index in range(tasks.size()))
        rows_read += [
            found.get().shuffleReadMetrics().recordsRead()
            for found in metrics
            if found.isDefined()
        ]


@contextmanager
def work_by_stage(spark: SparkSession) -> Iterator[dict[str, list[int]]]:
    """Give lists that, once the block has ended, hold the rows that each stage 'scanned' and 'shuffled'.

    The stages of streams and side jobs count too.
    """
    context = spark.sparkContext._jsc.sc()
    work = {"scanned": [], "shuffled": []}
    first = context.dagScheduler().nextJobId()
    yield work
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = range(first, context.dagScheduler().nextJobId())
    for stage in {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}:
        metrics = context.statusStore().lastStageAttempt(stage)
        work["scanned"].append(metrics.inputRecords())
        work["shuffled"].append(metrics.shuffleWriteRecords())


class Stopped(Exception):
    """Stands for the process being killed."""


def run_with_crashes(job: Callable[[], object], every: int = 1) -> int:
    """Run ``job`` again and again, killing it right after every ``every``-th new table write, until it ends.

    Returns how often it was killed.
    """
    write, writes = Table._write, itertools.count(1)

    def write_then_stop(table: Table, *arguments: object) -> DataFrame:
        version = table.version()
        written = write(table, *arguments)
        if table.version() > version and next(writes) % every == 0:
            raise Stopped
        return written

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_stop)
        for stops in range(50):
            try:
                job()
                return stops
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise
    raise AssertionError("The job never got past its stops.")
