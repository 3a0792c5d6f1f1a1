"""The layered warehouse that the jobs share: raw, staging, marts, analytics and ops."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ledgerwind.functions.times import (
    EPOCH_WEEK_START_SECONDS,
    SECONDS_PER_WEEK,
    epoch_seconds,
    datetime_to_epoch_seconds,
    week_number,
)
from ledgerwind.schemas import (
    COMPANY,
    FINANCIAL_FACT,
    RAW_FINANCIALS,
    RAW_WEATHER,
    TEXT,
    WEATHER_FACT,
    schema,
)
from ledgerwind.sources import files
from ledgerwind.sources.tables import Table

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
ANALYTICS = "analytics"
OPS = "ops"

BUCKETS_SETTING = "spark.ledgerwind.companyBuckets"
# Clamp null and out-of-range times to the week before 1970 or the first week of 2100 to bound the partition count.
_EARLIEST = EPOCH_WEEK_START_SECONDS - SECONDS_PER_WEEK
_LATEST = datetime_to_epoch_seconds(datetime(2100, 1, 1))
_MAX_TIME_RANGES = 32


def _week_from_epoch(seconds: Column) -> Column:
    return week_number(least(greatest(seconds, lit(_EARLIEST)), lit(_LATEST)))


def _week_filter(weeks: Sequence[int]) -> Column:
    """Build a filter for ``time`` in ``weeks``, with range predicates that can be pushed down to skip row groups."""
    time = col("time")
    week_starts = sorted(
        EPOCH_WEEK_START_SECONDS + week * SECONDS_PER_WEEK for week in weeks
    )
    weeks_per_range = len(week_starts) // _MAX_TIME_RANGES + 1
    predicates = [lit(False)]
    for group in (
        week_starts[i : i + weeks_per_range]
        for i in range(0, len(week_starts), weeks_per_range)
    ):
        start = group[0]
        end = group[-1] + SECONDS_PER_WEEK
        before_end = time < end if end <= _LATEST else lit(True)
        predicates.append(
            (time >= start) & before_end
            if start > _EARLIEST
            else time.isNull() | before_end
        )
    return reduce(operator.or_, predicates) & _week_from_epoch(time).isin(list(weeks))


def partition_by_week(column: str) -> Callable[[], Column]:
    """Return a function that partitions a table by the week of a timestamp column."""
    return lambda: _week_from_epoch(epoch_seconds(col(column)))


class Warehouse:
    """The tables under ``root``, a directory that must be accessible to every executor.

    ``raw_financials`` and ``raw_weather`` seed the raw tables with existing rows; they are never modified,
    and must stay the same for the life of the warehouse. Weather tables are partitioned by week and
    filing tables are hash-partitioned by ticker, so an update rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_financials: DataFrame | None = None,
        raw_weather: DataFrame | None = None,
        company_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._wanted_buckets = company_buckets

        def bucket_by_ticker() -> Column:
            return pmod(xxhash64("ticker"), lit(self.company_buckets))

        if raw_financials is not None:
            raw_financials = raw_financials.withColumn("run_id", lit(None).cast(TEXT))
        raw_financials_schema = schema(schema(run_id=TEXT), RAW_FINANCIALS)
        self.raw_financials = self.table(
            RAW,
            "company_financials",
            raw_financials_schema,
            bucket_by_ticker,
            raw_financials,
            hashed=True,
        )
        self.raw_weather = self.table(
            RAW,
            "weather_hourly",
            RAW_WEATHER,
            lambda: _week_from_epoch(col("time")),
            raw_weather,
            _week_filter,
        )
        self.annual_facts = self.table(
            MARTS,
            "fct_company_financials",
            FINANCIAL_FACT,
            bucket_by_ticker,
            hashed=True,
        )
        self.companies = self.table(MARTS, "dim_company", COMPANY)
        self.hourly_weather = self.table(
            MARTS,
            "fct_weather_hourly",
            WEATHER_FACT,
            partition_by_week("observation_time"),
        )

    @cached_property
    def company_buckets(self) -> int:
        """The number of hash buckets in the filing tables, persisted on first use and fixed from then on.

        Taken from the constructor argument, falling back to ``BUCKETS_SETTING``, then the shuffle partition count.
        """
        setting_path = f"{self.root}/settings/company_buckets"
        if saved_values := files.find(self.spark, setting_path, "[0-9]*"):
            return int(saved_values[0])
        default = self.spark.conf.get(
            BUCKETS_SETTING, self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        if (
            num_buckets := int(
                default if self._wanted_buckets is None else self._wanted_buckets
            )
        ) < 1:
            raise ValueError("There must be at least one company bucket.")
        files.touch(self.spark, f"{setting_path}/{num_buckets}")
        return num_buckets

    def table(
        self,
        layer: str,
        name: str,
        table_schema: StructType,
        partition: Callable[[], Column] | None = None,
        initial_df: DataFrame | None = None,
        partition_filter: Callable[[Sequence], Column] | None = None,
        hashed: bool = False,
    ) -> Table:
        """Return a handle to a table in ``layer``. The table does not have to exist yet."""
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            table_schema,
            partition,
            initial_df,
            partition_filter,
            hashed,
        )

    def create_layers(self, *layers: str) -> None:
        """Create any missing layer directories."""
        for layer in layers:
            files.make_dirs(self.spark, f"{self.root}/{layer}")

    def publish_view(self, layer: str, name: str, df: DataFrame) -> None:
        """Register ``df`` as the temporary view ``<layer>_<name>``."""
        df.createOrReplaceTempView(f"{layer}_{name}")

    def stream_position(self, consumer: str) -> str:
        """Return the checkpoint directory that holds a stream consumer's offsets and state."""
        return f"{self.root}/positions/{consumer}"
