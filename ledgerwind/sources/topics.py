"""Message topics backed by Kafka or by a shared directory.

Messages to publish have ``sent_at``, ``msg_key``, ``msg_value`` and the topic's header columns.
Messages that are read also have ``msg_partition`` and ``msg_offset``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    try_element_at,
    unix_micros,
)
from pyspark.sql.types import StructType

from ledgerwind.frames import create_empty_df
from ledgerwind.functions.times import from_epoch_micros
from ledgerwind.schemas import MESSAGE, schema
from ledgerwind.session import bytes_per_micro_batch
from ledgerwind.sources import files
from ledgerwind.sources.tables import conform_to_schema

NO_HEADERS = schema()
# monotonically_increasing_id stores the row number within a partition in its low 33 bits.
_OFFSETS_PER_BATCH = 2**33
# Kafka's default maximum message size.
_KAFKA_MESSAGE_BYTES = 1 << 20


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    def publish(self, messages_df: DataFrame, token: str) -> None:
        """Publish messages. ``token`` is an idempotency token that a topic may use to skip a duplicate batch."""

    def read(self) -> DataFrame:
        """Return all messages currently on the topic."""

    def stream(self) -> DataFrame:
        """Stream the topic in bounded micro-batches, starting from the earliest message."""


class FileTopic:
    """A single-producer topic stored in a directory. Batches are committed atomically by write-then-rename."""

    def __init__(
        self, spark: SparkSession, path: str, headers: StructType = NO_HEADERS
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema(MESSAGE, headers)

    def publish(self, messages_df: DataFrame, token: str) -> None:
        """Publish messages once per ``token``.

        Messages that already have a ``msg_offset``, which must be unique on the topic, form one partition
        in offset order. Otherwise each Spark task assigns the offsets of its own partition.
        """
        if "msg_offset" in messages_df.columns:
            position_columns = {"msg_partition": lit(0)}
        else:
            row_index = monotonically_increasing_id().bitwiseAND(_OFFSETS_PER_BATCH - 1)
            offset = row_index + self._next_number() * _OFFSETS_PER_BATCH
            position_columns = {
                "msg_partition": spark_partition_id(),
                "msg_offset": offset,
            }
        self.replay(messages_df.withColumns(position_columns), token)

    def replay(self, recorded_df: DataFrame, token: str) -> None:
        """Publish recorded messages, preserving their partitions and offsets."""
        name = files.safe_dir_name(token)
        if not self._batches(name):
            pending_path = f"{self.path}/pending-{uuid.uuid4().hex}"
            files.create_bounded_writer(
                conform_to_schema(recorded_df.select(*self.schema.names), self.schema)
            ).parquet(pending_path)
            files.rename(
                self.spark,
                pending_path,
                f"{self.path}/batch-{self._next_number():010d}-{name}",
            )

    def read(self) -> DataFrame:
        """Return all messages currently on the topic."""
        if not self._batches():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{files.escape_glob(self.path)}/batch-*"
        )

    def stream(self) -> DataFrame:
        """Stream the topic in bounded micro-batches, starting from the earliest message."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", bytes_per_micro_batch(self.spark)
        )
        return reader.schema(self.schema).parquet(
            f"{files.escape_glob(self.path)}/batch-*"
        )

    def _batches(self, name: str = "*") -> list[str]:
        return files.find(self.spark, self.path, f"batch-*-{name}")

    def _next_number(self) -> int:
        return max(
            (int(batch_dir.split("-")[1]) + 1 for batch_dir in self._batches()),
            default=0,
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which is configured through ``options``.

    All messages of a run share one key, so they are hash-partitioned by their first header instead,
    which keeps each location's forecasts together, or by message value if there is no header.
    A retried batch may be written to Kafka twice; the marts deduplicate by key regardless.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        headers: StructType = NO_HEADERS,
        partitions: int = 1,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.headers = headers
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages_df: DataFrame, token: str) -> None:
        """Publish messages. Kafka assigns their offsets and arrival timestamps."""
        records_df = to_kafka(messages_df, self.headers, self.partitions)
        records_df.write.format("kafka").options(**self.options, topic=self.name).save()

    def read(self) -> DataFrame:
        """Return all messages currently on the topic."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self._read_options()).load(),
            self.headers,
        )

    def stream(self) -> DataFrame:
        """Stream the topic in bounded micro-batches, starting from the earliest message."""
        rate_limit = {
            "maxOffsetsPerTrigger": bytes_per_micro_batch(self.spark)
            // _KAFKA_MESSAGE_BYTES
        }
        reader = self.spark.readStream.format("kafka").options(
            **rate_limit | self._read_options()
        )
        return from_kafka(reader.load(), self.headers)

    def _read_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }


def to_kafka(messages_df: DataFrame, headers: StructType, partitions: int) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    header_entries = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in headers.names
    )
    return messages_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        pmod(
            F.hash(headers.names[0] if headers.names else "msg_value"), lit(partitions)
        ).alias("partition"),
        array(*header_entries)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def from_kafka(records_df: DataFrame, headers: StructType) -> DataFrame:
    """Convert records from Spark's Kafka source to messages. If a header is repeated, its last value is used."""

    def extract_header(name: str) -> Column:
        matches = F.filter("headers", lambda entry: entry["key"] == name)
        return (
            try_element_at(matches, lit(-1))["value"]
            .cast("string")
            .try_cast(headers[name].dataType)
            .alias(name)
        )

    return records_df.select(
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        from_epoch_micros(unix_micros("timestamp")).alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        *map(extract_header, headers.names),
    )
