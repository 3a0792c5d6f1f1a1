"""Readers for input datasets, each stored as a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import TimestampType

from ledgerwind.functions.times import from_epoch_micros
from ledgerwind.session import bytes_per_micro_batch
from ledgerwind.sources import files


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the dataset ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _to_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert ``TimestampType`` columns to the UTC ``TimestampNTZType`` used throughout the library."""
    ltz_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return (
        df.withColumns(
            {name: from_epoch_micros(unix_micros(name)) for name in ltz_columns}
        )
        if ltz_columns
        else df
    )


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset, raising an error if it does not exist."""
    return _to_timestamp_ntz(
        spark.read.parquet(files.escape_glob(dataset_path(data_dir, name)))
    )


def find_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a dataset, or return None if it does not exist. Any other read error is raised."""
    return (
        read_dataset(spark, data_dir, name)
        if files.exists(spark, dataset_path(data_dir, name))
        else None
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a dataset as files are added to it, in micro-batches of up to roughly ``max_bytes``.

    Files available at the same time are read in no guaranteed order. Consumers that depend on
    arrival order must restore it with ``drain_in_order``.
    """
    reader = spark.readStream.schema(
        spark.read.parquet(files.escape_glob(dataset_path(data_dir, name))).schema
    )
    reader = reader.option(
        "maxBytesPerTrigger", max_bytes or bytes_per_micro_batch(spark)
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return _to_timestamp_ntz(
        reader.parquet(dataset_path(files.escape_glob(data_dir), f"{{{name}}}"))
    )
