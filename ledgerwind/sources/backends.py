"""Configurable storage backends for exporting raw tables: Parquet files or a SQL database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegralType, StructField, StructType

from ledgerwind.frames import create_empty_df
from ledgerwind.functions.times import epoch_seconds
from ledgerwind.operators.profiles import nullify_non_finite
from ledgerwind.schemas import TIMESTAMP
from ledgerwind.sources.tables import Table

BACKEND_SETTING = "spark.ledgerwind.backend"
JDBC_SETTING_PREFIX = "spark.ledgerwind.jdbc."
# SQLSTATE codes that databases return for a missing table.
_TABLE_NOT_FOUND_SQL_STATES = {"42704", "42P01", "42S02", "42X05", "S0002"}


class Backend(Protocol):
    """Storage interface for reading and overwriting tables by name."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating it if it does not exist."""

    def scan(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist. Any other error is raised."""


class ParquetBackend:
    """Backend that stores each table as a Parquet directory under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating it if it does not exist."""
        Table(self.spark, f"{self.root}/{name}", df.schema).replace(df)

    def scan(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        return Table(self.spark, f"{self.root}/{name}", schema).read()


class JdbcBackend:
    """Backend for a database reachable from all executors. ``options`` are passed to Spark's JDBC source."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]) -> None:
        self.spark = spark
        self.options = {"numPartitions": "8", "batchsize": "10000", **options}

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating it if it does not exist."""
        df.write.format("jdbc").options(**self.options, dbtable=name).mode(
            "overwrite"
        ).save()

    def scan(self, name: str, schema: StructType) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first integer column. A missing table reads as empty."""
        try:
            df = self._load(dbtable=name)
        except Py4JJavaError as error:
            if _is_table_not_found_error(error):
                return create_empty_df(self.spark, schema)
            raise
        if partition_col := next(
            (
                field.name
                for field in schema
                if isinstance(field.dataType, IntegralType)
            ),
            None,
        ):
            low, high = self._load(
                query=f"SELECT MIN({partition_col}) AS LOW, MAX({partition_col}) AS HIGH FROM {name}"
            ).first()
            if low is not None:
                df = self._load(
                    dbtable=name,
                    partitionColumn=partition_col,
                    lowerBound=low,
                    upperBound=high,
                )
        return df.select(*(col(field.name).cast(field.dataType) for field in schema))

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options, **options).load()


def _is_table_not_found_error(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and cause.getSQLState() in _TABLE_NOT_FOUND_SQL_STATES
        ):
            return True
        cause = cause.getCause()
    return False


def get_configured_backend(spark: SparkSession, parquet_root: str) -> Backend:
    """Return the backend selected by ``spark.ledgerwind.backend``: 'parquet' (default) or 'jdbc'.

    Settings prefixed with ``spark.ledgerwind.jdbc.``, such as ``url`` and ``user``, are passed as JDBC options.
    """
    backend_type = spark.conf.get(BACKEND_SETTING, "parquet")
    if backend_type == "parquet":
        return ParquetBackend(spark, parquet_root)
    if backend_type == "jdbc":
        settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_SETTING_PREFIX)
        }
        return JdbcBackend(
            spark,
            {
                key.removeprefix(JDBC_SETTING_PREFIX): value
                for key, value in settings.items()
            },
        )
    raise ValueError(
        f"{BACKEND_SETTING} must be 'parquet' or 'jdbc', not {backend_type!r}"
    )


def encode_raw(df: DataFrame, null_columns: Sequence[str] = ()) -> DataFrame:
    """Encode ``df`` for export.

    Uppercases column names, converts timestamps to epoch seconds, and nulls out NaN, infinities and ``null_columns``.
    """
    epoch_exprs = {
        field.name: epoch_seconds(col(field.name))
        for field in df.schema
        if field.dataType == TIMESTAMP
    }
    null_exprs = {name: when(lit(False), col(name)) for name in null_columns}
    encoded_df = nullify_non_finite(df).withColumns(epoch_exprs).withColumns(null_exprs)
    return encoded_df.toDF(*(name.upper() for name in df.columns))


def replace_table(
    backend: Backend, name: str, df: DataFrame, null_columns: Sequence[str] = ()
) -> None:
    """Encode ``df`` and overwrite the exported table with it. Does nothing if ``df`` is empty."""
    if not df.isEmpty():
        backend.replace(name.upper(), encode_raw(df, null_columns))


def scan_table(backend: Backend, name: str, schema: StructType) -> DataFrame:
    """Read an exported table and lowercase its column names."""
    stored_schema = StructType(
        [StructField(field.name.upper(), field.dataType) for field in schema]
    )
    return backend.scan(name.upper(), stored_schema).toDF(
        *(column.lower() for column in schema.names)
    )
