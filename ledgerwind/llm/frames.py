"""DataFrame helpers: materialization to shared storage, a salted join and let-bindings for column expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, lit, pmod, xxhash64

from ledgerwind.session import new_work_dir
from ledgerwind.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups limit memory use when writing and reading large binary values.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to shared storage and read it back, so the data survives executor loss."""
    return _write_and_reload(df, new_work_dir(df.sparkSession, label))


class TempTables(ExitStack):
    """Manages intermediate tables in shared storage. Each is deleted on release or when the context exits."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a new temporary table."""
        folder_stack = self.enter_context(ExitStack())
        table = _write_and_reload(
            df,
            f"{folder_stack.enter_context(files.scratch_folder(df.sparkSession, 'scratch'))}/rows",
        )
        self._folders[table] = folder_stack
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by ``store``."""
        self._folders.pop(table).close()

    def advance(self, table: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize ``next_df``, then release the ``table`` it was derived from."""
        next_df = self.store(next_df)
        self.release(table)
        return next_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be arbitrarily skewed, to ``lookup_df``, which has few rows per key.

    The salt is a hash of ``salt_col``. Each lookup row is replicated only to the salts that occur with
    its key, so rare keys cost no more than in a plain join. ``df`` is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_col), lit(4 * num_partitions))
    )
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, however often the lambdas in ``body`` reference it."""
    # Aggregating an empty array binds the initial value and, unlike ``transform``, does not copy the result.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def unique_column_name() -> str:
    """Return a random column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
