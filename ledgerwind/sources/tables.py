"""File-based tables with atomic, idempotent writes.

Spark's overwrite mode deletes data before writing, and its append mode duplicates rows when a job is
rerun. Each write here therefore goes to a new directory and is committed by a marker file. A full
overwrite starts a new *generation*, and a table consists of the committed writes of its latest one::

    <table>/<generation>/write=<number>-<mode>-<token>/part=<partition>/

Spark discovers and prunes ``write`` and ``part`` like any partition columns. Nothing is ever deleted, so
readers of an older version are unaffected; ``superseded_folders`` lists what a cleanup job may remove.

A table supports either a single writer that overwrites, or concurrent writers that append with distinct tokens.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays
from pyspark.sql.types import StructType

from ledgerwind import schemas
from ledgerwind.frames import create_empty_df
from ledgerwind.operators.profiles import check_schema
from ledgerwind.sources import files

PARTITION_COLUMN = "part"
_WRITE, _COMPLETE = "write", "_COMPLETE"
_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"


class _Write(NamedTuple):
    generation: str
    number: int
    mode: str
    token: str

    @classmethod
    def from_path(cls, generation: str, path: str) -> _Write:
        number, mode, token = path.split("/")[0].removeprefix(f"{_WRITE}=").split("-")
        return cls(generation, int(number), mode, token)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.mode}-{self.token}"

    @property
    def folder(self) -> str:
        return f"{self.generation}/{_WRITE}={self.name}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``. Raises on missing or extra columns and unsafe casts."""
    missing, extra = check_schema(df.columns, schema.names)
    if missing or extra:
        raise ValueError(
            f"The rows do not match the table: missing columns {missing}, extra columns {extra}"
        )
    return df.to(schema)


def _partition_filter(partitions: Sequence) -> Column:
    return col(PARTITION_COLUMN).isin([str(value) for value in partitions])


class Table:
    """A versioned Parquet table.

    ``partition`` returns the partition expression, which must be a non-null integer or string.
    ``initial`` holds the table's initial rows, which are read in place rather than copied.
    ``within`` converts a list of partition values to a predicate that can be pushed down to the scan of ``initial``.
    Set ``hashed`` for hash partitioning: every task then has rows for every partition, so writes rebalance first.

    Each write takes an idempotency ``token``, such as a run ID, and is skipped if a write with that token
    has already been committed. It returns the rows of that write, read back from storage.
    """

    _format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Callable[[], Column] | None = None,
        initial: DataFrame | None = None,
        within: Callable[[Sequence], Column] | None = None,
        hashed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self.initial = None if initial is None else conform_to_schema(initial, schema)
        self._within = within or (lambda partitions: partition().isin(partitions))
        self._hashed = hashed
        # Whether external readers depend on ``current_folders``.
        self.published = False
        # Callback invoked after each new commit.
        self.on_change: Callable[[], None] = lambda: None

    def exists(self) -> bool:
        """Return whether the table has initial rows or any committed write."""
        return self.initial is not None or bool(self._live())

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return max((write.number for write in self._live()), default=0)

    def has(self, token: str) -> bool:
        """Return whether a write with ``token`` was committed, even if its files have since been cleaned up."""
        return self._find(files.safe_dir_name(token), self._live()) is not None

    def read(self, near: DataFrame | None = None, onward: bool = False) -> DataFrame:
        """Read the current rows, returning an empty DataFrame if the table does not exist.

        With ``near``, the scan is pruned to the partitions that its rows belong to. That is enough to look
        up or update those rows, and the cost scales with the partitions touched rather than the table size.
        With ``onward``, all partitions numbered above the lowest of those are read as well.
        """
        if near is None or not self.partition or not self.exists():
            return self._current(lit(True), lit(True))
        partitions = self.partitions_of(near)
        if onward and partitions:
            return self._current(
                col(PARTITION_COLUMN).cast("long") >= min(partitions),
                self.partition() >= min(partitions),
            )
        return self.read_partitions(partitions)

    def read_partitions(self, partitions: Sequence) -> DataFrame:
        """Read the current rows of the given ``partitions``."""
        return self._current(_partition_filter(partitions), self._within(partitions))

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values of ``df``."""
        return [value for (value,) in df.select(self.partition()).distinct().collect()]

    def written(self, token: str) -> DataFrame:
        """Read the rows written with ``token``, returning an empty DataFrame if there was no such write."""
        return self._read(self._find(files.safe_dir_name(token), self._live()) or [])

    def partitions_written(self, token: str) -> list[str]:
        """List the partitions written with ``token``, using directory names only, without scanning any data."""
        writes = self._find(files.safe_dir_name(token), self._live()) or []
        listings = (
            files.find(
                self.spark, f"{self.path}/{write.folder}", f"{PARTITION_COLUMN}=*"
            )
            for write in writes
        )
        return [
            unquote(partition_dir.split("=")[-1])
            for listing in listings
            for partition_dir in listing
        ]

    def written_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``, going back no further than the last full overwrite."""
        return self._read([write for write in self._live() if write.number > version])

    def only_grew_since(self, version: int) -> bool:
        """Return whether every write after ``version`` was an append."""
        return all(
            write.mode == _APPEND for write in self._live() if write.number > version
        )

    def replaced_since(self, version: int) -> bool:
        """Return whether the table was fully overwritten after ``version``."""
        return any(
            write.mode == _REPLACE for write in self._live() if write.number > version
        )

    def current_folders(self) -> list[str] | None:
        """List directories holding exactly the current rows, for external readers. None if ``compact`` is needed."""
        live_writes = self._live()
        if (
            self._patches(live_writes)
            or self.initial is not None
            and not (live_writes and live_writes[0].mode == _REPLACE)
        ):
            return None
        return [f"{self.path}/{write.folder}" for write in live_writes]

    def superseded_folders(self) -> list[str]:
        """List the write directories that predate the last full overwrite, which no new reader will open."""
        current_generation = min(
            (write.generation for write in self._live()), default=""
        )
        return [
            f"{self.path}/{write_dir}"
            for write_dir in files.find(self.spark, self.path, "[0-9]*/*")
            if write_dir < current_generation
        ]

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append ``df``, creating the table if it does not exist."""
        return self._write(df, _APPEND, token)

    def replace(
        self, df: DataFrame, token: str | None = None, expected_rows: int | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``. Raises without committing if the row count is not ``expected_rows``."""
        return self._write(df, _REPLACE, token, expected_rows)

    def replace_partitions(
        self,
        df: DataFrame,
        token: str | None = None,
        include_partitions: Sequence[int] = (),
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Partitions in ``include_partitions`` are always overwritten, and become empty if ``df`` has no rows for them.
        """
        return self._write(
            df, _PATCH if self.partition else _REPLACE, token, None, include_partitions
        )

    def rewrite(
        self, partitions: Sequence[int], df: DataFrame, token: str | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, whose rows must all belong to those partitions.

        A published table must stay readable as whole directories, so its other partitions are copied in the same write.
        """
        if self.published and partitions:
            unchanged_df = self._current(
                ~_partition_filter(partitions), ~self.partition().isin(list(partitions))
            )
            self.replace(
                conform_to_schema(df, self.schema).unionByName(unchanged_df), token
            )
        else:
            self.replace_partitions(df, token, partitions)

    def clear(self) -> None:
        """Truncate the table."""
        self._write(None, _REPLACE, None)

    def compact(self) -> None:
        """Compact the table into a few evenly sized files. Other writes may skip the shuffle and leave more files."""
        self.replace(self.read() if self._hashed else self._gathered(self.read()))

    def _current(self, stored_filter: Column, initial_filter: Column) -> DataFrame:
        """Read the current rows, applying ``stored_filter`` to written data and ``initial_filter`` to initial rows."""
        live_writes = self._live()
        initial_df = (
            None if live_writes and live_writes[0].mode == _REPLACE else self.initial
        )
        if patches := self._patches(live_writes):
            latest_patch = map_from_arrays(
                lit(list(patches)), lit([write.name for write in patches.values()])
            )
            stored_filter &= col(_WRITE) >= coalesce(
                latest_patch[col(PARTITION_COLUMN)], lit("")
            )
            initial_filter &= ~self.partition().cast("string").isin(*patches)
        stored_df = self._read(live_writes, stored_filter)
        return (
            stored_df
            if initial_df is None
            else initial_df.filter(initial_filter).unionByName(stored_df)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        if self.partition:
            return (
                df.withColumn(PARTITION_COLUMN, self.partition())
                .hint("rebalance", PARTITION_COLUMN)
                .drop(PARTITION_COLUMN)
            )
        return df.hint("rebalance")

    def _write(
        self,
        df: DataFrame | None,
        mode: str,
        token: str | None,
        expected_rows: int | None = None,
        include_partitions: Sequence[int] = (),
    ) -> DataFrame:
        token = files.safe_dir_name(uuid.uuid4().hex if token is None else token)
        live_writes = self._live()
        if (existing_writes := self._find(token, live_writes)) is not None:
            return self._read(existing_writes)
        generation = live_writes[0].generation if live_writes else f"{0:010d}"
        number = self._next_number(generation)
        write = _Write(
            f"{number:010d}" if mode == _REPLACE else generation, number, mode, token
        )
        if df is not None:
            df = conform_to_schema(df, self.schema)
            df = self._gathered(df) if self._hashed else df
            writer = self._writer(
                df.withColumn(PARTITION_COLUMN, self.partition())
                if self.partition
                else df
            )
            writer.save(
                f"{self.path}/{write.folder}",
                self._format,
                partitionBy=PARTITION_COLUMN if self.partition else None,
            )
            for partition in include_partitions:
                files.make_dirs(
                    self.spark,
                    f"{self.path}/{write.folder}/{PARTITION_COLUMN}={partition}",
                )
            if (
                self.partition
                and mode != _REPLACE
                and not files.find(self.spark, f"{self.path}/{write.folder}", "*=*")
            ):
                # Skip the commit for an empty write, so the version is unchanged and nothing downstream is rebuilt.
                return self._read([])
        if (
            expected_rows is not None
            and (actual_rows := self._read([write]).count()) != expected_rows
        ):
            raise ValueError(
                f"{self.path} was not replaced: {actual_rows} rows where {expected_rows} were expected"
            )
        # Record superseded tokens separately, so writes stay idempotent after their directories are cleaned up.
        for superseded in live_writes if mode == _REPLACE else []:
            files.touch(
                self.spark,
                f"{self.path}/tokens/{superseded.token}/{superseded.generation}",
            )
        files.touch(self.spark, f"{self.path}/{write.folder}/{_COMPLETE}")
        self.on_change()
        return self._read([write])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return files.create_bounded_writer(df)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _read(
        self, writes: Sequence[_Write], condition: Column | str = "true"
    ) -> DataFrame:
        stored_schema = self._stored_schema()
        if not writes:
            return create_empty_df(self.spark, stored_schema)
        partition_cols = dict.fromkeys(
            [_WRITE, PARTITION_COLUMN] if self.partition else [_WRITE], schemas.TEXT
        )
        paths = [files.escape_glob(f"{self.path}/{write.folder}") for write in writes]
        reader = self.spark.read.option(
            "basePath", f"{self.path}/{writes[0].generation}"
        )
        return (
            reader.load(
                paths, self._format, schemas.schema(stored_schema, **partition_cols)
            )
            .filter(condition)
            .drop(*partition_cols)
        )

    def _writes(self, generation: str, token: str = "*") -> list[_Write]:
        commit_markers = files.find(
            self.spark, f"{self.path}/{generation}", f"{_WRITE}=*-{token}/{_COMPLETE}"
        )
        return [_Write.from_path(generation, marker) for marker in commit_markers]

    def _live(self) -> list[_Write]:
        """Return the committed writes of the latest generation that has any. Older generations are not scanned."""
        generations = files.find(self.spark, self.path, "[0-9]*")
        return next(filter(None, map(self._writes, reversed(generations))), [])

    def _next_number(self, generation: str) -> int:
        """Return the next write number. Uncommitted writes count, so a directory left by a crash is never reused."""
        write_dirs = files.find(self.spark, f"{self.path}/{generation}", f"{_WRITE}=*")
        used_numbers = (
            _Write.from_path(generation, write_dir).number for write_dir in write_dirs
        )
        return 1 + max(
            [0, *used_numbers, *map(int, files.find(self.spark, self.path, "[0-9]*"))]
        )

    def _find(self, token: str, live_writes: Sequence[_Write]) -> list[_Write] | None:
        """Return the writes with ``token``: an empty list if they were cleaned up, or None if never committed."""
        if matches := [write for write in live_writes if write.token == token]:
            return matches
        superseded_generations = files.find(
            self.spark, f"{self.path}/tokens/{token}", "[0-9]*"
        )
        return (
            self._writes(superseded_generations[0], token)
            if superseded_generations
            else None
        )

    def _patches(self, live_writes: Sequence[_Write]) -> dict[str, _Write]:
        """Map each individually overwritten partition to the latest write that overwrote it."""
        patches = {write for write in live_writes if write.mode == _PATCH}
        if not patches:
            return {}
        generation = live_writes[0].generation
        partition_dirs = files.find(
            self.spark,
            f"{self.path}/{generation}",
            f"*-{_PATCH}-*/{PARTITION_COLUMN}=*",
        )
        partition_writes = (
            (unquote(path.split("=")[-1]), _Write.from_path(generation, path))
            for path in partition_dirs
        )
        return {
            partition: write
            for partition, write in partition_writes
            if write in patches
        }
