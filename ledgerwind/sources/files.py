"""File system operations that PySpark does not expose. They work on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerwind.session import new_work_dir

ROWS_PER_FILE = 250_000
_ROW_GROUP_BYTES = 4 << 20


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way in any session."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising ``OSError`` on failure."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to ``base_dir``, that match the glob ``pattern``."""
    fs, glob_path = _get_filesystem_and_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    if not (statuses := fs.globStatus(glob_path)):
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per path would cost far more than the listing.
    jvm_paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    paths = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(jvm_paths)
        .mkString("\0")
        .split("\0")
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def safe_dir_name(text: str) -> str:
    """Build a directory name from a sanitized prefix of ``text`` and a hash suffix that prevents collisions."""
    return f"{re.sub(r'[^A-Za-z0-9]+', '_', text)[:48]}_{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def create_bounded_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that limits the rows per file and the Parquet row group size.

    Spark splits scans by bytes and files, so at a few bytes per row one task could read tens of millions of rows.
    Small row groups stop a reader from loading thousands of large rows, such as messages, in one batch.
    """
    return rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = new_work_dir(spark, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files for several actions that each read a subset of the data."""
    with scratch_folder(rows.sparkSession, "spool") as temp_dir:
        create_bounded_writer(rows).parquet(f"{temp_dir}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(f"{temp_dir}/rows")
        )
