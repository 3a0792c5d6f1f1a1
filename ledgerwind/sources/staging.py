"""Stage filing documents as gzip-compressed JSON Lines, partitioned by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    left,
    length,
    lit,
    replace,
    struct,
)
from pyspark.sql.types import StructType

from ledgerwind.frames import with_columns_evaluated_once
from ledgerwind.functions.json_values import allow_duplicate_keys, to_json_with_nulls
from ledgerwind.functions.text import run_folder
from ledgerwind.operators.responses import FILING_DOCUMENT_SCHEMA
from ledgerwind.schemas import LONG, TEXT, schema
from ledgerwind.sources.tables import PARTITION_COLUMN, Table

_METADATA_SCHEMA = schema(ticker=TEXT, cik=TEXT, response_id=LONG, run_folder=TEXT)
STAGED_RECORD = schema(_METADATA_SCHEMA, document=FILING_DOCUMENT_SCHEMA)


class _RunPartitionedTextTable(Table):
    """A text table partitioned by run. Only ``value`` is stored; each line embeds its own ``run_folder``."""

    _format = "text"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, schema(value=TEXT, run_folder=TEXT), lambda: col("run_folder")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select("value", PARTITION_COLUMN).write.option("compression", "gzip")

    def _stored_schema(self) -> StructType:
        return schema(value=TEXT)


def stage_documents(documents_df: DataFrame, path: str) -> None:
    """Stage valid responses (``ticker``, ``cik``, ``response_id``, ``run_id``, ``body``) under ``path``.

    Each body is embedded as raw text rather than re-serialized, so its numbers and fields are preserved.
    Restaging a run overwrites only that run's partition.
    """
    with_run_folder_df = documents_df.withColumn(
        "run_folder", run_folder(col("run_id"))
    )
    metadata_json = to_json_with_nulls(struct(*_METADATA_SCHEMA.names))
    # In valid JSON, line breaks occur only as whitespace, so they are safe to replace.
    body = replace(replace("body", lit("\n"), lit(" ")), lit("\r"), lit(" "))
    line = concat(
        left(metadata_json, length(metadata_json) - 1),
        lit(',"document":'),
        body,
        lit("}"),
    )
    _RunPartitionedTextTable(documents_df.sparkSession, path).replace_partitions(
        with_run_folder_df.select(line.alias("value"), "run_folder")
    )


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged records of all runs, with ``document`` parsed into a struct."""
    allow_duplicate_keys(spark)
    lines_df = _RunPartitionedTextTable(spark, path).read()
    return with_columns_evaluated_once(
        lines_df, record=from_json("value", STAGED_RECORD)
    ).select("record.*")
