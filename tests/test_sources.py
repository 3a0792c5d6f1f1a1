"""Tests for tables, topics, document staging, storage backends and the shared directory."""

import gzip
import json
import re
import shutil
import uuid
from math import inf, nan
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, floor, lit, timestamp_micros

from ledgerwind.plans.inputs import filing_inputs
from ledgerwind.schemas import DOUBLE, FORECAST_HEADERS, LONG, TEXT, schema
from ledgerwind.session import get_shared_dir
from ledgerwind.sources import backends, files, staging, topics
from ledgerwind.sources.datasets import read_dataset
from ledgerwind.sources.tables import Table
from tests.odd_tables import IN_DST_GAP, NOW
from tests.support import to_multiset, frame, get_physical_plan, settings

ROW_SCHEMA = schema(id=LONG, note=TEXT)
OUTGOING_MESSAGE_SCHEMA = "sent_at timestamp_ntz, msg_key binary, msg_value binary, location_id long, response_id long"


@pytest.fixture
def rows(spark):
    return lambda note, *ids: frame(spark, ROW_SCHEMA, [(i, note) for i in ids])


@pytest.fixture(params=["plain", "partitioned"])
def table(request, spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "odd [name] {x}"),
        ROW_SCHEMA,
        tens if request.param == "partitioned" else None,
    )


def tens():
    return floor(col("id") / 10)


def sorted_rows(df):
    return sorted(to_multiset(df).elements())


def test_missing_table_reads_empty_and_is_created_on_write(table, rows):
    assert (
        not table.exists()
        and table.read().isEmpty()
        and table.read().schema == ROW_SCHEMA
    )
    table.append(rows("a", 1).select("note", "id"))
    assert table.exists() and sorted_rows(table.read()) == [(1, "a")]


def test_append_is_idempotent_per_token(table, rows):
    table.append(rows("first", 1), "run:1")
    assert sorted_rows(table.append(rows("again", 1), "run:1")) == [(1, "first")]
    table.append(rows("other", 1), "run+1")
    assert sorted_rows(table.read()) == [(1, "first"), (1, "other")]


def test_replace_can_read_own_table_and_preserves_reader_snapshots(table, rows):
    table.append(rows("a", 1, 25))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    table.append(rows("b", 2))
    assert sorted_rows(table.read()) == [(2, "b"), (25, "a")] and sorted_rows(
        snapshot_df
    ) == [(1, "a"), (25, "a")]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows("a", 1))
    failing_df = spark.range(0, 40, numPartitions=4).withColumn(
        "note", assert_true(col("id") < 39).cast("string")
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, "run")
    assert sorted_rows(table.read()) == [(1, "a")]
    table.replace(rows("b", 2), "run")
    assert sorted_rows(table.read()) == [(2, "b")]


def test_compaction_preserves_rows(table, rows):
    for note in "abc":
        table.append(rows(note, 1, 2, 3))
    snapshot_df = table.read()
    table.compact()
    assert (
        to_multiset(table.read()) == to_multiset(snapshot_df)
        and len(table.read().inputFiles()) == 1
    )
    assert len(table.superseded_folders()) == 3


def test_partitions_are_read_and_replaced_independently(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path), ROW_SCHEMA, tens, initial=rows("initial", -5, 1, 11)
    )
    table.append(rows("appended", 2, 12, 22))
    table.replace_partitions(rows("patched", 13))
    assert [note for _, note in sorted_rows(table.read())] == [
        "initial",
        "initial",
        "appended",
        "patched",
        "appended",
    ]
    assert sorted_rows(table.read(near=rows("", -1, 19, 77))) == [
        (-5, "initial"),
        (13, "patched"),
    ]


def test_read_uses_spark_partition_pruning(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), ROW_SCHEMA, tens)
    table.append(rows("a", 2, 12, 22, 102))
    assert re.search(
        r"PartitionFilters: .*part#\d+ = 1\)",
        get_physical_plan(table.read(near=rows("", 15))),
    )
    assert sorted_rows(table.read(near=rows("", 25), onward=True)) == [
        (22, "a"),
        (102, "a"),
    ]


def test_replay_after_compaction_and_cleanup_writes_no_duplicates(table, rows):
    table.append(rows("a", 1), "run")
    table.compact()
    assert sorted_rows(table.written("run")) == [(1, "a")]
    for directory in table.superseded_folders():
        shutil.rmtree(directory)
    assert table.has("run") and table.append(rows("a", 1), "run").isEmpty()
    assert sorted_rows(table.read()) == [(1, "a")]


def test_read_skips_file_listing_for_superseded_writes(table, rows, monkeypatch):
    for _ in range(20):
        table.clear()
    table.append(rows("a", 1))
    original_find, listings = files.find, []
    monkeypatch.setattr(
        files,
        "find",
        lambda *args: listings.append(original_find(*args)) or listings[-1],
    )
    assert sorted_rows(table.read()) == [(1, "a")]
    assert [len(listing) for listing in listings] == [20, 2]


def test_replace_rejects_row_count_mismatch(table, rows):
    table.replace(rows("a", 1), expected_rows=1)
    with pytest.raises(ValueError, match="2 rows where 3 were expected"):
        table.replace(rows("b", 1, 2), "run", expected_rows=3)
    table.append(rows("c", 2))
    assert sorted_rows(table.read()) == [(1, "a"), (2, "c")] and not table.has("run")


def test_append_rejects_column_mismatch(table, rows):
    with pytest.raises(
        ValueError, match=r"missing columns \['note'\], extra columns \['text'\]"
    ):
        table.append(rows("a", 1).withColumnRenamed("note", "text"))


def test_file_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = topics.FileTopic(spark, str(tmp_path), FORECAST_HEADERS)
    assert topic.read().isEmpty()
    for token in ("first", "first", "second"):
        topic.publish(
            frame(
                spark,
                OUTGOING_MESSAGE_SCHEMA,
                [(NOW, token.encode(), b"[]", 1, i) for i in range(20)],
            ).repartition(3),
            token,
        )
    messages = topic.read().orderBy("msg_offset").collect()
    assert len({message[:2] for message in messages}) == 40
    assert [message.msg_key for message in messages] == [b"first"] * 20 + [
        b"second"
    ] * 20


@pytest.mark.parametrize("headers", [FORECAST_HEADERS, topics.NO_HEADERS])
def test_messages_round_trip_through_kafka_schema(spark, headers):
    sent_df = frame(
        spark,
        OUTGOING_MESSAGE_SCHEMA,
        [(IN_DST_GAP, b"run", f"[{i}]".encode(), 2**40 + i, None) for i in range(30)],
    )
    broker_metadata = {
        "offset": lit(0),
        "timestamp": timestamp_micros(lit(1741487409250000)),
    }
    received_df = topics.from_kafka(
        topics.to_kafka(sent_df, headers, 3).withColumns(broker_metadata), headers
    )
    assert to_multiset(received_df.drop("msg_partition", "msg_offset")) == to_multiset(
        sent_df.select(received_df.columns[2:])
    )
    assert to_multiset(received_df.select("msg_partition")).keys() == {(0,), (1,), (2,)}


def test_messages_for_same_location_share_kafka_partition(spark):
    sent_df = frame(
        spark,
        OUTGOING_MESSAGE_SCHEMA,
        [(NOW, b"run", f"[{i}]".encode(), 7, i) for i in range(30)],
    )
    assert (
        len(
            to_multiset(
                topics.to_kafka(sent_df, FORECAST_HEADERS, 3).select("partition")
            )
        )
        == 1
    )


def test_restaging_run_overwrites_only_that_run(spark, tmp_path):
    def stage_runs(*runs):
        body = '{"cik": 1,\n"price": 1.10, "facts": {"us-gaap": {}}}'
        documents = [
            ("Aé", "1", response_id, run_id, body) for run_id, response_id in runs
        ]
        staging.stage_documents(
            frame(
                spark,
                "ticker string, cik string, response_id long, run_id string, body string",
                documents,
            ),
            str(tmp_path),
        )

    stage_runs(("a:1+0", 1), ("a:1+0", 2), ("../b", 3))
    stage_runs(("a:1+0", 4))
    staged_df = staging.read_staged(spark, str(tmp_path))
    assert sorted_rows(staged_df.select("run_folder", "response_id")) == [
        ("../b", 3),
        ("a_1_0", 4),
    ]
    (line,) = (
        line
        for file in tmp_path.glob("*/*/*b/part-*")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )
    assert json.loads(line)["document"]["cik"] == 1 and b"1.10" in line


@pytest.fixture(params=["parquet", "jdbc"])
def backend(request, spark, tmp_path):
    """Return a Parquet or JDBC backend. JDBC uses Spark's bundled Derby, in memory in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with settings(
        spark,
        {
            backends.BACKEND_SETTING: request.param,
            f"{backends.JDBC_SETTING_PREFIX}url": url,
        },
    ):
        return backends.get_configured_backend(spark, str(tmp_path))


def test_backends_return_same_rows(spark, backend):
    table_schema = schema(ROW_SCHEMA, value=DOUBLE)
    export_df = frame(
        spark,
        table_schema,
        [(2**40, "", nan), (None, None, -inf), (1, "it's é", 0.1), (1, "it's é", 0.1)],
    )
    assert backends.scan_table(backend, "notes", table_schema).isEmpty()
    for batch_df in (export_df, export_df, export_df.limit(0)):
        backends.replace_table(backend, "notes", batch_df)
    scanned_df = backends.scan_table(backend, "notes", table_schema)
    assert scanned_df.dtypes == export_df.dtypes
    assert to_multiset(scanned_df) == {
        (2**40, "", None): 1,
        (None, None, None): 1,
        (1, "it's é", 0.1): 2,
    }


def test_encode_raw_converts_timestamps_to_epoch_and_nulls_given_columns(spark):
    encoded_df = backends.encode_raw(
        frame(spark, "at timestamp_ntz, zone string", [(IN_DST_GAP, "GMT")]), ["zone"]
    )
    assert encoded_df.dtypes == [("AT", "bigint"), ("ZONE", "string")] and to_multiset(
        encoded_df
    ) == {(1741487409, None): 1}


def test_jdbc_scan_raises_when_database_is_unreachable(spark):
    with pytest.raises(Exception, match="No suitable"):
        backends.JdbcBackend(spark, {"url": "jdbc:nothing:"}).scan("NOTES", ROW_SCHEMA)


def test_timestamps_are_read_as_utc(spark, tmp_path):
    timestamp_col = timestamp_micros(lit(1741487409250000))
    spark.range(1).select(timestamp_col.alias("ts")).write.parquet(
        f"{tmp_path}/log.parquet"
    )
    assert to_multiset(read_dataset(spark, str(tmp_path), "log")) == {(IN_DST_GAP,): 1}


def test_filing_inputs_require_concept_catalog(spark, tmp_path, small_dir):
    for name in ("watchlist", "directory_pages", "facts_responses"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    with pytest.raises(Exception, match="concept_catalog"):
        filing_inputs(spark, str(tmp_path))


def test_scratch_dir_is_deleted_and_shared_dir_is_kept(spark, rows):
    with files.scratch_folder(spark, "test") as scratch_dir:
        rows("a", 1).write.parquet(f"{scratch_dir}/rows")
    assert not files.exists(spark, scratch_dir) and files.exists(
        spark, get_shared_dir(spark)
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
