"""Tests that landing avoids redundant scans and stores each message exactly once. The messages are synthetic."""

from datetime import timedelta

from pyspark.sql.functions import spark_partition_id

from ledgerwind.frames import ROWS_PER_TASK_KEY
from ledgerwind.jobs.quarantine import message_quarantine_table, quarantine_messages
from ledgerwind.operators.messages import get_dead_letter_messages, inspect_messages
from ledgerwind.schemas import FINANCIALS, MESSAGE
from ledgerwind.sources.topics import FileTopic
from ledgerwind.streaming.drain import unseen_messages
from ledgerwind.streaming.landing import land_messages, landing_table
from tests.odd_tables import NOW
from tests.support import (
    to_multiset,
    frame,
    collect_sorted,
    run_with_crashes,
    settings,
    work_by_stage,
)


def message(offset, week=0, key=b"run", value=b"[{}]"):
    return 0, offset, NOW + timedelta(weeks=week), key, value


def test_batch_is_scanned_twice_and_valid_messages_are_not_read_back(
    spark, warehouse, tmp_path
):
    topic = FileTopic(spark, str(tmp_path))
    topic.replay(frame(spark, MESSAGE, [message(0, week=-1, value=None)]), "first")
    land_messages(warehouse, topic.stream(), FINANCIALS)
    topic.replay(frame(spark, MESSAGE, map(message, range(1, 101))), "second")
    with work_by_stage(spark) as stage_metrics:
        landing = land_messages(warehouse, topic.stream(), FINANCIALS)
    assert sum(stage_metrics["scanned"]) == 200
    assert landing.read().count() == 101


def test_malformed_and_duplicate_messages_are_landed_and_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    topic = FileTopic(spark, str(tmp_path))
    messages = [
        message(1),
        message(2, -3, key=None),
        message(3, value=None),
        message(4, -5000, None, b"[{"),
    ]
    quarantine_messages(
        warehouse,
        get_dead_letter_messages(
            inspect_messages(frame(spark, MESSAGE, messages[3:])), FINANCIALS
        ),
    )
    for name, batch in {
        "first": messages * 2,
        "empty": [],
        "again": [*messages, message(5, 2, value=b"")],
    }.items():
        topic.replay(frame(spark, MESSAGE, batch), name)
        run_with_crashes(lambda: land_messages(warehouse, topic.stream(), FINANCIALS))
    assert collect_sorted(
        landing_table(warehouse, FINANCIALS).read(), "msg_offset", "msg_offset"
    ) == [1, 2, 3, 4, 5]
    assert collect_sorted(
        message_quarantine_table(warehouse).read(), "msg_offset", "msg_offset", "reason"
    ) == [(2, "no_key"), (3, "no_value"), (4, "not_json"), (5, "no_value")]


def test_large_batch_is_split_into_bounded_partitions(spark, warehouse):
    batch_df = frame(spark, MESSAGE, map(message, range(400))).coalesce(1)
    with settings(spark, {ROWS_PER_TASK_KEY: "12500"}):
        new_messages_df = unseen_messages(
            batch_df, landing_table(warehouse, FINANCIALS)
        )
        partition_sizes = to_multiset(new_messages_df.select(spark_partition_id()))
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) <= 100
