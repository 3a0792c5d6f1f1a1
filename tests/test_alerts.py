"""Tests for batch and streaming alert cooldowns, checked against a sequential reference implementation."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from ledgerwind.frames import create_literal_df, create_empty_df, materialize
from ledgerwind.functions.times import from_epoch_micros
from ledgerwind.jobs.monitor import check_freshness, freshness_log_table
from ledgerwind.operators import alerts, cooldown, tasks
from ledgerwind.schemas import WEATHER_FACT
from tests.odd_tables import NOW
from tests.support import (
    to_multiset,
    frame,
    collect_sorted,
    settings,
    shuffled_rows_by_task,
    work_by_stage,
)

EVENT_SCHEMA = "event_id long, ts timestamp_ntz, job_id string, task_id string, status string, try_number int, error string"
ORDER_COLUMNS = ["ts", "event_id"]


def make_events_df(spark, *events):
    return frame(
        spark,
        EVENT_SCHEMA,
        [
            (i, NOW + timedelta(minutes=minute), "job", None, status, 3, "disk full")
            for i, (minute, status) in enumerate(events)
        ],
    )


def random_events(seed, success_share):
    """Generate events for a hot key dense in every time bucket, a key with many tied timestamps, and sparse keys."""
    rng = random.Random(seed)
    offset_samplers = {
        "busy": lambda: rng.uniform(0, 86400),
        "grid": lambda: rng.randrange(0, 86400, 600),
    }
    job_ids = (
        ["busy"] * 4000
        + ["grid"] * 900
        + [f"sparse {rng.randrange(12)}" for _ in range(400)]
    )
    return [
        (
            i,
            NOW
            + timedelta(seconds=offset_samplers.get(job_id, offset_samplers["busy"])()),
            job_id,
            "",
            "success" if rng.random() < success_share else "retry",
            1,
            "",
        )
        for i, job_id in enumerate(job_ids)
    ]


def reference_alert_actions(events, cooldown_minutes):
    """Map each event ID to its expected action and the ID of the alert that is open after the event."""
    open_alerts, outcomes = {}, {}
    for event_id, ts, job_id, _, status, *_ in sorted(
        events, key=lambda event: (event[1], event[0])
    ):
        if status == "success":
            outcomes[event_id] = (
                "recovered" if open_alerts.pop(job_id, None) else None,
                None,
            )
        elif job_id not in open_alerts or ts - open_alerts[job_id][0] >= timedelta(
            minutes=cooldown_minutes
        ):
            open_alerts[job_id], outcomes[event_id] = (ts, event_id), ("sent", event_id)
        else:
            outcomes[event_id] = ("suppressed", open_alerts[job_id][1])
    return outcomes


def test_suppressed_events_do_not_extend_the_cooldown(spark):
    sent_df = alerts.throttle_task_alerts(
        make_events_df(
            spark,
            *((minute, "failure") for minute in (0, 40, 60, 119, 120)),
            (50, "success"),
        )
    )
    assert collect_sorted(sent_df, "ts", "event_id", "task_id", "suppressed") == [
        (0, "unknown", 1),
        (2, "unknown", 1),
        (4, "unknown", 0),
    ]


def test_recovery_closes_alert_and_resets_cooldown(spark):
    events_df = make_events_df(
        spark,
        (0, "success"),
        (1, "retry"),
        (6, "failure"),
        (10, "success"),
        (11, "success"),
        (12, "failure"),
    )
    actual = alerts.build_task_alerts(events_df).orderBy("ts").collect()
    assert [(row.event_id, row.action) for row in actual] == [
        (1, "sent"),
        (2, "suppressed"),
        (3, "recovered"),
        (5, "sent"),
    ]
    assert (
        "attempt 3" in actual[0].message
        and actual[1].message is None
        and "disk full" in actual[3].message
    )


def partition_settings(spark, partitions, batch_rows=37):
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        },
    )


@pytest.mark.parametrize("success_share", [0.0, 0.002, 0.05, 0.5])
@pytest.mark.parametrize(("minutes", "partitions"), [(60, 1), (60, 7), (20, 64)])
def test_cooldown_matches_reference(spark, success_share, minutes, partitions):
    events = random_events(partitions, success_share)
    is_failure = col("status") != "success"
    with partition_settings(spark, partitions):
        classified_df = cooldown.apply_cooldown(
            frame(spark, EVENT_SCHEMA, events),
            ["job_id"],
            ORDER_COLUMNS,
            is_failure,
            minutes,
        )
        actual = dict(classified_df.select("event_id", "action").collect())
    assert actual == {
        i: action for i, (action, _) in reference_alert_actions(events, minutes).items()
    }


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_throttle_matches_reference(spark, partitions):
    events = random_events(partitions, 0.0)
    alert_ids = [
        alert_id for _, alert_id in reference_alert_actions(events, 60).values()
    ]
    with partition_settings(spark, partitions):
        sent_df = cooldown.throttle_alerts(
            frame(spark, EVENT_SCHEMA, events), ["job_id"], ORDER_COLUMNS
        )
        actual = dict(sent_df.select("event_id", "suppressed").collect())
    assert actual == {
        alert_id: alert_ids.count(alert_id) - 1 for alert_id in set(alert_ids)
    }


@pytest.mark.parametrize("micros_apart", [0, 50])
def test_alert_storm_does_not_cause_shuffle_skew(spark, micros_apart):
    # One early failure, then a burst two hours later that spans ten seconds or shares a single timestamp.
    epoch_micros = when(col("id") == 0, -7_200_000_000).otherwise(
        col("id") * micros_apart
    )
    constants = (
        make_events_df(spark, (0, "failure"))
        .drop("event_id", "ts")
        .fillna("task")
        .first()
        .asDict()
    )
    columns = {"event_id": col("id"), "ts": from_epoch_micros(epoch_micros)} | {
        name: lit(v) for name, v in constants.items()
    }
    events_df = spark.range(200_000).withColumns(columns).drop("id")
    with partition_settings(spark, 32, batch_rows=10_000), shuffled_rows_by_task(
        spark
    ) as rows_read:
        assert to_multiset(
            alerts.build_task_alerts(events_df).groupBy("action").count()
        ) == {("sent", 2): 1, ("suppressed", 199_998): 1}
        assert to_multiset(tasks.find_task_outages(events_df).select("failures")) == {
            (200_000,): 1
        }
    assert 0 < max(rows_read) <= 20_000


def evaluate_in_batches(spark, *batches):
    """Return each event's ID, timestamp and action, carrying alert state across batches."""
    state_df = create_empty_df(spark, alerts.TASK_LOG_SPEC.state_schema())
    results = []
    for batch in batches:
        classified_df = materialize(
            alerts.classify_new_events(
                tasks.task_statuses(frame(spark, EVENT_SCHEMA, batch)),
                state_df,
                alerts.TASK_LOG_SPEC,
            )
        )
        results += classified_df.select("event_id", "ts", "action").collect()
        state_df = alerts.update_alert_state(
            state_df, classified_df, alerts.TASK_LOG_SPEC
        )
    return sorted(results)


def test_incremental_cooldown_flags_late_events_and_matches_reference(spark):
    rng = random.Random(3)
    events = []
    max_ts_by_job = {}
    late_ids = set()
    for i in range(6000):
        job_id = rng.choice("aaaaaaab")
        ts = NOW + timedelta(minutes=3 * i - rng.choice([0, 0, 0, 0, 3, 3, 90]))
        events.append(
            (i, ts, job_id, "", "success" if rng.random() < 0.03 else "retry", 1, None)
        )
        max_ts_by_job[job_id] = max(ts, max_ts_by_job.get(job_id, ts))
        if ts < max_ts_by_job[job_id]:
            late_ids.add(i)
    expected = reference_alert_actions(
        [event for event in events if event[0] not in late_ids], 60
    )
    with partition_settings(spark, 7):
        actual = evaluate_in_batches(spark, events[:3000], events[3000:])
    assert [row.action for row in actual] == [
        "late" if i in late_ids else expected[i][0] for i in range(6000)
    ]


def test_incremental_cooldown_handles_null_keys_duplicates_and_empty_batch(spark):
    log = [
        (1, 0, "retry"),
        (1, 0, "retry"),
        (2, 30, "retry"),
        (2, 20, "retry"),
        (3, 25, "success"),
        (4, 30, "retry"),
    ]
    log += [
        (5, 99, "skipped"),
        (6, 60, "failure"),
        (7, 60, "success"),
        (8, 60, "success"),
        (9, 60, "retry"),
    ]
    events = [
        (i, NOW + timedelta(minutes=minute), None, None, status, None, None)
        for i, minute, status in log
    ]
    assert [row.action for row in evaluate_in_batches(spark, [], events)] == [
        "sent",
        "suppressed",
        "suppressed",
        "late",
        "suppressed",
        "sent",
        "recovered",
        None,
        "sent",
    ]


def test_incremental_cooldown_sorts_once_and_resolved_events_skip_final_join(spark):
    events_df = make_events_df(
        spark,
        *((minute, "success" if minute % 10 else "failure") for minute in range(2000)),
    )
    with work_by_stage(spark) as stage_metrics:
        classified_df = alerts.classify_new_events(
            events_df,
            create_empty_df(spark, alerts.TASK_LOG_SPEC.state_schema()),
            alerts.TASK_LOG_SPEC,
        )
        assert to_multiset(classified_df.select("action")) == {
            ("sent",): 200,
            ("recovered",): 200,
            (None,): 1600,
        }
    assert sum(row_count >= 2000 for row_count in stage_metrics["shuffled"]) == 2


def test_freshness_monitor_alerts_recovers_and_is_idempotent(spark, warehouse):
    def run_check(minute):
        result = (
            check_freshness(warehouse, NOW + timedelta(minutes=minute))
            .filter(col("feed") == "weather")
            .first()
        )
        return result.status, result.action, result.message is not None

    assert run_check(0) == run_check(0) == ("no_data", "sent", True)
    assert run_check(59) == ("no_data", "suppressed", False)
    warehouse.hourly_weather.append(
        create_literal_df(
            spark, [{"observation_time": NOW, "imported_at": NOW}], WEATHER_FACT
        )
    )
    assert run_check(110) == ("fresh", "recovered", True)
    assert run_check(120) == ("fresh", "none", False)
    assert run_check(121) == ("stale", "sent", True)
    assert set(
        to_multiset(
            freshness_log_table(warehouse).read().select("feed", "checked_at")
        ).values()
    ) == {1}
