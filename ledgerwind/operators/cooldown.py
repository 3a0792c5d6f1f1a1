"""Apply the alert cooldown rule to entire event logs without shuffling all of a key's events to one task.

An unhealthy event is sent if no alert is open or the last alert is at least one cooldown old, and suppressed otherwise.
A healthy event recovers an open alert. An *episode* is a run of unhealthy events with no healthy event and no gap of
a full cooldown. Its sent events form a chain: the first event, then the first at least one cooldown later, and so on.
Episode starts can be detected from the previous event, but no window function can traverse the chain. For episodes
longer than a cooldown, tasks traverse it by binary search, using only the episode, timestamp and sequence number.

1. An event's *phase* is its timestamp modulo the cooldown, so a cooldown starts and ends at the same phase.
   Events are range-partitioned evenly by phase. A chain either stays in a partition or enters it at that partition's
   first event of a cooldown period, so each task traverses the chains from those events and keeps the reachable ones.
2. The few remaining candidates are traversed again, per episode, starting from the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, pmod, struct, when

from ledgerwind.frames import materialize
from ledgerwind.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    epoch_micros,
    floor_div,
    micros_between,
)
from ledgerwind.operators.ordering import (
    SEQUENCE_COLUMN,
    highest,
    lowest,
    sequence_bucket,
    total,
    with_running_aggregates,
    with_balanced_running_aggregates,
)
from ledgerwind.session import register_pickle_by_value

register_pickle_by_value(__name__)

COOLDOWN_MINUTES = 60
SENT = "sent"
SUPPRESSED = "suppressed"
RECOVERED = "recovered"
LATE = "late"
_UNDECIDED = "undecided"


def alert_action(
    is_unhealthy: Column, alert_age_micros: Column, cooldown_minutes: int
) -> Column:
    """Return the action for a single event, or null. ``alert_age_micros`` is null when no alert is open."""
    is_due = alert_age_micros.isNull() | (
        alert_age_micros >= cooldown_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )
    return (
        when(is_unhealthy & is_due, SENT)
        .when(is_unhealthy, SUPPRESSED)
        .when(alert_age_micros.isNotNull(), RECOVERED)
    )


def apply_cooldown(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_unhealthy: Column,
    cooldown_minutes: int = COOLDOWN_MINUTES,
    time_col: str | None = None,
) -> DataFrame:
    """Add each event's ``action``: 'sent', 'suppressed', 'recovered', 'late' or null.

    ``order_by`` must uniquely identify an event within its key. Its first column is the event time unless ``time_col``
    is given. An event older than one that precedes it in ``order_by`` is 'late' and does not affect the alert state.
    """
    return _assign_actions(
        events_df,
        keys,
        order_by,
        col(time_col or order_by[0]),
        is_unhealthy,
        cooldown_minutes,
    ).select(*events_df.columns, "action")


def throttle_alerts(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cooldown_minutes: int = COOLDOWN_MINUTES,
) -> DataFrame:
    """Treat every event as unhealthy and return the sent ones, each with the number of events it ``suppressed``."""
    sent_event = when(
        col("action") == SENT, struct("_before", *events_df.columns)
    ).alias("sent")
    actions_df = _assign_actions(
        events_df, keys, order_by, col(order_by[0]), lit(True), cooldown_minutes
    )
    # Reduce each key to one row per alert, plus one row with the position of its last suppressed event.
    alerts_df = actions_df.groupBy(*keys, sent_event).agg(
        F.max("_before").alias("last")
    )
    key_window = Window.partitionBy(*keys)
    position = col("sent._before")
    next_position = coalesce(
        lead(position).over(key_window.orderBy(position)),
        F.max("last").over(key_window) + 1,
    )
    counts_df = alerts_df.withColumn("suppressed", next_position - position - 1).filter(
        position.isNotNull()
    )
    return counts_df.select("sent.*", "suppressed").drop("_before")


def _assign_actions(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    event_time: Column,
    is_unhealthy: Column,
    cooldown_minutes: int,
) -> DataFrame:
    """Add ``action`` and ``_before``, the number of preceding events with the same key."""
    if cooldown_minutes <= 0:
        raise ValueError("The cooldown must be at least one minute.")
    cooldown_micros = cooldown_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
    sequence = col(SEQUENCE_COLUMN)
    # The running maximum by event time is the last event that was not late.
    event = struct(event_time.alias("time"), sequence, is_unhealthy.alias("trouble"))
    aggregates = {
        "_before": total(lit(1)),
        "_first": lowest(sequence),
        "_previous": highest(event),
    }
    is_open = col("_previous.trouble").eqNullSafe(True)
    gap_micros = micros_between(col("_previous.time"), event_time)
    action = (
        when(event < col("_previous"), LATE)
        .when(is_unhealthy & (~is_open | (gap_micros >= cooldown_micros)), SENT)
        .when(is_unhealthy & (gap_micros > 0), _UNDECIDED)
        .when(is_unhealthy, SUPPRESSED)
        .when(is_open, RECOVERED)
    )
    derived_columns = {
        "_before": coalesce("_before", lit(0)),
        "_first": coalesce("_first", sequence),
        "action": action,
    }
    sequenced_df = materialize(
        with_balanced_running_aggregates(events_df, keys, order_by, **aggregates)
        .withColumns(derived_columns)
        .drop("_previous")
    )

    # Only events whose action cannot be determined from the previous event are shuffled again.
    is_undecided = col("action").eqNullSafe(_UNDECIDED)
    columns = [*events_df.columns, "_before"]
    repeat_alerts_df = _find_repeat_alerts(
        sequenced_df, event_time, cooldown_micros
    ).select(SEQUENCE_COLUMN, lit(SENT).alias("action"))
    resolved_df = (
        sequenced_df.filter(is_undecided)
        .select(*columns, SEQUENCE_COLUMN)
        .join(repeat_alerts_df, SEQUENCE_COLUMN, "left")
        .drop(SEQUENCE_COLUMN)
    )
    return (
        sequenced_df.filter(~is_undecided)
        .select(*columns, "action")
        .unionByName(resolved_df.fillna(SUPPRESSED, ["action"]))
    )


def _find_repeat_alerts(
    sequenced_df: DataFrame, event_time: Column, cooldown_micros: int
) -> DataFrame:
    """Return the events sent after their episode's first alert. Each key is identified by its ``_first`` sequence number."""
    event_micros = col("_at")
    is_episode_start = col("_opens")
    unhealthy_df = sequenced_df.filter(col("action").isin(SENT, _UNDECIDED)).select(
        "_first",
        SEQUENCE_COLUMN,
        epoch_micros(event_time).alias("_at"),
        (col("action") == SENT).alias("_opens"),
    )
    aggregates = {
        "_episode": highest(when(is_episode_start, col(SEQUENCE_COLUMN))),
        "_opened_at": highest(when(is_episode_start, event_micros)),
    }
    episodes_df = with_running_aggregates(
        unhealthy_df, ["_first"], sequence_bucket(), [SEQUENCE_COLUMN], **aggregates
    )
    in_first_cooldown = (event_micros - col("_opened_at") < cooldown_micros).eqNullSafe(
        True
    )
    eligible_df = materialize(
        episodes_df.filter(~is_episode_start & ~in_first_cooldown).select(
            "_episode", "_at", SEQUENCE_COLUMN
        )
    )

    by_phase_df = eligible_df.repartitionByRange(
        "_episode", pmod(event_micros, lit(cooldown_micros))
    )
    candidates_df = _traverse_alert_chains(
        by_phase_df, floor_div(event_micros, cooldown_micros), cooldown_micros
    )
    return _traverse_alert_chains(
        candidates_df.repartition("_episode"), lit(0), cooldown_micros
    )


def _traverse_alert_chains(
    events_df: DataFrame, section: Column, cooldown_micros: int
) -> DataFrame:
    """Within each partition, return the events reachable from each episode's first event in each ``section``."""

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last event of each chain that may continue in the next batch.
        chain_tails = None
        for batch in batches:
            num_carried = 0 if chain_tails is None else chain_tails.num_rows
            batch = pa.concat_batches([chain_tails, batch]) if num_carried else batch
            episodes, times, sections = (
                batch[name].to_numpy() for name in ("_episode", "_at", "_section")
            )
            is_new_episode = np.diff(episodes, prepend=-1) != 0
            # Space episodes one cooldown apart, so a search past the end of one returns the start of the next.
            timeline = np.cumsum(
                np.where(
                    is_new_episode,
                    cooldown_micros,
                    np.diff(times, prepend=0).clip(0, cooldown_micros),
                )
            )
            successors = np.searchsorted(timeline, timeline + cooldown_micros)
            visited = np.append(
                is_new_episode | (np.diff(sections, prepend=0) != 0), True
            )
            visited[:num_carried] = True
            frontier = np.flatnonzero(visited[:-1])
            while len(
                frontier := np.unique(
                    successors[frontier][~visited[successors[frontier]]]
                )
            ):
                visited[frontier] = True
            yield batch.slice(num_carried).filter(visited[num_carried:-1])
            chain_tails = batch.filter(visited[:-1] & (successors == len(successors)))

    sorted_df = events_df.withColumn("_section", section).sortWithinPartitions(
        "_episode", "_at"
    )
    return sorted_df.mapInArrow(traverse_partition, sorted_df.schema)
