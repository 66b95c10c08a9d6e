"""Per-key temporal operators: as-of joins, trailing window sums and next-event times.

A range join or a sliding window does work for every pair of nearby events, which is quadratic for
a hot key. These operators instead union both sides, sort them and make a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, record
from tallyhouse.functions.timestamps import MICROSECOND, epoch_micros
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    next_value,
    previous_value,
    running_sum,
)


@dataclass(frozen=True)
class Timeline:
    """Column names that define event order: partition keys, timestamp and unique tiebreaker id."""

    keys: Sequence[str]
    time: str
    event_id: str

    @property
    def columns(self) -> list[str]:
        """The key, timestamp and event id column names."""
        return [*self.keys, self.time, self.event_id]

    def placed(self, events: DataFrame) -> DataFrame:
        """Drop events with a null key or timestamp."""
        for column in (*self.keys, self.time):
            events = events.filter(F.col(column).isNotNull())
        return events


def join_as_of(
    probes: DataFrame, candidates: DataFrame, timeline: Timeline, **fields: str
) -> DataFrame:
    """Add `fields` from the latest candidate at or before each probe row, or null if there is none.

    Timestamp ties are broken by highest id. `fields` maps output names to candidate columns.
    """
    markers = timeline.placed(candidates).select(
        *timeline.columns, record(**fields).alias("_fields")
    )
    merged = timeline.placed(probes).unionByName(markers, allowMissingColumns=True)
    with_matches = with_running_aggregates(
        merged.withColumn("_is_probe", F.isnull("_fields")),
        timeline.keys,
        [timeline.time, "_is_probe", timeline.event_id],
        _match=previous_value("_fields"),
    )
    return with_matches.filter("_is_probe").select(*probes.columns, "_match.*")


def with_trailing_totals(
    probes: DataFrame,
    events: DataFrame,
    timeline: Timeline,
    lookback: timedelta,
    totals: Mapping[str, Column],
    *,
    include_same_time: bool,
    with_extent: bool = False,
) -> DataFrame:
    """Add to each probe row the sums of `totals` over the events at most `lookback` before it.

    Each event's values are added when it enters the window and subtracted when it leaves, so a
    running sum gives the totals at any time. Use integer or decimal values, which cancel exactly.
    `with_extent` also adds `first_ts` and `last_ts`, the earliest and latest times in the window.
    If the events are also the probes, pass the same DataFrame twice so each row is shuffled once.
    """
    time = F.col(timeline.time)
    is_exit = F.col("_leaves")
    ts = epoch_micros(time)
    # At equal timestamps, phase 0 sorts before the probes and phase 2 after them.
    probe_marker = {
        "_at": ts,
        "_phase": F.lit(1),
        "_leaves": F.lit(None).cast("boolean"),
    }
    entry_marker = {
        "_at": ts,
        "_phase": F.lit(0 if include_same_time else 2),
        "_leaves": F.lit(False),
    }
    exit_marker = {
        "_at": ts + lookback // MICROSECOND,
        "_phase": F.lit(2),
        "_leaves": F.lit(True),
    }
    deltas = {f"_change_{name}": value for name, value in totals.items()}
    if probes is events:
        rows = timeline.placed(events).withColumns(deltas)
        sort_positions = [entry_marker, probe_marker, exit_marker]
    else:
        bounds = F.inline(F.array(record(**entry_marker), record(**exit_marker)))
        markers = timeline.placed(events).select(
            *timeline.columns, *alias_columns(deltas), bounds
        )
        probe_rows = timeline.placed(probes).withColumns(probe_marker)
        rows = probe_rows.unionByName(markers, allowMissingColumns=True)
        sort_positions = []
    sign = F.when(is_exit, -1).when(~is_exit, 1).cast("long")
    aggregates = {name: running_sum(sign * F.col(f"_change_{name}")) for name in totals}
    extent = {}
    if with_extent:
        # The oldest event in the window is the next to leave it.
        aggregates["_oldest"] = next_value(F.when(is_exit, time))
        aggregates["_newest"] = previous_value(F.when(~is_exit, time))
        has_events = F.col("_newest") >= time - lookback
        extent = {
            "first_ts": F.when(has_events, F.col("_oldest")),
            "last_ts": F.when(has_events, F.col("_newest")),
        }
    order_by = ["_at", "_phase", timeline.event_id]
    aggregated = with_running_aggregates(
        rows, timeline.keys, order_by, places=sort_positions, **aggregates
    )
    return aggregated.filter(F.col("_phase") == 1).select(
        *probes.columns, *totals, *alias_columns(extent)
    )


def with_next_time(events: DataFrame, timeline: Timeline, output_col: str) -> DataFrame:
    """Add the timestamp of the key's next event as `output_col`, or null for its last event."""
    order_by = [timeline.time, timeline.event_id]
    return with_running_aggregates(
        timeline.placed(events),
        timeline.keys,
        order_by,
        **{output_col: next_value(timeline.time)},
    )
