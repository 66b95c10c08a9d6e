"""Per-key event throttling: kept events are more than a cooldown period apart."""

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.timestamps import MICROSECOND
from tallyhouse.operators.chains import follow_chains
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    next_value,
    previous_value,
    slice_hot_keys,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def throttle_events(
    events: DataFrame, timeline: Timeline, cooldown: timedelta
) -> DataFrame:
    """Keep each key's first event, then each event more than `cooldown` after the last one kept.

    Returns the timeline columns of the kept events.

    A regular key needs only one ordered scan. A hot key is scanned in independent slices, which
    drop only the events that would be dropped regardless of what earlier slices kept. Dropped
    events do not affect other events, so throttling the remaining candidates gives the exact
    result.
    """
    keys = timeline.keys
    order_by = [timeline.time, timeline.event_id]
    sliced = slice_hot_keys(
        timeline.placed(events).select(*keys, *order_by).distinct(), keys, order_by
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    ordered = (
        sliced.withColumns(
            {"_is_first": row_number == 1, "_is_hot": F.isnotnull("_slice")}
        )
        .sortWithinPartitions(*keys, "_slice", *order_by)
        .drop("_slice")
    )
    find_candidates = partial(
        _find_candidate_events, timeline.time, cooldown // MICROSECOND
    )
    candidates, (n_hot,) = checkpointed_with_totals(
        ordered.mapInArrow(find_candidates, ordered.schema).drop("_is_first"),
        F.count_if("_is_hot"),
    )
    throttled = candidates.filter("NOT _is_hot").drop("_is_hot")
    if n_hot == 0:
        return throttled
    hot_key_candidates = candidates.filter("_is_hot").drop("_is_hot")
    return throttled.union(
        _throttle_distributed(hot_key_candidates, timeline, cooldown)
    )


def _find_candidate_events(
    time: str, wait_micros: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the events that could be kept, from batches sorted by key, slice and time.

    `cooldown_ends` holds the cooldown end time for each possible history, in ascending order. A
    regular key has only one history. In a hot key's slice, a cooldown carried over from an earlier
    slice can end at any time up to `max_carryover_end`.
    """
    cooldown_ends, max_carryover_end = deque(), None
    for batch in batches:
        micros = batch[time].cast(pa.timestamp("us")).cast(pa.int64())
        columns = micros, batch["_is_first"], batch["_is_hot"]
        events = zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )
        candidate_indices = []
        for index, (ts, is_first, is_hot) in enumerate(events):
            if is_first:
                cooldown_ends.clear()
                max_carryover_end = ts + wait_micros if is_hot else ts
            elif ts > cooldown_ends[0]:
                while cooldown_ends and ts > cooldown_ends[0]:
                    cooldown_ends.popleft()
            elif ts > max_carryover_end or ts + wait_micros == cooldown_ends[-1]:
                continue
            cooldown_ends.append(ts + wait_micros)
            candidate_indices.append(index)
        yield batch.take(pa.array(candidate_indices, pa.int64()))


def _throttle_distributed(
    events: DataFrame, timeline: Timeline, cooldown: timedelta
) -> DataFrame:
    """Throttle distinct events like `throttle_events`, without putting a whole key in one task.

    An event after a gap longer than `cooldown` is always kept, and starts a session that is
    independent of earlier events. One sweep finds these session starts and each event's successor:
    the event that would be kept next in its session. Most sessions are too short to have
    successors. In the rest, the kept events form a chain from the session start. Chains are
    traversed with joins, so even a key with no gaps is distributed across tasks.
    """
    keys = timeline.keys
    time = F.col(timeline.time)
    is_event = ~F.col("_wait_ends")
    # Emit two markers per event: one at its timestamp and one at the end of its cooldown.
    exploded = events.withColumn("_wait_ends", F.explode(F.lit([False, True])))
    markers = exploded.withColumn(
        "_at", F.when(is_event, time).otherwise(time + cooldown)
    )
    event = F.struct(timeline.time, timeline.event_id)
    with_neighbours = with_running_aggregates(
        markers,
        keys,
        ["_at", "_wait_ends", timeline.event_id],
        _before=previous_value(F.when(is_event, time)),
        _after=next_value(F.when(is_event, event)),
    )
    session_expiry = F.col("_before") + cooldown
    is_session_start = is_event & F.coalesce(time > session_expiry, F.lit(True))
    has_successor = ~is_event & (F.col("_after")[timeline.time] <= session_expiry)
    chain_nodes = checkpointed(
        with_neighbours.filter(is_session_start | has_successor).select(
            *keys,
            event.alias("node"),
            F.col("_after").alias("target"),
            is_event.alias("reached")
        )
    )
    starts = chain_nodes.filter("reached").drop("target")
    edges = chain_nodes.filter("NOT reached")
    edges = edges.drop("reached").join(starts, [*keys, "node"], "left")
    throttled = starts.drop("reached").union(follow_chains(edges, keys))
    return throttled.select(*keys, "node.*")
