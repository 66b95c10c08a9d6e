"""Clickstream analysis: sessions, transitions and funnels."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.timestamps import period_number
from tallyhouse.operators.joins import join_group_values
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    previous_value,
    running_count,
)
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import checkpointed


def sessions(
    events: DataFrame,
    timeline: Timeline,
    gap: timedelta,
    kind_col: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Sessionize each key's events, starting a new session after inactivity longer than `gap`.

    Returns one row per session with `session_no`, `start_ts`, `end_ts`, the number of events that
    match each condition in `counts`, `entry_kind` and `exit_kind`.

    Events in the same time bucket of length `gap` always share a session, so buckets are
    pre-aggregated. The window then processes one row per bucket, even for hot keys.
    """
    keys, time_col = timeline.keys, timeline.time
    event = F.struct(time_col, timeline.event_id, kind_col)
    buckets = (
        timeline.placed(events)
        .groupBy(*keys, period_number(time_col, gap).alias("_period"))
        .agg(
            F.min(event).alias("_first"),
            F.max(event).alias("_last"),
            *[F.count_if(condition).alias(name) for name, condition in counts.items()],
        )
    )
    window = Window.partitionBy(*keys).orderBy("_period")
    first_event = F.col("_first")
    last_event = F.col("_last")
    is_same_session = (
        first_event[time_col] <= F.lag(last_event[time_col]).over(window) + gap
    )
    return (
        buckets.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_starts").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min(first_event)[time_col].alias("start_ts"),
            F.max(last_event)[time_col].alias("end_ts"),
            *[F.sum(name).alias(name) for name in counts],
            F.min(first_event)[kind_col].alias("entry_kind"),
            F.max(last_event)[kind_col].alias("exit_kind"),
        )
    )


def assign_session_steps(
    events: DataFrame, timeline: Timeline, gap: timedelta, *columns: str
) -> DataFrame:
    """Return each event's keys and `columns`, with its 1-based `step_no` within the session.

    `session_start` identifies the session by the row number of its first event within the key.
    """
    keys = timeline.keys
    time_col = timeline.time
    position = F.col("_position")
    lagged = with_running_aggregates(
        timeline.placed(events).select(*timeline.columns, *columns),
        keys,
        [time_col, timeline.event_id],
        _before=previous_value(time_col),
        _position=running_count(),
    )
    start_marker = F.when(F.col(time_col) <= F.col("_before") + gap, None).otherwise(
        position
    )
    marked = checkpointed(
        lagged.select(*keys, *columns, position, start_marker.alias("_opens"))
    )
    start = F.coalesce("_opens", "_opened")
    prev_start = previous_value("_opens")
    return with_running_aggregates(
        marked, keys, ["_position"], sample_all=True, _opened=prev_start
    ).select(
        *keys,
        start.alias("session_start"),
        (position - start + 1).alias("step_no"),
        *columns,
    )


def count_transitions(
    events: DataFrame, timeline: Timeline, gap: timedelta, kind_col: str
) -> DataFrame:
    """Count `from_kind` to `to_kind` transitions between consecutive events within sessions.

    Session entries have a null `from_kind` and exits have a null `to_kind`. Events with a null kind
    are ignored. `transition_share` is the fraction of all transitions out of `from_kind`.
    """
    time_col = timeline.time
    prev_event = F.col("_before")
    lagged = with_running_aggregates(
        timeline.placed(events)
        .filter(F.col(kind_col).isNotNull())
        .select(*timeline.columns, kind_col),
        timeline.keys,
        [time_col, timeline.event_id],
        _before=previous_value(F.struct(time_col, kind_col)),
    )
    from_kind = F.when(
        F.col(time_col) <= prev_event[time_col] + gap, prev_event[kind_col]
    )
    incoming = lagged.groupBy(
        from_kind.alias("source"), F.col(kind_col).alias("target")
    ).count()

    # Count every event as an exit, then subtract those with a successor. This avoids a lookahead.
    n = F.col("count")
    null_kind = F.lit(None).cast(events.schema[kind_col].dataType)
    deltas = F.array(
        record(from_kind="source", to_kind="target", n=n),
        record(from_kind="target", to_kind=null_kind, n=n),
        record(from_kind="source", to_kind=null_kind, n=-n),
    )
    transitions = (
        incoming.select(F.inline(deltas))
        .groupBy("from_kind", "to_kind")
        .agg(F.sum("n").alias("n_transitions"))
        .filter(F.col("n_transitions") > 0)
    )
    n_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_kind"))
    return transitions.withColumn(
        "transition_share", F.col("n_transitions") / n_outgoing
    )


def extract_transition_edges(
    events: DataFrame, timeline: Timeline, gap: timedelta, node_col: str
) -> DataFrame:
    """Return an (`origin`, `destination`) edge for each pair of consecutive events of a key that
    differ in `node_col` and are at most `gap` apart.
    """
    time_col = timeline.time
    prev_event = F.col("_before")
    lagged = with_running_aggregates(
        timeline.placed(events).select(*timeline.columns, node_col),
        timeline.keys,
        [time_col, timeline.event_id],
        _before=previous_value(F.struct(time_col, node_col)),
    )
    is_transition = (F.col(time_col) <= prev_event[time_col] + gap) & (
        F.col(node_col) != prev_event[node_col]
    )
    return (
        lagged.filter(is_transition)
        .select(prev_event[node_col], node_col)
        .toDF("origin", "destination")
    )


def filter_preceded_by(
    events: DataFrame, prior_events: DataFrame, timeline: Timeline, within: timedelta
) -> DataFrame:
    """Keep events that strictly follow one of `prior_events` with the same key by at most `within`.

    Time is split into buckets of length `within`, so only two prior events need to be checked: the
    first in the event's own bucket and the last in the previous bucket.
    """
    event_time = F.col(timeline.time)
    bucket = period_number(timeline.time, within)
    is_same_bucket = F.col("_ahead") == 0
    bounds = (
        prior_events.withColumn("_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*timeline.keys, (bucket + F.col("_ahead")).alias("_period"))
        .agg(
            F.min(F.when(is_same_bucket, event_time)).alias("_first_here"),
            F.max(F.when(~is_same_bucket, event_time)).alias("_last_before"),
        )
    )
    return (
        join_group_values(
            events.withColumn("_period", bucket), bounds, [*timeline.keys, "_period"]
        )
        .filter(
            (F.col("_first_here") < event_time)
            | (event_time <= F.col("_last_before") + within)
        )
        .select(*events.columns)
    )


def compute_funnel_steps(
    events: DataFrame,
    timeline: Timeline,
    kind_col: str,
    steps: Sequence[str],
    within: timedelta,
) -> DataFrame:
    """Count the keys that reach each funnel step and the conversion rate from the previous step.

    Returns `step_no`, the step's kind, `n_reached` and `step_rate`. After the first step, an event
    qualifies only if it follows a qualifying event of the previous step by at most `within`.
    """
    valid_events = timeline.placed(events).select(
        *timeline.keys, timeline.time, kind_col
    )
    step_events = [valid_events.filter(F.col(kind_col) == steps[0])]
    for step in steps[1:]:
        candidates = valid_events.filter(F.col(kind_col) == step)
        step_events.append(
            filter_preceded_by(candidates, step_events[-1], timeline, within)
        )
    numbered = [
        df.withColumn("step", F.lit(step_no))
        for step_no, df in enumerate(step_events, 1)
    ]
    max_steps = (
        reduce(DataFrame.union, numbered)
        .groupBy(*timeline.keys)
        .agg(F.max("step").alias("step"))
    )

    def count_reached(step_no: int) -> Column:
        return F.count_if(F.col("step") >= step_no) if step_no else F.lit(None)

    step_metrics = [
        record(
            step_no=F.lit(step_no),
            **{kind_col: F.lit(step)},
            n_reached=count_reached(step_no),
            step_rate=F.try_divide(count_reached(step_no), count_reached(step_no - 1)),
        )
        for step_no, step in enumerate(steps, 1)
    ]
    return max_steps.agg(F.array(*step_metrics).alias("steps")).select(
        F.inline("steps")
    )
