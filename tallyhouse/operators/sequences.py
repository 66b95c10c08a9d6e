"""Sequential pattern mining: find frequent event subsequences across sessions, allowing gaps.

Patterns grow by prefix projection, as in PrefixSpan, but projected databases are never collected.
In each pass, every task counts the extensions of the frequent prefixes in its partition, batch by
batch, and Spark sums the counts. The number of frequent prefixes does not grow with the number of
sessions.

Each session must fit in one array, but a skewed session, such as a shared account's, can hold a
large fraction of all events. Such sessions are first condensed in parallel chunks into short
sequences that contain exactly the same candidate patterns.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import integer_divide
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

PIECE_EVENTS = 2**16
PIECES_AT_ONCE = 64
# A pass looks ahead multiple steps as long as the number of prefixes stays within this limit.
MAX_LOOKAHEAD_PREFIXES = 256

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_frequent_sequences(
    steps: DataFrame,
    session_keys: Sequence[str],
    kind: str,
    min_support: Fraction,
    min_sessions: int = 1,
) -> DataFrame:
    """Find all event sequences that meet both the `min_support` and `min_sessions` thresholds.

    Returns each sequence as `kinds`, with its length `n_steps`, the `n_sessions` containing it and
    their fraction of all sessions as `support`. `steps` has one row per event, with a 1-based
    `step_no` within its session; see `journeys.assign_session_steps`. There is no limit on session
    or sequence length.
    """
    steps, (n_sessions, max_session_length) = checkpointed_with_totals(
        steps.select(F.struct(*session_keys), "step_no", kind).toDF(
            "session", "step_no", "kind"
        ),
        F.count_if(F.col("step_no") == 1),
        F.max("step_no"),
    )
    min_count = max(math.ceil(min_support * n_sessions), min_sessions, 1)
    kind_type = steps.schema["kind"].dataType.simpleString()

    def find_frequent_values(column: str) -> DataFrame:
        return (
            steps.groupBy(column).count().filter(F.col("count") >= min_count).dropna()
        )

    # The number of collected kinds is at most the mean session length divided by `min_support`.
    kinds = sorted(row.kind for row in find_frequent_values("kind").collect())
    # A frequent pattern requires `min_count` sessions that are at least as long as the pattern.
    (max_pattern_length,) = (
        find_frequent_values("step_no").agg(F.max("step_no")).first()
    )
    if not kinds or not max_pattern_length:
        schema = (
            f"kinds array<{kind_type}>, n_steps int, n_sessions bigint, support double"
        )
        return literal_frame(steps.sparkSession, [], schema)

    encoded = steps.withColumn(
        "code", F.array_position(F.lit(kinds), F.col("kind")).cast("int") - 1
    )
    codes = _collect_session_codes(
        encoded.filter(F.col("code") >= 0),
        max_session_length,
        len(kinds),
        max_pattern_length,
    )
    patterns = _mine_frequent_patterns(
        checkpointed(codes.groupBy("codes").count()), len(kinds), min_count
    )
    kind_lookup = F.lit(kinds).cast(f"array<{kind_type}>")
    return patterns.select(
        F.transform("codes", lambda code: kind_lookup[code]).alias("kinds"),
        F.size("codes").alias("n_steps"),
        "n_sessions",
        (F.col("n_sessions") / n_sessions).alias("support"),
    )


def _mine_frequent_patterns(
    sessions: DataFrame, n_kinds: int, min_count: int
) -> DataFrame:
    """Return `codes` and `n_sessions` for each pattern found in at least `min_count` sessions.

    `sessions` has one row per distinct `codes` sequence, with its session `count`.
    """
    results, frontier, extension_codes = [], [[]], range(n_kinds)
    while frontier:
        prefixes = list(frontier)
        while (
            len(prefixes) + len(frontier) * len(extension_codes)
            <= MAX_LOOKAHEAD_PREFIXES
        ):
            frontier = [
                [*prefix, code] for prefix in frontier for code in extension_codes
            ]
            prefixes += frontier
        count_extensions = partial(_count_extensions, sorted(prefixes), n_kinds)
        frequent = checkpointed(
            sessions.mapInArrow(count_extensions, "codes array<int>, n_sessions long")
            .groupBy("codes")
            .agg(F.sum("n_sessions").alias("n_sessions"))
            .filter(F.col("n_sessions") >= min_count)
        )
        results.append(frequent)
        frontier = [
            row.codes
            for row in frequent.filter(F.size("codes") > len(frontier[0])).collect()
        ]
        # Apriori pruning: a kind can extend a frequent pattern only if the pattern also stays
        # frequent with that kind replacing its last step.
        extension_codes = {prefix[-1] for prefix in frontier}
    return reduce(DataFrame.union, results)


def _count_extensions(
    prefixes: list[list[int]], n_kinds: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's sessions containing each one-step extension of the sorted `prefixes`."""
    counts = np.zeros((len(prefixes), n_kinds), np.int64)
    for batch in batches:
        codes, weights = (
            pc.list_flatten(batch["codes"]).to_numpy(),
            batch["count"].to_numpy(),
        )
        parent_indices = pc.list_parent_indices(batch["codes"]).to_numpy()
        positions_by_code = [np.flatnonzero(codes == code) for code in range(n_kinds)]
        last_position = np.full((len(batch), n_kinds), -1)
        np.maximum.at(last_position, (parent_indices, codes), np.arange(len(codes)))
        # For each prefix of `matched`, track the sessions containing it and where it first ends.
        sessions = np.arange(len(batch))
        matched = []
        projections = [(sessions, parent_indices.searchsorted(sessions) - 1)]
        for prefix, extension_counts in zip(prefixes, counts):
            while matched != prefix[: len(matched)]:
                del matched[-1], projections[-1]
            sessions, ends = projections[-1]
            for code in prefix[len(matched) :]:
                can_extend = last_position[sessions, code] > ends
                positions = positions_by_code[code]
                sessions = sessions[can_extend]
                ends = positions[positions.searchsorted(ends[can_extend] + 1)]
                matched.append(code)
                projections.append((sessions, ends))
            extension_counts += weights[sessions] @ (
                last_position[sessions] > ends[:, None]
            )
    patterns = [
        [*prefixes[index], code] for index, code in np.argwhere(counts).tolist()
    ]
    yield pa.record_batch(
        {
            "codes": pa.array(patterns, pa.list_(pa.int32())),
            "n_sessions": counts[counts > 0],
        }
    )


def condense_sequence(codes: Column, n_kinds: int, longest: int) -> Column:
    """Drop redundant events from `codes`, preserving all subsequences of length up to `longest`.

    Codes are integers below `n_kinds`. A pattern can always be matched greedily by taking the
    earliest matching event, so an event is needed only if some greedy match uses it. The number of
    such events is bounded by `n_kinds` and `longest` alone. For each kind, `depths` holds the
    length of the shortest prefix after which its next event would be matched.
    """

    def update_state(state: Column, code: Column) -> Column:
        depth = state["depths"][code] + 1
        depths = F.transform(
            state["depths"],
            lambda previous, kind: F.when(kind == code, depth).otherwise(
                F.least(previous, depth)
            ),
        )
        next_state = record(depths=depths, kept=F.array_append(state["kept"], code))
        return F.when(depth <= longest, next_state).otherwise(state)

    initial_state = F.struct(F.array_repeat(F.lit(0), n_kinds), F.array())
    state_type = "struct<depths: array<int>, kept: array<int>>"
    return F.aggregate(codes, initial_state.cast(state_type), update_state)["kept"]


def _collect_session_codes(
    encoded: DataFrame, n_positions: int, n_kinds: int, longest: int
) -> DataFrame:
    """Collect each session's ordered `codes`, condensing and tree-merging multi-chunk sessions."""
    position = (F.col("step_no") - 1).alias("place")
    chunks = encoded.select("session", position, F.array("code").alias("codes"))
    fan_in = PIECE_EVENTS
    merged_codes = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "codes")))["codes"]
    )
    while True:
        grouped = chunks.groupBy("session", integer_divide(F.col("place"), fan_in))
        chunks = grouped.agg(merged_codes).toDF("session", "place", "codes")
        n_positions = math.ceil(n_positions / fan_in)
        fan_in = PIECES_AT_ONCE
        if n_positions == 1:
            return chunks.select("codes")
        codes = F.col("codes")
        condensed = F.when(
            F.size(codes) > longest, condense_sequence(codes, n_kinds, longest)
        )
        chunks = chunks.withColumn("codes", condensed.otherwise(codes))
