"""Test sequential pattern mining against a brute-force search over complete sessions."""

import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import sequences
from tallyhouse.plans.behaviour import frequent_event_sequences
from tallyhouse.session import default_settings
from tests.support import assert_rows, at, write_tables


def brute_force_patterns(sessions, min_count, longest=99):
    def contains_subsequence(session, pattern):
        events = iter(session)
        return all(kind in events for kind in pattern)

    kinds, pending = set().union(*sessions), [[]]
    while pending:
        prefix = pending.pop()
        for pattern in ([*prefix, kind] for kind in kinds if len(prefix) < longest):
            if (
                n := sum(contains_subsequence(session, pattern) for session in sessions)
            ) >= min_count:
                pending.append(pattern)
                yield pattern, len(pattern), n, n / len(sessions)


@pytest.mark.parametrize("piece_events", [16, 2**16])
def test_support_is_exact_for_multi_chunk_sessions(frame, monkeypatch, piece_events):
    monkeypatch.setattr(sequences, "PIECE_EVENTS", piece_events)
    monkeypatch.setattr(sequences, "PIECES_AT_ONCE", 4)
    rng = random.Random(0)
    sessions = [rng.choices("aaabbc", k=rng.randint(1, 9)) for _ in range(95)]
    # Add two long sessions with "c" only at the end or start, plus event kinds below minimum support.
    sessions += [
        [*rng.choices("ab", k=500), "c"],
        ["c", *"a" * 300, "b"],
        ["x"],
        ["y"],
        ["z", "a"],
    ]
    rows = [
        (i, *step) for i, kinds in enumerate(sessions) for step in enumerate(kinds, 1)
    ]
    events = frame(rng.sample(rows, len(rows)), "visit int, step_no long, page string")
    result = sequences.find_frequent_sequences(
        events, ["visit"], "page", Fraction(7, 100)
    )
    assert_rows(result, brute_force_patterns(sessions, 7))


def test_counts_are_aggregated_per_partition_across_arrow_batches(
    spark, frame, monkeypatch
):
    def spy_map_in_arrow(df, *args):
        counts = original_map_in_arrow(df, *args)
        rows_per_pattern.extend(
            counts.groupBy(F.spark_partition_id(), "codes").count().collect()
        )
        return counts

    rng = random.Random(2)
    sessions = [rng.choices("aabc", k=rng.randint(1, 8)) for _ in range(300)]
    rows = [
        (i, *step) for i, kinds in enumerate(sessions) for step in enumerate(kinds, 1)
    ]
    events = frame(rows, "visit int, step_no long, page string")
    original_map_in_arrow = type(events).mapInArrow
    rows_per_pattern = []
    monkeypatch.setattr(type(events), "mapInArrow", spy_map_in_arrow)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = sequences.find_frequent_sequences(
            events, ["visit"], "page", Fraction(1, 100)
        )
    assert_rows(result, brute_force_patterns(sessions, 3))
    assert {row["count"] for row in rows_per_pattern} == {1}


def test_finds_patterns_longer_than_single_pass_lookahead(frame):
    sessions = ["a" * 300, "a" * 310, "bc", "bc"]
    rows = [
        (i, *step) for i, kinds in enumerate(sessions) for step in enumerate(kinds, 1)
    ]
    events = frame(rows, "visit int, step_no long, page string")
    result = sequences.find_frequent_sequences(
        events, ["visit"], "page", Fraction(1, 2)
    )
    assert_rows(result, brute_force_patterns(sessions, 2, longest=999))


def test_condense_sequence_preserves_short_subsequences_and_bounds_length(frame):
    rng = random.Random(1)
    sessions = [
        rng.choices(range(3), [20, 4, 1], k=k) for k in [*range(0, 200, 5), 5000]
    ]
    condensed_col = sequences.condense_sequence(F.col("codes"), n_kinds=3, longest=4)
    for codes, condensed in (
        frame(zip(sessions), "codes array<int>")
        .select("codes", condensed_col)
        .collect()
    ):
        assert sorted(brute_force_patterns([condensed], 1, 4)) == sorted(
            brute_force_patterns([codes], 1, 4)
        )
        assert len(condensed) < 35


def test_sessions_are_split_on_inactivity_and_ordered_by_time_and_id(
    spark, tmp_path, fine_slices
):
    def event(event_id, minutes, kind, shopper=1):
        event_ts = at("2024-11-05") + timedelta(minutes=minutes)
        return {
            "event_id": event_id,
            "shopper_id": shopper,
            "event_ts": event_ts,
            "event_kind": kind,
        }

    first_session = [
        event(9, 0, "a"),
        event(1, 30, "a"),
        event(1, 30, "a"),
        event(2, 30, "b"),
    ]
    second_session = [
        event(3, 45, None),
        event(4, 61, "a"),
        event(5, 62, "c"),
        event(6, 63, "b"),
    ]
    other_events = [event(7, 0, "b", shopper=2), event(8, 0, "a", shopper=None)]
    data_dir = write_tables(
        tmp_path, activity=first_session + second_session + other_events
    )
    result = frequent_event_sequences(spark, data_dir, min_sessions=2)
    assert_rows(
        result, [(["a"], 1, 2, 2 / 3), (["b"], 1, 3, 1.0), (["a", "b"], 2, 2, 2 / 3)]
    )
