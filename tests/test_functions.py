"""Test column expressions on hand-picked values.

The phone numbers and malformed CSV and JSON strings are synthetic test data.
"""

import csv
import io
import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import numeric, parsing, text, timestamps
from tests.support import at


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression on column `x` satisfies `{input: expected}` cases."""

    def assert_cases(expression, data_type, cases):
        df = frame([(value,) for value in cases], f"x {data_type}")
        assert [row[0] for row in df.select(expression).collect()] == list(
            cases.values()
        )

    return assert_cases


def test_parse_csv_fields_accepts_only_well_formed_records(check):
    cases = {
        "a,b": ["a", "b"],
        ",": ["", ""],
        '"a,b","say ""hi"""': ["a,b", 'say "hi"'],
        '"""",\\': ['"', "\\"],
        '"' + '""' * 20_000 + '",': ['"' * 20_000, ""],
        **dict.fromkeys(["", "a", "a,b,", '"a,b', 'a"x,b', '"a"x,b', ' "a",b', None]),
    }
    check(parsing.parse_csv_fields("x", 2), "string", cases)


def test_parse_csv_fields_round_trips_csv_writer_output(check):
    rng, cases = random.Random(0), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('ab ,"\\é', k=rng.randrange(6))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = fields
    check(parsing.parse_csv_fields("x", 3), "string", cases)


def test_date_and_price_parsing_is_strict(check):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024/11/05",
        "2024-11-05T",
        "2024-11-05\n",
        "0000-01-01",
    ]
    valid = {"2024-02-29": date(2024, 2, 29)}
    check(parsing.parse_iso_date("x"), "string", {**valid, **dict.fromkeys(invalid)})
    valid = {"0": 0, "¥1.1": 110, "0.29": 29, "999999999.99": 99_999_999_999}
    invalid = [
        "",
        "-1",
        "1.",
        ".5",
        "1.234",
        "1,5",
        "1e2",
        "1234567890",
        "１２",
        "¥¥1",
        "1\n",
    ]
    check(parsing.price_cents("x"), "string", {**valid, **dict.fromkeys(invalid)})


def test_json_must_be_exactly_one_object(check):
    valid = ["{}", ' {"k": [1]}\n', '{"k":{"a":1,"a":2}}', '{"_seal":{"a":1}}']
    invalid = [
        '{"k":1}x',
        '{"k":1}]',
        "{},{}",
        '{"k":01}',
        '{"k":NaN}',
        '{"k":1,}',
        "[]",
        "null",
        "",
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys([*invalid, None], False)}
    check(parsing.parse_json_fields("x", "k").isNotNull(), "string", cases)


def test_parse_json_int_accepts_only_integer_literals(check):
    valid = {
        '{"k":-2147483648}': -(2**31),
        '{"\\u006b":7}': 7,
        '{"k":"x","k":2}': 2,
        '{"k":-0}': 0,
    }
    invalid = [
        '{"k":2147483648}',
        '{"k":1.0}',
        '{"k":1e2}',
        '{"k":"1"}',
        '{"k":1,"k":null}',
    ]
    invalid += ['{"K":1}', '{"page":{"k":1}}']
    field = parsing.parse_json_fields("x", "k")["k"]
    check(parsing.parse_json_int(field), "string", {**valid, **dict.fromkeys(invalid)})


def test_words_are_sequences_of_unicode_letters_and_marks(check):
    cases = {
        "It's 2-WAY": ["it", "s", "way"],
        "Café café": ["café", "café"],
        "漢字，好🙂ΟΔΟΣ": ["漢字", "好", "οδος"],
        "": [],
        None: None,
    }
    check(text.words("x"), "string", cases)


def test_labels_and_phones_are_cleaned(check):
    check(
        text.clean_label("x"),
        "string",
        {" É b ": "é b", "\ta": "\ta", "  ": None, None: None},
    )
    cases = {
        "+0 (12) 3": "0123",
        "000-0000": None,
        "n/a": None,
        "１２": None,
        None: None,
    }
    check(text.clean_phone("x"), "string", cases)


def test_non_finite_and_sentinel_values_become_null(check):
    cases = {1.5: 1.5, **dict.fromkeys([math.nan, math.inf, -math.inf, -999.0, None])}
    check(numeric.finite_or_null("x", -999.0), "double", cases)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_binary_search_counts_elements(check, size):
    elements = F.lit(list(range(size))).cast("array<int>")
    cases = {value: min(max(value + 1, 0), size) for value in range(-2, 10)}
    check(numeric.count_at_most(elements, size, F.col("x")), "int", cases)


def test_timestamp_arithmetic_ignores_session_time_zone(check):
    dst_gap_ts = at("2024-03-10 02:30:00.000001")
    pre_epoch_ts = at("1969-12-31 23:59:59.999999")
    expected_micros = {dst_gap_ts: 1_710_037_800_000_001, pre_epoch_ts: -1}
    check(timestamps.epoch_micros("x"), "timestamp_ntz", expected_micros)
    expected_hours = {
        dst_gap_ts: at("2024-03-10 02:00"),
        pre_epoch_ts: at("1969-12-31 23:00"),
    }
    hour = timedelta(hours=1)
    for hour_index in (
        timestamps.hour_number("x"),
        timestamps.period_number("x", hour),
    ):
        check(
            timestamps.period_start(hour_index, hour), "timestamp_ntz", expected_hours
        )
