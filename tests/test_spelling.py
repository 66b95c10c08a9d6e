"""Tests for the edit-distance join against brute force. All email addresses are synthetic."""

import random

import pytest

from tallyhouse.operators import spelling
from tallyhouse.plans.quality import similar_emails
from tests.support import assert_matches_definition, assert_rows, write_tables


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_fuzzy_matches(texts, max_edits):
    for query_id, query in enumerate(texts):
        candidates = [
            (i, text)
            for i, text in enumerate(texts)
            if abs(len(text) - len(query)) <= max_edits
        ]
        matches = [
            (n, i)
            for i, text in candidates
            if 0 < (n := distance(query, text)) <= max_edits
        ]
        if matches:
            yield query_id, query, len(matches), *min(matches)[::-1]


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *"ab.é😀"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "comparisons"), [(2, 64), (2, 1), (1, 1), (3, 8)]
)
def test_finds_all_matches_regardless_of_bucket_splitting(
    frame, monkeypatch, max_edits, comparisons
):
    monkeypatch.setattr(spelling, "COMPARISONS_PER_ROW", comparisons)
    monkeypatch.setattr(spelling, "TILE_STRINGS", 5)
    rng = random.Random(max_edits)
    bases = ["", "ab", "abab", "aaaaaaaa", "jo@shop.example", "joanna.b@shop.example"]
    texts = [
        add_typos(rng, base, rng.randrange(5)) for base in bases for _ in range(40)
    ]
    df = frame([*enumerate(texts), (-1, None)], "id int, text string")
    result = spelling.find_similar_strings(df, "id", "text", max_edits)
    assert_rows(result, brute_force_fuzzy_matches(texts, max_edits))


def test_clusters_include_transitive_matches(frame):
    texts = [
        "jan@x",
        "jon@x",
        "joan@x",
        "joann@x",
        "joann@x",
        "eve@x",
        "eva@x",
        "zoe@x",
        None,
    ]
    clusters = (
        [(0, 5, 4, "joann@x")] * 5 + [(5, 2, 2, "eve@x")] * 2 + [(7, 1, 1, "zoe@x")]
    )
    df = frame(enumerate(texts), "id int, text string")
    expected = [(*row, *cluster) for row, cluster in zip(enumerate(texts), clusters)]
    assert_rows(
        spelling.cluster_by_edit_distance(df, "id", "text", max_edits=1), expected
    )


def test_shared_domain_does_not_cause_all_pairs_comparison(frame, monkeypatch):
    def count_comparisons(df, *args):
        buckets = df.select("bucket", "n_waiting", "n_visiting").distinct()
        comparison_counts.extend(
            buckets.selectExpr("sum(n_waiting * n_visiting)").first()
        )
        return original_compare(df, *args)

    original_compare = spelling._compared
    comparison_counts = []
    rng = random.Random(0)
    monkeypatch.setattr(spelling, "_compared", count_comparisons)
    names = {"".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(5000)}
    emails = frame(
        [(f"{name}@{'long' * 20}.example",) for name in names], "text string"
    )
    spelling.find_similar_pairs(emails, "text", 2)
    assert comparison_counts[0] < len(names) ** 2 / 100


def test_only_strings_sharing_a_bucket_are_shuffled_for_comparison(frame, monkeypatch):
    def capture_strings(df, *args):
        compared_strings.update(row.string for row in df.collect())
        return original_compare(df, *args)

    original_compare = spelling._compared
    compared_strings = set()
    monkeypatch.setattr(spelling, "_compared", capture_strings)
    df = frame(enumerate(["joan@x.y", "john@x.y", "qrstuvwz"]), "id int, text string")
    assert_rows(
        spelling.find_similar_pairs(df, "text", 2),
        [((0, "joan@x.y"), (1, "john@x.y"), 1)],
    )
    assert compared_strings == {"joan@x.y", "john@x.y"}


def test_preserves_matches_for_null_and_duplicate_ids(frame):
    rows = [(1, "jan@x"), (1, "jan@x"), (1, "jon@x"), (None, ""), (2, "q"), (3, None)]
    df = frame(rows, "id int, text string")
    expected = [(1, "jan@x", 1, 1, 1)] * 2 + [(1, "jon@x", 2, 1, 1)]
    expected += [(None, "", 1, 2, 1), (2, "q", 1, None, 1)]
    assert_rows(spelling.find_similar_strings(df, "id", "text", 1), expected)
    assert_rows(
        spelling.find_similar_strings(
            frame([], "id int, text string"), "id", "text", 1
        ),
        [],
    )


def test_identical_emails_are_excluded_and_transposition_costs_two_edits(
    spark, tmp_path
):
    emails = [" AB@x", "ab@x", "ba@x", "😀b@x", "ab@xyzz", "", " ", None, "q", "zz"]
    shoppers = [{"shopper_id": i, "email": email} for i, email in enumerate(emails)]
    shoppers += [
        {"shopper_id": 10 + i, "email": "same@shop.example"} for i in range(50)
    ]
    data_dir = write_tables(tmp_path, shoppers=shoppers)
    result = similar_emails(spark, data_dir)
    expected = [(0, "ab@x", 2, 3, 1), (1, "ab@x", 2, 3, 1), (2, "ba@x", 3, 0, 2)]
    assert_rows(
        result,
        [*expected, (3, "😀b@x", 3, 0, 1), (8, "q", 1, 9, 2), (9, "zz", 1, 8, 2)],
    )
    assert_matches_definition(result, similar_emails, data_dir)
