"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm.importance import (
    NgramHashing,
    sample_by_weight,
    compute_importance_weights,
    resample,
)
from tallyhouse.llm.queries import benchmark_resample
from tallyhouse.operators import joins
from tests.llm.support import make_edge_case_texts, generate_text
from tests.support import assert_rows, query_duckdb

TEXTS_SCHEMA = "doc_id long, text string"


def reference_ngram_buckets(text, max_words=3, n_buckets=10_000):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    ngrams = [
        words[i : i + n]
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    ]
    return len(words), [
        zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams
    ]


def brute_force_importance(docs, targets, fraction):
    features = [reference_ngram_buckets(text) for _, text in docs]
    source_counts = Counter(bucket for _, buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in reference_ngram_buckets(text)[1]
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, eligible = [], []
    for (doc_id, _), (n_words, buckets) in zip(docs, features):
        id_hash = int(
            hashlib.sha256(f"42:{doc_id}".removesuffix("None").encode()).hexdigest()[
                :8
            ],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, score, None])
        eligible += rows[-1:] * (n_words >= 20)
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: int(fraction * len(eligible))], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize(
    "hashing", [NgramHashing(), NgramHashing(1, 7), NgramHashing(5, 2**20)]
)
def test_scan_emits_each_ngram_once(monkeypatch, hashing):
    monkeypatch.setattr("tallyhouse.llm.tasks.CHUNK_BYTES", 9)
    rng, pattern = random.Random(0), hashing.pattern()
    for _ in range(2000):
        text = "".join(
            rng.choices("aZ09 .\n/:@[`{_\x00\x7fÉ\xa0😀", k=rng.randrange(30))
        )
        n_words, buckets = hashing.scan(text.encode(), pattern)
        expected_words, expected = reference_ngram_buckets(
            text, hashing.max_words, hashing.n_buckets
        )
        assert (n_words, sorted(buckets)) == (expected_words, sorted(expected)), text


@pytest.mark.parametrize(
    "targets", [[generate_text(6), generate_text(6), None, ""], []]
)
def test_edge_case_rows(frame, targets):
    rows = [
        *make_edge_case_texts(),
        *[(i, generate_text(i % 3, 19 + i % 2)) for i in range(20, 120)],
    ]
    docs = frame(
        [(*row, 0, 0, 0) for row in rows],
        TEXTS_SCHEMA + ", weight int, bag int, id int",
    )
    weights = compute_importance_weights(
        docs.coalesce(2), frame(zip(targets), "text string").coalesce(1)
    )
    sampled = sample_by_weight(weights, Fraction(9, 10)).drop("n_words")
    assert_rows(sampled, brute_force_importance(rows, targets, Fraction(9, 10)))


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_resample_returns_full_rows_of_documents_similar_to_target(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def make_text(doc_id):
        return f"{generate_text(doc_id, 25)} {'solve for x and y ' * 5 * (doc_id % 10 == 0)}"

    docs = frame(
        [(i, make_text(i), -i) for i in range(100)], TEXTS_SCHEMA + ", rank int"
    ).coalesce(2)
    target = frame(
        [(make_text(i),) for i in range(1000, 1300, 10)], "text string"
    ).coalesce(1)
    expected = [(i, make_text(i), -i) for i in range(0, 100, 10)]
    assert_rows(resample(docs, target, Fraction(1, 10)), expected)
    assert resample(docs.limit(0), target, Fraction(1)).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir):
    docs = query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    targets = [
        text for (text,) in query_duckdb(sample_dir, "SELECT text FROM benchmark")
    ]
    result = benchmark_resample(spark, sample_dir)
    assert result.dtypes == [
        (n, "bigint") for n in "doc_id n_features weight score rank".split()
    ]
    assert_rows(result, brute_force_importance(docs, targets, Fraction(5, 100)))
