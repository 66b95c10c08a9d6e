"""Test Poisson replication against the expected distribution."""

import math
import re
from collections import Counter
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from tallyhouse.llm.queries import source_mixture
from tests.support import assert_rows, get_final_plan, query_duckdb

DOCS_SCHEMA = "doc_id long, text string, source string"


def probability(mean, count):
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def test_poisson_quantile_inverts_cdf(frame):
    cases = [(0.0, 0.99, 0)]
    for mean in (0.001, 0.7, 3.0, 99.0, 2000.0):
        cdf = list(accumulate(probability(mean, count) for count in range(3000)))
        for prob in (1e-9, 0.01, 0.3, 0.5, 0.9, 0.9995, 1 - 1e-9):
            cases.append((mean, prob, sum(cdf_value < prob for cdf_value in cdf)))
    df = frame(cases, "mean double, chance double, count long")
    assert_rows(df.withColumn("count", poisson_quantile(df.mean, df.chance)), cases)


def reference_xxhash64(*values):
    """Compute Spark's multi-column `xxhash64` from each column value's bytes."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def test_copy_count_is_determined_by_document_hash(frame):
    rows = [(i, "x" * (i % 50), "abb"[i % 3]) for i in range(300)] + [
        (300, "y" * 1_000_000, "c")
    ]
    sizes = Counter()
    weights = {"a": 0.01, "b": 0.005, "c": 0.985}
    for _, text, source in rows:
        sizes[source] += len(text) + 1

    def compute_copy_count(doc_id, text, source):
        digest = reference_xxhash64(bytes(4), source.encode(), text.encode())
        encoded_longs = [value.to_bytes(8, "little") for value in (doc_id, digest)]
        uniform = reference_xxhash64(bytes(4), b"copies", *encoded_longs) / 2**64
        mean = 3 * weights[source] * sizes.total() / sizes[source]
        return sum(
            cdf_value < uniform
            for cdf_value in accumulate(probability(mean, n) for n in range(60))
        )

    mixed = mix_sources(
        frame(rows, DOCS_SCHEMA), fixed_weights(weights), epochs=3, details=False
    )
    assert_rows(mixed, [row for row in rows for _ in range(compute_copy_count(*row))])


def test_copy_counts_are_poisson_and_match_source_weights(frame):
    sources = ["hot"] * 6000 + ["small"] * 2000 + [None] * 1000 + ["unwanted"] * 1000
    docs = frame([(i, "text", source) for i, source in enumerate(sources)], DOCS_SCHEMA)
    weights = fixed_weights({"hot": 3, "small": 5, None: 2, "absent": 9})
    mixed = mix_sources(docs, weights).collect()

    rates = {row.source: row.rate for row in mixed}
    assert rates == pytest.approx({"hot": 0.5, "small": 2.5, None: 2.0})
    sizes = Counter(row.source for row in mixed)
    assert sizes == pytest.approx({"hot": 3000, "small": 5000, None: 2000}, rel=0.06)
    copies = Counter(row.doc_id for row in mixed)
    histogram = Counter(copies[doc_id] for doc_id in range(6000, 8000))
    for count in range(8):
        expected = 2000 * probability(2.5, count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)
    assert sorted((row.doc_id, row.copy) for row in mixed) == [
        (doc_id, copy) for doc_id in sorted(copies) for copy in range(copies[doc_id])
    ]
    assert Counter(row.source for row in mixed[:1000])["small"] == pytest.approx(
        500, abs=60
    )


def test_sampling_depends_on_seed_not_partitioning(frame):
    docs = frame([(i, "x" * i, str(i % 3)) for i in range(200)], DOCS_SCHEMA)
    baseline = mix_sources(docs.coalesce(1), tempered_weights(0)).collect()
    assert mix_sources(docs.repartition(5), tempered_weights(0)).collect() == baseline
    assert mix_sources(docs, tempered_weights(0), seed=1).collect() != baseline


def test_edge_case_rows_with_high_replication(frame, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_AT_ONCE", 64)
    rows = [
        (None, None, None),
        (None, "", "a"),
        (1, "y" * 9000, "a"),
        *[(1, "x", "a")] * 30,
    ]
    docs = frame(rows, DOCS_SCHEMA).withColumns(
        {"size": F.lit("kept"), "rate": F.lit("own")}
    )
    mixed = mix_sources(docs, tempered_weights(1), epochs=200).collect()
    expected = {(*row, "kept"): 200 * n for row, n in Counter(rows).items()}
    assert Counter(row[:4] for row in mixed) == pytest.approx(expected, rel=0.25)
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
    assert (
        mix_sources(docs, tempered_weights(1), details=False).schema.names
        == docs.columns
    )


def test_empty_input_and_empty_or_negative_weights(frame):
    assert mix_sources(frame([], DOCS_SCHEMA), tempered_weights(0.5)).isEmpty()
    assert mix_sources(frame([(1, "x", "a")], DOCS_SCHEMA), fixed_weights({})).isEmpty()
    with pytest.raises(ValueError):
        fixed_weights({"a": -1})


def test_sample_documents_mix_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    mixed = source_mixture(spark, sample_dir)
    plan = get_final_plan(mixed)
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )
    rates_sql = """
        SELECT source, sqrt(size) / sum(sqrt(size)) OVER () * sum(size) OVER () / size
        FROM (SELECT source, sum(strlen(text) + 1) AS size FROM documents GROUP BY source)"""
    assert_rows(
        mixed.select("source", "rate").distinct(), query_duckdb(sample_dir, rates_sql)
    )
