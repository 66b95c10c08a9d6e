"""Test SimHash fingerprints and near-duplicate clusters against a reference implementation."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import simhash, tasks
from tallyhouse.llm.queries import simhash_duplicates
from tallyhouse.operators import joins
from tests.llm.support import (
    find_connected_components,
    make_edge_case_texts,
    generate_text,
)
from tests.support import assert_rows, query_duckdb

TEXTS_SCHEMA = "doc_id long, text string"


def fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = [" ".join(words[start : start + shingle_size]) for start in starts]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_near_duplicate_pairs(fingerprints, max_distance):
    for a, b in combinations(fingerprints, 2):
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance:
            yield a, b


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_are_independent_of_chunk_boundaries(frame, monkeypatch, length):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 7)
    texts = [generate_text(n, n) for n in range(12)] + [
        "A  b\t\t\t\t\t\t\t\t\t\tC É",
        "a a a a a a b",
    ]
    result = frame(zip(texts), "text string").select(
        "text", simhash.simhash("text", length)
    )
    assert all(
        actual % 2**64 == fingerprint(text, length) for text, actual in result.collect()
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 256), (2, 256), (2, 1), (3, 64)]
)
def test_oversized_buckets_preserve_connected_components(
    frame, monkeypatch, max_distance, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(60)]
    neighbors = [
        rng.choice([centers[0], rng.choice(centers)])
        ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 5)))
        for _ in range(900)
    ]
    fingerprints = {value - 2**63: value - 2**63 for value in neighbors}
    edges = simhash.find_hamming_links(
        frame(zip(fingerprints), "print long"), max_distance
    ).collect()
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert find_connected_components(fingerprints, edges) == expected


def test_handles_edge_case_rows(frame):
    docs = frame(make_edge_case_texts(), TEXTS_SCHEMA).withColumns(
        {"print": F.lit("x"), "component_id": F.lit("y")}
    )
    component_ids = {1: 1, 2: 1, 3: 1, 7: 6}
    expected = [
        (
            doc_id,
            f"{fingerprint(text):X}",
            1 if text is None else component_ids.get(doc_id, doc_id),
        )
        for doc_id, text in make_edge_case_texts()
    ]
    result = simhash.find_near_duplicate_texts(docs)
    assert_rows(result.withColumn("fingerprint", F.hex("fingerprint")), expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_cluster(frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    duplicates = [
        (i, generate_text(6).upper().replace("É", "é")) for i in range(20, 30)
    ]
    rows = [
        *make_edge_case_texts(),
        *duplicates,
        (4, generate_text(4)),
        (None, generate_text(11)),
        (None, generate_text(12)),
    ]
    docs = frame(rows, TEXTS_SCHEMA).withColumn("id", F.lit("x"))
    expected = {
        row for row in rows if row[0] in (1, 4, 5, 6, 8, 9, 10) or row[1] and not row[0]
    }
    assert_rows(simhash.drop_near_duplicates(docs), [(*row, "x") for row in expected])


def test_skewed_text_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = session.range(6000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id)) AS text"
    )
    result = simhash.find_near_duplicate_texts(docs).withColumn(
        "task", F.spark_partition_id()
    )
    rows = result.collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        i: i % 3 and i for i in range(6000)
    }
    assert (
        max(Counter(row.task for row in rows if row.component_id == 0).values()) < 1200
    )


def test_empty_input(frame):
    assert simhash.find_near_duplicate_texts(frame([], TEXTS_SCHEMA)).isEmpty()


def test_sample_documents_match_reference(spark, sample_dir):
    texts = query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    component_ids = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(simhash_duplicates(spark, sample_dir), expected)
