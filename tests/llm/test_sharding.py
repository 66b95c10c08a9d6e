"""Test minimax sharding against a dynamic programming reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tallyhouse.llm import sharding
from tallyhouse.llm.queries import balanced_shards
from tests.llm.support import make_edge_case_texts
from tests.support import assert_rows, query_duckdb

ROWS_SCHEMA = "id long, key int, size long"


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split])
                for split in range(index + 1)
            )
            for index, total in enumerate(prefix_sums)
        ]
    return best[-1]


def shard(frame, rows, n_shards):
    return sharding.assign_minimax_shards(
        frame(rows, ROWS_SCHEMA), n_shards, "key", "size", "id"
    )


def totals(rows, key):
    sums = Counter()
    for row in rows:
        sums[row[key]] += row["size"]
    return [sums[group] for group in sorted(sums)]


@pytest.mark.parametrize(("n_shards", "block_rows"), [(1, 512), (7, 8), (24, 32)])
def test_minimizes_max_shard_size(
    frame, fine_slices, monkeypatch, n_shards, block_rows
):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rng = random.Random(n_shards)
    rows = [
        (i, rng.randrange(300), int(rng.lognormvariate(3, 1.2))) for i in range(500)
    ]
    result = sorted(
        shard(frame, rows, n_shards).collect(), key=lambda row: (row.shard, row.slot)
    )

    assert [row[:3] for row in result] == sorted(rows, key=lambda row: (row[1], row[0]))
    assert len({(row.key, row.shard) for row in result}) == len(
        {row.key for row in result}
    )
    assert result[-1].shard < n_shards
    assert max(totals(result, "shard")) == optimal_max_shard_size(
        totals(result, "key"), n_shards
    )


def test_hot_key_is_not_split_and_other_shards_are_balanced(frame, fine_slices):
    rows = [(i, i, 1) for i in range(600)] + [(i, 200, 1) for i in range(600, 900)]
    result = shard(frame, rows, 7).collect()
    assert totals(result, "shard") == [100, 100, 301, 100, 100, 100, 99]
    assert sorted(row.slot for row in result if row.shard == 2) == list(range(301))


def test_handles_nulls_ties_and_duplicates(frame):
    rows = [
        (None, None, 3),
        (1, None, None),
        (2, 1, -5),
        (3, 2, 2),
        (3, 2, 2),
        (4, 3, 0),
    ]
    assignments = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2)]
    assert_rows(
        shard(frame, rows, 5),
        [row + assignment for row, assignment in zip(rows, assignments)],
    )


def test_empty_input(frame):
    assert shard(frame, [], 3).isEmpty()


def test_extra_columns_pass_through_regardless_of_name(frame):
    schema = "id long, shard string, row string, position string, `a.b` string"
    result = sharding.assign_minimax_shards(
        frame([(5, *"wxyz")], schema), 2, "id", "id", "id"
    )
    assert result.columns == ["id", "shard", "row", "position", "a.b", "slot"]
    assert_rows(result, [(5, 0, *"xyz", 0)])


def test_null_empty_and_very_long_texts(spark, frame, tmp_path):
    frame(make_edge_case_texts(), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = balanced_shards(spark, str(tmp_path), n_shards=4)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_texts()
    ]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows(result.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = [size for _, size in result.groupBy("shard").sum("size").collect()]
    assert max(shard_sizes) == max(size for _, size, _ in expected)


def test_shards_sample_documents(spark, sample_dir):
    texts = dict(query_duckdb(sample_dir, "SELECT doc_id, encode(text) FROM documents"))
    result = balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in result}) == len(
        set(texts.values())
    )
    slots_by_shard = defaultdict(list)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
