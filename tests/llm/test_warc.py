"""Test WARC archive round trips and record boundary detection."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm.queries import warc_round_trip
from tallyhouse.llm.warc_reader import header_field, read_archives, resolve_revisits
from tallyhouse.llm.warc_writer import build_warc_records, write_archives
from tallyhouse.operators import joins
from tests.support import assert_matches_definition, assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def member(block: bytes) -> bytes:
    """Build a gzipped record at compression level 0 so that nested members appear verbatim."""
    return gzip.compress(record(block), compresslevel=0)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, pages, data_dir):
    pages.write.parquet(str(data_dir / "pages.parquet"))
    return warc_round_trip(spark, str(data_dir), str(data_dir / "new archives é"))


@pytest.mark.parametrize("split_bytes", [97, 1500, 2**20])
def test_ignores_records_nested_in_payloads(spark, tmp_path, split_bytes):
    # Synthetic payloads that look like archives. The second decoy ends exactly where its enclosing
    # record does, so it is followed by a real record.
    expected = []
    for name, wrap in (("a.warc", record), ("b.warc.gz", member)):
        blocks = [
            b"",
            wrap(b"decoy") * 12,
            record(b"decoy").removesuffix(b"\r\n\r\n"),
            b"WARC/1.1\r\nContent-Length: 999999999\r\n\r\n\x1f\x8b\x08",
            random.Random(0).randbytes(2000),
            *[b"plain %d" % i for i in range(20)],
        ]
        serialized = list(map(wrap, blocks))
        (tmp_path / name).write_bytes(b"".join(serialized))
        offsets = accumulate(map(len, serialized), initial=0)
        expected += [(name, offset, block) for offset, block in zip(offsets, blocks)]
    records = read_archives(spark, str(tmp_path), split_bytes)
    assert_rows(
        records.select(F.substring_index("path", "/", -1), "offset", "payload"),
        expected,
    )


def read_records_sequentially(content):
    offset = 0
    while offset < len(content):
        start = content.index(b"\r\n\r\n", offset) + 4
        end = start + int(
            re.search(rb"content-length: (\d+)", content[offset:start])[1]
        )
        yield offset, content[start:end]
        offset = end + 4


def test_parallel_read_matches_sequential_read(spark, tmp_path):
    # Synthetic payloads of nested archives, either complete or truncated at arbitrary offsets.
    def make_archive(depth):
        n_blocks = rng.randrange(4)
        blocks = [
            make_archive(depth - 1) if depth else rng.randbytes(9)
            for _ in range(n_blocks)
        ]
        slices = [
            slice(None),
            slice(-4),
            slice(rng.randrange(200)),
            slice(rng.randrange(200), None),
        ]
        return b"".join(record(block[rng.choice(slices)]) for block in blocks)

    rng = random.Random(0)
    content = b"".join(make_archive(3) for _ in range(60))
    (tmp_path / "a.warc").write_bytes(content)
    records = read_archives(spark, str(tmp_path), 1009)
    assert_rows(records.select("offset", "payload"), read_records_sequentially(content))


@pytest.mark.parametrize(("name", "wrap"), [("a.warc", record), ("a.warc.gz", member)])
def test_corrupt_record_raises_if_strict_and_otherwise_stops_reading(
    spark, tmp_path, name, wrap
):
    # The second record is deliberately truncated.
    first = wrap(b"first")
    (tmp_path / name).write_bytes(first + wrap(b"second" * 9)[:-30] + wrap(b"third"))
    with pytest.raises(
        PythonException, match=f"no valid WARC record at offset {len(first)}"
    ):
        read_archives(spark, str(tmp_path)).collect()
    partial_result = read_archives(spark, str(tmp_path), 150, strict=False)
    assert_rows(partial_result.select("payload"), [(b"first",)])


@pytest.mark.parametrize("compress", [False, True])
def test_written_archives_conform_to_warc_format(spark, frame, tmp_path, compress):
    rows = [
        (1, "http://a/", "é" * 9),
        (2, "http://b/", "é" * 9),
        (3, "c\r\n", "x"),
        (4, None, "x"),
    ]
    records = build_warc_records(
        frame(rows, PAGES_SCHEMA).coalesce(1), NOON, min_revisit_bytes=2
    )
    write_archives(records, str(tmp_path), compress)
    (archive,) = tmp_path.iterdir()
    content = (
        gzip.decompress(archive.read_bytes()) if compress else archive.read_bytes()
    )
    assert content == b"".join(row.record for row in records.collect())

    names = ["Type", "Target-URI", "Date", "Payload-Digest", "Record-ID", "Refers-To"]
    fields = [header_field(f"warc-{name}") for name in names]
    actual = (
        read_archives(spark, str(tmp_path))
        .sort("offset")
        .select("payload", *fields)
        .collect()
    )
    date = "2024-05-01T12:00:00Z"
    long_digest = f"sha1:{digest('é' * 9)}"
    assert [row[:5] for row in actual] == [
        (b"", "revisit", "http://a/", date, long_digest),
        ("é".encode() * 9, "response", "http://b/", date, long_digest),
        (b"x", "response", "c%0D%0A", date, f"sha1:{digest('x')}"),
        (b"x", "response", "about:blank", date, f"sha1:{digest('x')}"),
    ]
    assert len({row[5] for row in actual}) == 4
    assert [row[6] for row in actual] == [actual[1][5], None, None, None]
    with pytest.raises(FileExistsError):
        write_archives(records, str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_handles_edge_case_rows(spark, frame, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    large_html = random.Random(1).randbytes(5_000_000).hex()
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "a"),
        *[(3, "u", "a")] * 2,
        (4, "u", large_html),
    ]
    pages = frame(rows, PAGES_SCHEMA).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    assert_rows(
        round_trip(spark, pages.coalesce(1), tmp_path),
        [
            (1, 0, digest(""), "revisit", 2),
            (2, 0, digest(""), "response", None),
            (None, 1, digest("a"), "revisit", 3),
            *[(3, 1, digest("a"), "response", None)] * 2,
            (4, len(large_html), digest(large_html), "response", None),
        ],
    )


def test_skewed_payload_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    html_expr = "string(IF(id % 3 = 0, 0, id)) AS html"
    pages = session.range(6000).selectExpr("id AS page_id", "'u' AS url", html_expr)
    headers = build_warc_records(pages, NOON).select(
        F.col("record").cast("string").alias("header")
    )
    fields = map(header_field, ["WARC-Page-ID", "WARC-Record-ID", "WARC-Refers-To"])
    records = headers.select(*fields, F.spark_partition_id())
    records = records.toDF("page_id", "record_id", "refers_to", "writer")
    resolved = resolve_revisits(records, "page_id").withColumn(
        "reader", F.spark_partition_id()
    )
    revisits = [row for row in resolved.collect() if row.refers_to]
    assert Counter(row.original.page_id for row in revisits) == {"5997": 1999}
    for partition_col in ("writer", "reader"):
        assert max(Counter(row[partition_col] for row in revisits).values()) < 500


def test_empty_input(spark, frame, tmp_path):
    assert round_trip(spark, frame([], PAGES_SCHEMA), tmp_path).isEmpty()


def test_sample_pages_match_sql_definition(spark, sample_dir):
    assert_matches_definition(
        warc_round_trip(spark, sample_dir), warc_round_trip, sample_dir
    )
