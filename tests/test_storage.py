"""Tests for stored tables, feeds and the checkpoint directory."""

import csv
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.jobs.offer_prices import plan_load_sizes
from tallyhouse.session import default_settings
from tallyhouse.sinks.merges import append_new, upsert_latest
from tallyhouse.sinks.reports import export_csv
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources import feeds
from tallyhouse.sources.catalog import SchemaMismatch, validate_schema
from tallyhouse.sources.scratch import get_checkpoint_root
from tallyhouse.sources.text_files import (
    list_files,
    read_files,
    read_lines,
    restore_files,
)
from tests.support import assert_rows, at

SCHEMA = "id long, day date, value string"
MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)
ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")]


@pytest.fixture
def table(spark, frame, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    stored_table.replace(frame(ROWS, SCHEMA), step=1, owner="first")
    return stored_table


def test_unwritten_table_is_empty(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))


def test_opens_table_by_path(spark, table):
    assert_rows(StoredTable.open(spark, table.path).read(), ROWS)


def test_partition_overwrite_preserves_other_partitions(frame, table):
    unchanged_folders = table.folders([str(MONDAY)])
    target_partitions = table.partitions_of(frame(ROWS[1:], SCHEMA))
    table.replace(frame([(4, None, "d")], SCHEMA), target_partitions, step=2)
    assert_rows(table.read(), [ROWS[0], (4, None, "d")])
    assert table.folders([str(MONDAY)]) == unchanged_folders
    assert table.notes() == {"step": 2, "owner": "first"}


def test_failed_write_leaves_table_unchanged(spark, table):
    value = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise("x")
    failing_df = spark.range(100).select(
        "id", F.lit(MONDAY).alias("day"), value.alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, step=2)
    assert_rows(table.read(), ROWS)
    assert table.notes()["step"] == 1


def test_reads_have_snapshot_isolation(frame, table):
    snapshot = table.read()
    table.replace(frame([], SCHEMA))
    assert_rows(snapshot, ROWS)
    assert table.read().isEmpty()


def test_merges_are_idempotent(frame, table):
    for _ in range(2):
        append_new(table, frame([ROWS[2], (4, MONDAY, "d")], SCHEMA), ["id"])
        upsert_latest(
            table,
            frame([(1, MONDAY, "z"), (4, MONDAY, "a")], SCHEMA),
            ["id"],
            ["value"],
        )
    assert_rows(table.read(), [(1, MONDAY, "z"), *ROWS[1:], (4, MONDAY, "d")])


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(frame, table):
    new_rows = [(i, MONDAY, "x") for i in range(10, 15)]
    for row in new_rows:
        table.append(frame([row], SCHEMA))
    folders_before = table.folders([str(MONDAY)])
    table.compact([str(MONDAY)])
    assert_rows(table.read(), ROWS + new_rows)
    assert (len(folders_before), len(table.folders([str(MONDAY)]))) == (6, 1)
    assert sorted(table.unused_folders()) == sorted(folders_before)


def test_export_writes_standard_csv_and_archives_previous_report(frame, tmp_path):
    export_csv(frame([("old", 0)], "name string, n int"), str(tmp_path))
    export_csv(frame([(' a,"b" \\', 1)], "name string, n int"), str(tmp_path))
    (part_file,) = (tmp_path / "report").glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["name", "n"],
        [' a,"b" \\', "1"],
    ]
    (archived_file,) = tmp_path.glob("earlier_reports/*/*.csv")
    assert "old" in archived_file.read_text()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" * (i % 4) for i in range(900)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = read_lines(spark, str(tmp_path))
    assert_rows(
        result, [(name, *line) for name in files for line in enumerate(files[name], 1)]
    )


def test_restored_files_are_listed_once_and_read_selectively(spark, frame, tmp_path):
    rows = [("_a/[1].csv", 2, "two"), ("_a/[1].csv", 1, "one"), ("b.csv", 1, "other")]
    lines = frame(rows, "file_name string, line_no int, raw_line string")
    input_dir = tmp_path / "in"
    for _ in range(2):
        restore_files(lines, str(input_dir), str(tmp_path / "staging"))
    first, second = sorted(
        list_files(spark, str(input_dir)).collect(), key=lambda f: f[0][-5:]
    )
    assert (input_dir / first.file_name).read_bytes() == b"one\r\ntwo\r\n"
    result = read_files(spark, str(input_dir), [second.file_version])
    assert result.rdd.getNumPartitions() == 1
    assert_rows(result, [("other",)])


def test_restore_and_list_avoid_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    lines = spark.range(6000).selectExpr(
        "string(id % 3000) AS file_name", "int(id) AS line_no", "string(id) AS raw_line"
    )
    input_dir = tmp_path / "in"
    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(client, "send_command", Mock(wraps=client.send_command))
    restore_files(lines, str(input_dir), str(tmp_path / "staging"))
    listing = list_files(spark, str(input_dir)).collect()
    # Py4J method calls start with "c". Other commands release objects, even from earlier tests.
    assert (
        sum(call.args[0][0] == "c" for call in client.send_command.call_args_list)
        < 3000
    )
    contents = sorted((input_dir / row.file_name).read_bytes() for row in listing)
    assert contents == sorted(b"%d\r\n%d\r\n" % (i, i + 3000) for i in range(3000))


def test_restore_and_list_match_on_spark_only_filesystem(
    spark, frame, tmp_path, monkeypatch
):
    def restore_and_read(folder):
        restore_files(lines, str(folder), str(tmp_path / "staging"))
        listing = list_files(spark, str(folder)).collect()
        return {row.file_name: (folder / row.file_name).read_bytes() for row in listing}

    rows = [
        ("a", 2, None),
        ("a", 1, "¥1"),
        ("a", 1, "¥1"),
        (None, 1, ""),
        ("b.gz", 1, "x"),
    ]
    lines = frame(rows, "file_name string, line_no int, raw_line string")
    with monkeypatch.context() as patch:
        patch.setattr(
            "tallyhouse.sources.folders.Folder.uri", lambda _: "viewfs://store/files"
        )
        spark_contents = restore_and_read(tmp_path / "one")
        versions = list_files(spark, str(tmp_path / "one")).collect()
    assert (
        len(spark_contents) == 3
        and restore_and_read(tmp_path / "an other%20") == spark_contents
    )
    assert_rows(list_files(spark, str(tmp_path / "one")), versions)


@pytest.mark.parametrize(
    ("n_files", "n_loads"), [(0, 0), (2, 2), (10, 3), (30_001, 4), (1_000_000, 9)]
)
def test_large_backlog_is_batched_into_few_loads(n_files, n_loads):
    sizes = plan_load_sizes(n_files)
    assert sum(sizes) == n_files and len(sizes) == n_loads and all(sizes)


def test_schema_mismatch_reports_all_errors(frame):
    with pytest.raises(
        SchemaMismatch, match="id should be bigint but is int.*day .* is missing"
    ):
        validate_schema(frame([], "id int, value string"), SCHEMA, "things")


def test_feed_is_batched_by_arrival_time_and_detects_late_rows(spark, frame, tmp_path):
    rows = [(i, at("1969-12-31 23:50") + timedelta(minutes=i // 3)) for i in range(100)]
    feed = frame(reversed(rows), "id int, arrived timestamp_ntz")
    staged_folders = feeds.stage_deliveries(feed, "arrived", str(tmp_path), max_rows=20)
    batches = [
        sorted(spark.read.parquet(folder).collect()) for folder in staged_folders
    ]
    assert len(batches) == 5 and sum(batches, []) == rows

    inbox = feeds.open_inbox(spark, str(tmp_path))
    inbox.deliver(*staged_folders[:4])
    tied_row = (100, batches[3][-1].arrived)
    late_row = (101, rows[0][1])
    updated_feed = frame([*rows, tied_row, late_row], "id int, arrived timestamp_ntz")
    new_df, late_df = inbox.undelivered(updated_feed, "id", "arrived")
    assert_rows(new_df, [*batches[4], tied_row, late_row])
    assert_rows(late_df, [late_row])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
    session.conf.get.return_value = "hdfs:///shared"
    get_checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
