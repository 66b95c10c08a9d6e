"""Read and write text files as numbered lines, so errors can be reported by file and line."""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_values, broadcast_if_small
from tallyhouse.session import default_settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.literal import literal_frame
from tallyhouse.sources.scratch import checkpointed, resolve_output_dir

BYTES_PER_TASK = 2**24

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# File names that Spark treats as hidden, or parses as a glob or URI.
_UNSAFE_NAME_PATTERN = re.compile(r"(?:^|/)[_.]|\._COPYING_|[][{}*?\\:]")
# File extensions that Spark decompresses automatically.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# Compressed data starts with the bzip2 magic bytes or has a control character near the start.
_BINARY_CONTENT_PATTERN = re.compile(rb"^BZh\d1AY|[\x00-\x08\x0e-\x1f]")

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder` as rows of `file_name`, 1-based `line_no` and `raw_line`.

    Large files are split into blocks across tasks. Each task numbers its own lines, and the line
    counts of the file's preceding blocks give the offset.
    """
    lines = checkpointed(
        spark.read.text(folder).select(
            F.col("_metadata.file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("raw_line"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("n_lines"), F.max("counter").alias("last"))
        .select(
            "file_name", "block", (cumulative_lines - F.col("last")).alias("offset")
        )
    )
    line_no = (F.col("counter") + F.col("offset")).cast("int").alias("line_no")
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", line_no, "raw_line"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `file_name` and `file_version`, including hidden files.

    The version includes size and modification time, so an overwritten file is treated as new.
    """
    files = Folder(spark, folder).files()
    rows = ((name, f"{size} {mtime} {name}") for name, size, mtime in files)
    return literal_frame(spark, rows, "file_name string, file_version string")


def read_files(spark: SparkSession, folder: str, versions: list[str]) -> DataFrame:
    """Read `raw_line` rows from only the given file versions, as returned by `list_files`."""
    source = Folder(spark, folder)
    n_cores = spark.sparkContext.defaultParallelism
    files = [version.split(" ", 2) for version in versions]
    paths = [_ensure_readable_path(spark, source, name) for _, _, name in files]
    # By default, Spark launches one listing task per file and one read task per few files.
    n_tasks = max(n_cores, sum(int(size) for size, _, _ in files) // BYTES_PER_TASK)
    with default_settings(spark, {_LISTING_PARALLELISM_KEY: str(n_cores)}):
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines.coalesce(n_tasks).select(
        F.regexp_replace("value", r"\r\z", "").alias("raw_line")
    )


def _ensure_readable_path(spark: SparkSession, source: Folder, name: str) -> str:
    """Return the file's path, or a renamed copy's if its name makes Spark skip or misread it."""
    suffix = next(
        (suffix for suffix in _COMPRESSED_EXTENSIONS if name.lower().endswith(suffix)),
        "",
    )
    is_mislabelled = suffix and not _BINARY_CONTENT_PATTERN.search(
        source.read_start(name, 64)
    )
    if not is_mislabelled and not _UNSAFE_NAME_PATTERN.search(name):
        return f"{source.path}/{name}"
    copy_path = f"{resolve_output_dir(spark, None, 'renamed')}/file{'' if is_mislabelled else suffix}"
    source.copy_out(name, copy_path)
    return copy_path


def restore_files(lines: DataFrame, folder: str, staging_dir: str) -> None:
    """Write numbered lines back to `folder` as CSV files, skipping files that already exist.

    The inverse of `read_lines`. File names are prefixed with a content hash, so changed content
    produces a new file. Each file is fully written under `staging_dir` and then moved into place.
    """
    spark = lines.sparkSession
    target = Folder(lines.sparkSession, folder)
    target.create()
    digest = F.hex(F.bit_xor(F.xxhash64("file_name", "line_no", "raw_line")))
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.csv\z", ""), r"[^\w.-]", "_"
    )
    output_name = F.format_string("%s-%s.csv", digest, F.right(stem, F.lit(100)))
    output_files = lines.groupBy("file_name").agg(output_name.alias("entry"))
    existing_files = list_files(spark, folder).select(F.col("file_name").alias("entry"))
    missing_files = broadcast_if_small(
        output_files.join(existing_files, "entry", "left_anti")
    )
    missing_lines = join_group_values(lines, missing_files, ["file_name"])

    temp_dir = Folder(spark, f"{staging_dir}/{uuid.uuid4().hex}")
    temp_dir.create()
    sorted_lines = missing_lines.repartition("entry").sortWithinPartitions(
        "entry", "line_no"
    )
    if (arrow_staging := temp_dir.in_arrow()) and (arrow_target := target.in_arrow()):
        line = F.concat_ws("", "raw_line", F.lit("\r\n")).cast("binary").alias("line")
        write_partition = partial(_write_files, *arrow_staging, arrow_target[1])
        file_counts = sorted_lines.select("entry", line).mapInArrow(
            write_partition, "n_files long"
        )
        file_counts.write.format("noop").mode("append").save()
        return
    # Without PyArrow access, write with Spark and rename each file, as Spark cannot set file names.
    writer = sorted_lines.select("entry", "raw_line").write.partitionBy("entry")
    writer.mode("append").text(temp_dir.path, lineSep="\r\n")
    for name in temp_dir.names():
        (part_file,) = Folder(spark, f"{temp_dir.path}/{name}").names()
        target.move_in(
            f"{temp_dir.path}/{name}/{part_file}", name.removeprefix("entry=")
        )


def _write_files(
    file_system: FileSystem,
    staging: str,
    folder: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each `entry`'s consecutive lines to a file, unless an earlier attempt completed it."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    n_files = 0
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        staging_path = f"{staging}/{uuid.uuid4().hex}"
        target_path = f"{folder}/{file_name}"
        if file_system.get_file_info(target_path).is_file:
            continue
        with file_system.open_output_stream(staging_path, buffer_size=2**16) as stream:
            for _, line in file_rows:
                stream.write(line)
        file_system.move(staging_path, target_path)
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
