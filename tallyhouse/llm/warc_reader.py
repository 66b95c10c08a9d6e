"""Parallel WARC reader with verified record boundaries.

A task that starts in the middle of a file cannot distinguish a record from a payload that looks
like one, such as a page about the format or a nested archive. Tasks therefore only emit candidate
records, each with the offset at which its successor would begin. The true records are the
candidates reachable from the start of their file. Pointer jumping finds them in a logarithmic
number of passes: first within each split, then across splits using joins.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import decoded
from tallyhouse.operators.chains import follow_chains
from tallyhouse.operators.joins import broadcast_if_small, salted_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpointed

MAX_HEADER_BYTES = 2**20

_BLANK_LINE = b"\r\n\r\n"
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER = re.compile(
    _PLAIN_MAGIC.pattern + rb"(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)++\r\n"
)
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_HTTP_BLOCK = re.compile(rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE)
_INFLATE_STEP = 2**13
_CANDIDATES_SCHEMA = """
    path string, size long, start long, end long,
    offsets array<long>, successors array<long>, exits array<long>"""


def read_archives(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = 4 * 2**20,
    strict: bool = True,
) -> DataFrame:
    """Read the `path`, `offset`, `header` and `payload` of every WARC record in a directory.

    Supports `.warc` files and `.warc.gz` files with one gzip member per record. The payload is the
    record's block without its HTTP header. If `strict`, a corrupt record fails the read with its
    path and offset; otherwise only the records before it in that file are returned. A record may
    span any number of splits. An empty directory yields no rows.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = (
        reader.load(input_dir)
        .select("_metadata.file_path", "length")
        .toDF("path", "size")
    )
    split_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = (
        files.filter(F.col("size") > 0)
        .withColumn("start", F.explode(split_starts))
        .withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    )
    n_tasks = shuffle_partitions(spark)
    scanned = splits.repartition(n_tasks, "path", "start").mapInArrow(
        _find_candidates, _CANDIDATES_SCHEMA
    )
    candidates = checkpointed(scanned)
    split_start = F.col("entry") - F.col("entry") % split_bytes
    return (
        candidates.drop("exits")
        .repartition(n_tasks, "path", "start")
        .join(
            _resolve_split_entries(candidates).withColumn("start", split_start),
            ["path", "start"],
        )
        .mapInArrow(
            partial(_read_split_records, strict=strict),
            "path string, offset long, header string, payload binary",
        )
    )


def header_field(name: str) -> Column:
    """Extract the first value of a field from a record's `header`, or null if it is absent."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r]*)"
    return F.get(F.regexp_extract_all("header", F.lit(pattern), 1), 0)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record whose `record_id` matches `refers_to`.

    It is null if `refers_to` is null or has no match. The join is salted to avoid skew from records
    with many revisits.
    """
    records = checkpointed(records)
    originals = (
        records.filter(F.isnull("refers_to") & F.isnotnull("record_id"))
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct(*columns)).alias("original"))
    )
    revisits = salted_join(
        records.filter(F.isnotnull("refers_to")), originals, "refers_to", "left"
    )
    return revisits.unionByName(
        records.filter(F.isnull("refers_to")), allowMissingColumns=True
    )


def _resolve_split_entries(candidates: DataFrame) -> DataFrame:
    """Return the `path` and `entry` offset of the first true record in each split, if any."""
    edges = candidates.select(
        "path", "size", F.inline(F.arrays_zip("offsets", "exits"))
    )
    edges = (
        edges.filter(F.col("exits") < F.col("size"))
        .drop("size")
        .toDF("path", "node", "target")
    )
    file_starts = candidates.filter(F.col("start") == 0).select("path", "start")
    # An entry must be a file start or another split's exit, which prunes nearly all candidates.
    entries = (
        file_starts.union(edges.select("path", "target"))
        .distinct()
        .toDF("path", "node")
    )
    entry_edges = edges.join(broadcast_if_small(entries), ["path", "node"])
    reachable = follow_chains(
        entry_edges.withColumn("reached", F.col("node") == 0), ["path"]
    )
    return file_starts.union(reachable).toDF("path", "entry")


class _Split:
    """A buffered byte range of an archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, path: str, size: int, start: int, end: int):
        self._file = file
        self._size = size
        self._start = start
        self._end = end
        self._compressed = path.endswith(".gz")
        self._data = memoryview(
            file.read_at(min(end + MAX_HEADER_BYTES, size) - start, start)
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each candidate record starting in this split."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        find_next_offset = (
            self._end_of_member if self._compressed else self._end_of_record
        )
        for match in magic.finditer(self._data):
            offset = self._start + match.start()
            if offset >= self._end:
                return
            if next_offset := find_next_offset(offset):
                yield offset, next_offset

    def record(self, offset: int, next_offset: int) -> tuple[str, bytes] | None:
        """Return the header and payload, or None if the byte range is not exactly one record."""
        raw_bytes = self._read(offset, next_offset - offset)
        content = (
            zlib.decompress(raw_bytes, wbits=31)
            if self._compressed
            else bytes(raw_bytes)
        )
        header, length = _parse_header(content)
        if length != len(content):
            return None
        block = content[len(header) : -len(_BLANK_LINE)]
        payload = (
            block.partition(_BLANK_LINE)[2] if _HTTP_BLOCK.search(header) else block
        )
        return decoded(header), payload

    def _end_of_record(self, offset: int) -> int | None:
        _, length = _parse_header(self._read(offset, MAX_HEADER_BYTES))
        if length and self._read(offset + length - 4, 4) == _BLANK_LINE:
            return offset + length
        return None

    def _end_of_member(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof:
            if not (chunk := self._read(offset, _INFLATE_STEP)):
                return None
            try:
                decompressor.decompress(chunk)
            except zlib.error:
                return None
            offset += len(chunk)
        return offset - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes | memoryview:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if length <= 0 or buffer_offset + length <= len(self._data):
            return self._data[buffer_offset : buffer_offset + max(length, 0)]
        return self._file.read_at(length, offset)


def _parse_header(content: bytes | memoryview) -> tuple[bytes, int | None]:
    """Return the header at the start of `content` and the total record length it implies."""
    match = _HEADER.match(content)
    header = bytes(match[0]) if match else b""
    length_match = _CONTENT_LENGTH.search(header)
    return header, (
        len(header) + int(length_match[1]) + len(_BLANK_LINE) if length_match else None
    )


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, _Split]]:
    for batch in batches:
        for index in range(batch.num_rows):
            (row,) = batch.slice(index, 1).to_pylist()
            file_system, path = FileSystem.from_uri(quote(row["path"], safe="%/:@"))
            with file_system.open_input_file(path) as file:
                yield row, _Split(file, path, row["size"], row["start"], row["end"])


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidates, their successors, and the `exits` where chains leave it."""
    for row, split in _open_splits(batches):
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        has_next = np.isin(successors, offsets)
        tails = np.where(
            has_next, np.searchsorted(offsets, successors), np.arange(len(offsets))
        )
        while not np.array_equal(next_tails := tails[tails], tails):
            tails = next_tails
        # A chain that ends inside the split reaches no further record, so set its exit to EOF.
        exits = np.where(successors[tails] < row["end"], row["size"], successors[tails])
        candidates = {
            "offsets": offsets.copy(),
            "successors": successors.copy(),
            "exits": exits,
        }
        yield pa.RecordBatch.from_pylist([row | candidates])


def _read_split_records(
    batches: Iterator[pa.RecordBatch], *, strict: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the records of each split, starting at its verified entry offset."""
    for row, split in _open_splits(batches):
        successors = dict(zip(row["offsets"], row["successors"]))
        offset = row["entry"]
        records = []
        while offset in successors and (
            record := split.record(offset, successors[offset])
        ):
            records.append((row["path"], offset, *record))
            offset = successors[offset]
        if strict and offset < row["end"]:
            raise ValueError(
                f"{row['path']} has no valid WARC record at offset {offset}"
            )
        if records:
            yield pa.record_batch(
                list(zip(*records)), ["path", "offset", "header", "payload"]
            )
