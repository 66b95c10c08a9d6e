"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, record
from tallyhouse.llm.tasks import to_utf8
from tallyhouse.operators.joins import bloom_lookup_join
from tallyhouse.sources.folders import Folder

GZIP_LEVEL = 4

_LINE_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets used by `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_digest(sha1: ColumnOrName) -> Column:
    """Convert a hexadecimal SHA-1 digest to the Base32 encoding used by web archives."""
    chunks = [
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    digits = F.concat(*[F.lpad(chunk, 8, "0") for chunk in chunks])
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def build_warc_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Serialise each row of `page_id`, `url` and `html` to a binary WARC `record`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    a response, and the others become revisits that refer to it. Smaller payloads are always
    responses. The id is stored in the `WARC-Page-ID` field. If there are too many duplicate digests
    to broadcast, a Bloom filter selects the pages to shuffle, and hot keys are salted.

    Null html becomes an empty payload and a null url becomes `about:blank`. Line breaks in a url
    are escaped. A null id sorts lowest and its field is omitted. Ties go to the largest url, and
    exact duplicate rows produce identical records. Each page is one record regardless of length,
    empty input yields no records, and other columns are ignored.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    target_uri = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    df = pages.select(
        "page_id", target_uri.alias("url"), to_utf8("html").alias("payload")
    )
    # SHA-1 has known collisions, so include a second hash in the deduplication key.
    df = df.withColumn(
        "digests", record(sha1=F.sha1("payload"), check=F.xxhash64("payload"))
    )
    page_key = F.struct("page_id", "url")
    duplicates = (
        df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digests")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
    )
    df = bloom_lookup_join(df, duplicates.drop("n_pages"), "digests", "left")
    df = df.withColumn("sha1", F.col("digests.sha1"))

    is_revisit = page_key != F.col("original")
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = F.format_string(_HTTP_HEADER, F.octet_length("payload")).cast(
        "binary"
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_key),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_digest("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines).cast("binary")
    blank_line = F.lit(2 * _LINE_END.encode())
    content = F.concat(header, blank_line, "block", blank_line)
    return df.withColumn("block", block).select(content.alias("record"))


def write_archives(records: DataFrame, output_dir: str, compress: bool = True) -> None:
    """Write one archive per partition of `records` to a new or empty directory.

    With `compress`, each record is a separate gzip member. Each task writes a hidden temporary file
    and renames it, so failed or retried attempts leave no partial or duplicate archives. The
    directory must be on a file system that both Spark and PyArrow can access from every executor.
    """
    target = Folder(records.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (record.as_py() for batch in batches for record in batch["record"])
        if (first_record := next(contents, None)) is None:
            return
        task = TaskContext.get()
        file_system, path = FileSystem.from_uri(uri)
        file_name = f"part-{task.partitionId():06d}.warc" + (".gz" if compress else "")
        temp_path = f"{path}/_draft-{task.taskAttemptId()}"
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as stream:
            for content in chain([first_record], contents):
                stream.write(
                    zlib.compress(content, GZIP_LEVEL, wbits=31)
                    if compress
                    else content
                )
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    written_files = records.select("record").mapInArrow(write_partition, "name string")
    written_files.write.format("noop").mode("append").save()


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID from a page key and payload digest, so revisits can recompute it."""
    digest = F.md5(
        F.concat_ws(" ", page_key["page_id"], F.col("sha1"), page_key["url"])
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
