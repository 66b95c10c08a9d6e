"""Apply Python functions to a text column inside Spark tasks, in chunks of bounded size."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.functions.columns import ColumnOrName, as_column

# Large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
CHUNK_BYTES = 2**18

_SPACE = re.compile(rb"\s")

TextFunction = Callable[[list[bytes]], Iterable]


def to_utf8(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def map_texts(
    text: ColumnOrName,
    result_type: str,
    setup: Callable[[], TextFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column from `text` with an Arrow UDF.

    Each task calls `setup` once. The function it returns receives lists of UTF-8 texts totaling
    about `chunk_bytes`, and must produce one value of `result_type` per text.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = setup()
        for batch in batches:
            for chunk in iter_batch_slices(batch, chunk_bytes):
                yield pa.array(list(text_fn(batch[chunk].to_pylist())), arrow_type)

    return F.arrow_udf(evaluate, spark_type)(to_utf8(text))


def iter_batch_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split the texts into roughly equal slices that exceed `size` bytes by less than one text."""
    # A fixed overhead per text also bounds the length of a slice of empty texts.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 16
    total_bytes = max(sizes.sum(), 1)
    slice_ids = (
        (np.cumsum(sizes) - sizes) * math.ceil(total_bytes / size) // total_bytes
    )
    return starmap(
        slice, pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)])
    )


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks of about `CHUNK_BYTES`, splitting the text only at ASCII whitespace."""
    start = 0
    while match := _SPACE.search(text, start + CHUNK_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting a replacement character for each invalid sequence."""
    return text.decode(errors="replace")
