"""Shared helpers for the embedding operators."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.numeric import finite_or_null
from tallyhouse.llm.frames import find_duplicate_ids
from tallyhouse.operators.joins import join_group_values

# Smaller blocks are not worth the task overhead. The largest block takes 32 MB as doubles.
MIN_BLOCK_ROWS = 8192
MAX_BLOCK_VALUES = 2**22


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: finite_or_null(x).isNotNull()), F.lit(False)
    )


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Multiply each component by `scale` and floor it; return null unless the vector `is_finite`.

    The results remain doubles, which represent them exactly even beyond the range of a long.
    """

    def scale_and_floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.when(is_finite(vector), F.transform(vector, scale_and_floor))


def deduplicate_by_id(df: DataFrame, row_id: str, vector: str) -> DataFrame:
    """Return one `id`, `vector` row per non-null id, keeping the greatest vector among duplicates.

    Duplicates are found by scanning the ids alone, so only their vectors are shuffled.
    """
    vectors_df = df.select(
        F.col(row_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    vectors_df = vectors_df.filter(F.isnotnull("id"))
    duplicate_ids_df = find_duplicate_ids(vectors_df)
    if duplicate_ids_df.isEmpty():
        return vectors_df
    deduped_df = (
        join_group_values(vectors_df, duplicate_ids_df, ["id"], "left_semi")
        .groupBy("id")
        .agg(F.max("vector"))
    )
    return join_group_values(vectors_df, duplicate_ids_df, ["id"], "left_anti").union(
        deduped_df
    )


def rows_per_block(n_rows: int, dimension: int | None, n_blocks: int) -> int:
    """Return the block size that splits the vectors into about `n_blocks`, within the memory limit.

    A vector is shuffled once for each block it is compared with, so blocks are as large as possible
    while still keeping all cores busy.
    """
    target_rows = max(math.ceil(n_rows / n_blocks), MIN_BLOCK_ROWS)
    return min(target_rows, math.ceil(MAX_BLOCK_VALUES / (dimension or 1)))


def max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest dimension among the vectors."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dimension` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def max_abs_value(values: np.ndarray) -> int:
    """Return the largest absolute value in an integer-valued array of any dtype, or 0 if empty."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def as_exact_dtype(values: np.ndarray, max_result: float) -> np.ndarray:
    """Cast integer values to the fastest dtype with exact arithmetic up to `max_result`."""
    if max_result < 2**63:
        return values.astype(np.float64 if max_result < 2**53 else np.int64, copy=False)
    return np.frompyfunc(int, 1, 1)(values)
