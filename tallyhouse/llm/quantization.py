"""Compress vectors to short codes using product quantisation with exact integer k-means.

Each vector is split into subvectors (parts), and each subvector is encoded as the index of the
nearest centroid (entry) in its subspace's codebook
(Jégou et al., "Product Quantization for Nearest Neighbor Search", 2011).

Distance computations are pruned with the norm-of-sum bounds of Newling and Fleuret, "Fast K-Means
with Accurate Bounds" (2016). Each subvector stores an upper bound on the distance to its assigned
centroid and a lower bound on the distance to all others, along with the round in which each bound
was exact. All earlier codebooks are retained, so a bound is loosened by the centroids' net
displacement since that round. This never exceeds the sum of their per-round moves, and is much
smaller for a centroid that changes direction. Distances are recomputed only where the bounds
overlap, first to the assigned centroid and then to all centroids.

Each round is one pass over the cached subvectors and bounds. Tasks emit per-centroid deltas for the
reassigned subvectors, and Spark aggregates them. Vectors are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.vectors import as_exact_dtype, as_matrix, is_finite, max_abs_value
from tallyhouse.sources.scratch import checkpointed

MAX_BATCH_VALUES = 2**18
# Truncates lineage, so recovering a lost cache block recomputes at most this many rounds.
ROUNDS_PER_CHECKPOINT = 10

BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "f4"),
        ("upper_round", "u2"),
        ("lower", "f4"),
        ("lower_round", "u2"),
    ]
)
# Safety factor that loosens the bounds enough to cover float32 rounding error.
_MARGIN = 1 + 1e-6
# Each pass emits one row per vector, plus per-task delta rows with only `cell` and `change` set.
_CHANGES_SCHEMA = "cell long, change decimal(38, 0)"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (components times `scale`), indexed by part, entry and dimension."""

    entries: np.ndarray
    scale: float


def compress_vectors(
    df: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: float = 4096,
    row_id: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Codebooks]:
    """Train a product quantiser and return the encoded rows and the codebooks.

    Each output row has its id, the `keep` columns, a `code` with one byte per part, and `error`.

    Components are multiplied by `scale` and floored. Codebooks are initialised from the rows with
    the smallest ids, and are smaller if there are fewer than `n_entries` rows. Each round assigns
    every subvector to its nearest centroid (lowest index on ties) and updates each non-empty
    cluster's centroid to its floored mean. `error` is the squared distance after a final assignment.

    Rows are dropped if the vector is null or has a null or non-finite component. Vectors are
    zero-padded to a common length divisible by `n_parts`. Duplicate rows are all counted and
    returned, and null ids sort last. Empty input yields no rows and empty codebooks. Other columns
    are ignored, and `code` and `error` overwrite `keep` columns of the same name. Arithmetic is
    exact; the job fails if a sum exceeds 38 digits or an error exceeds 64 bits.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256 or not 0 <= n_rounds < 2**16:
        raise ValueError(
            "a code needs at least one part, 1 to 256 entries and under 65,536 rounds"
        )
    passthrough = F.struct(
        row_id, *[name for name in keep if name not in (row_id, "code", "error")]
    )
    valid_df = df.filter(is_finite(vector)).select(
        passthrough.alias("row"), F.col(vector).alias("vector")
    )
    (max_dim,) = valid_df.agg(F.max(F.size("vector"))).first()
    shape = n_parts, math.ceil((max_dim or 1) / n_parts)

    seed_df = valid_df.orderBy(F.col("row")[row_id].asc_nulls_last(), "vector").limit(
        n_entries
    )
    seeds = _cut(seed_df.select("vector").toArrow()["vector"], shape, scale)
    history = [as_exact_dtype(seeds, math.inf).transpose(1, 0, 2)]
    # Per part and centroid: component sums of the assigned subvectors, followed by their count.
    totals = np.zeros((n_parts, len(seeds), shape[1] + 1), object)

    state = valid_df.withColumn("bounds", F.lit(None).cast("binary"))
    cached_dfs = []
    try:
        for round_number in range(1, n_rounds + 1 if len(seeds) else 0):
            cached_dfs.append(
                _reassigned(state, BoundedSearch(history), scale).persist()
            )
            deltas_df = (
                cached_dfs[-1].filter(F.isnotnull("cell")).groupBy("cell").sum("change")
            )
            for cell, delta in deltas_df.collect():
                totals.flat[cell] += int(delta)
            sums, counts = totals[..., :-1], totals[..., -1:]
            history.append(
                np.where(counts > 0, sums // np.maximum(counts, 1), history[-1])
            )
            state = cached_dfs[-1].filter(F.isnull("cell")).drop("cell", "change")
            if round_number % ROUNDS_PER_CHECKPOINT == 0:
                state = checkpointed(state)
            if len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
        codes_df = checkpointed(_encode_vectors(state, BoundedSearch(history), scale))
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()
    return codes_df.select("row.*", "code", "error"), Codebooks(history[-1], scale)


def decompress_vectors(
    df: DataFrame, codebooks: Codebooks, code: str = "code", output: str = "embedding"
) -> DataFrame:
    """Add or replace `output` with the vector decoded from each code. Null codes decode to null."""
    centroids = codebooks.entries.astype(np.float64) / codebooks.scale
    n_parts, _, part_width = centroids.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids = _unpack_rows(codes.drop_null(), np.dtype("u1"), n_parts)
        sizes = pc.binary_length(codes).fill_null(0).to_numpy() * part_width
        values = centroids[np.arange(n_parts), centroid_ids].ravel()
        return pa.ListArray.from_arrays(
            np.cumsum([0, *sizes]), values, mask=codes.is_null()
        )

    return df.withColumn(output, decode(code))


class BoundedSearch:
    """Nearest-centroid search over the latest codebooks in `history`, pruned by distance bounds."""

    def __init__(self, history: Sequence[np.ndarray]):
        self.round = len(history) - 1
        self.entries = history[-1]
        self.shape = self.entries.shape[0], self.entries.shape[2]
        # Per round, part and centroid: net displacement since then, and the max over the others.
        self.moved = np.sqrt(
            ((np.stack(history) - self.entries) ** 2).sum(axis=3).astype(float)
        )
        sorted_displacements = np.sort(
            np.pad(self.moved, [(0, 0), (0, 0), (2, 0)]), axis=2
        )
        second_largest = sorted_displacements[..., -2:-1]
        largest = sorted_displacements[..., -1:]
        self.others_moved = np.where(self.moved == largest, second_largest, largest)
        self.n_rescans = 0

    def exact(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cast subvectors and centroids to the fastest dtype with exact distances and sums."""
        max_diff = max_abs_value(subvectors) + max_abs_value(self.entries)
        max_value = max(max_diff**2 * math.prod(self.shape), max_diff * len(subvectors))
        return as_exact_dtype(subvectors, max_value), as_exact_dtype(
            self.entries, max_value
        )

    def assign(
        self, subvectors: np.ndarray, old_bounds: np.ndarray | None
    ) -> np.ndarray:
        """Return a `BOUNDS_DTYPE` record per subvector, reusing the previous round's bounds."""
        subvectors, centroids = self.exact(subvectors)
        bounds = (
            np.zeros(subvectors.shape[:2], BOUNDS_DTYPE)
            if old_bounds is None
            else old_bounds.copy()
        )
        for part, codebook in enumerate(centroids):
            points = subvectors[:, part]
            part_bounds = bounds[:, part]
            unresolved = np.arange(len(points))
            if old_bounds is not None:
                unresolved = unresolved[self._overlap(part_bounds, part)]
                residuals = (
                    points[unresolved] - codebook[part_bounds["entry"][unresolved]]
                )
                self._stamp(
                    part_bounds, unresolved, "upper", (residuals**2).sum(axis=1)
                )
                unresolved = unresolved[self._overlap(part_bounds[unresolved], part)]
            self._rescan(part_bounds, unresolved, points[unresolved], codebook)
        return bounds

    def errors(self, subvectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each vector's squared reconstruction error."""
        subvectors, centroids = self.exact(subvectors)
        return (
            (subvectors - centroids[np.arange(len(centroids)), bounds["entry"]]) ** 2
        ).sum(axis=(1, 2))

    def _overlap(self, bounds: np.ndarray, part: int) -> np.ndarray:
        """Return a mask of the rows where another centroid may be as close as the assigned one."""
        displacement = self.moved[bounds["upper_round"], part, bounds["entry"]]
        other_displacement = self.others_moved[
            bounds["lower_round"], part, bounds["entry"]
        ]
        return (
            bounds["upper"] + displacement + other_displacement
        ) * _MARGIN >= bounds["lower"]

    def _rescan(
        self,
        bounds: np.ndarray,
        rows: np.ndarray,
        points: np.ndarray,
        codebook: np.ndarray,
    ) -> None:
        self.n_rescans += len(rows)
        sq_norms = (points**2).sum(axis=1)[:, None] + (codebook**2).sum(axis=1)
        sq_dists = sq_norms - 2 * (points @ codebook.T)
        bounds["entry"][rows] = sq_dists.argmin(axis=1)
        nearest = np.sort(sq_dists, axis=1)[:, :2]
        self._stamp(bounds, rows, "upper", nearest[:, 0])
        self._stamp(bounds, rows, "lower", nearest[:, -1])

    def _stamp(
        self, bounds: np.ndarray, rows: np.ndarray, side: str, sq_dists: np.ndarray
    ) -> None:
        # Clamp to the float32 maximum; bounds that both saturate count as overlapping.
        bounds[side][rows] = np.minimum(
            np.sqrt(sq_dists.astype(float)), np.finfo("f4").max
        )
        bounds[f"{side}_round"][rows] = self.round


def _reassigned(state: DataFrame, search: BoundedSearch, scale: float) -> DataFrame:
    """Return the rows with updated bounds, plus each task's deltas to the centroid totals."""
    n_parts, n_entries, part_width = search.entries.shape

    def sum_by_centroid(
        subvectors: np.ndarray, bounds: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        with_counts = np.insert(
            search.exact(subvectors)[0][mask], part_width, 1, axis=1
        )
        totals = np.zeros((n_parts, n_entries, part_width + 1), with_counts.dtype)
        np.add.at(totals, (np.nonzero(mask)[1], bounds["entry"][mask]), with_counts)
        return as_exact_dtype(totals.ravel(), math.inf)

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deltas, schema = 0, None
        for batch, subvectors, old_bounds, bounds in _assign_entries(
            batches, search, scale
        ):
            if old_bounds is None:
                deltas += sum_by_centroid(
                    subvectors, bounds, np.ones(bounds.shape, bool)
                )
            else:
                changed = old_bounds["entry"] != bounds["entry"]
                deltas += sum_by_centroid(
                    subvectors, bounds, changed
                ) - sum_by_centroid(subvectors, old_bounds, changed)
            schema = pa.schema(
                [*batch.schema, ("cell", pa.int64()), ("change", pa.decimal128(38))]
            )
            yield _to_record_batch(
                schema,
                row=batch["row"],
                vector=batch["vector"],
                bounds=_pack_rows(bounds),
            )
        if schema is not None:
            cells = np.flatnonzero(deltas)
            yield _to_record_batch(schema, cell=cells, change=deltas[cells].tolist())

    return state.mapInArrow(
        reassign, f"{state.schema.toNullable().toDDL()}, {_CHANGES_SCHEMA}"
    )


def _encode_vectors(state: DataFrame, search: BoundedSearch, scale: float) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, subvectors, _, bounds in _assign_entries(batches, search, scale):
            error = search.errors(subvectors, bounds).astype(np.int64)
            code = _pack_rows(bounds["entry"])
            yield pa.record_batch({"row": batch["row"], "code": code, "error": error})

    passthrough_ddl = state.select("row").schema.toDDL()
    return state.mapInArrow(encode, f"{passthrough_ddl}, code binary, error long")


def _assign_entries(
    batches: Iterator[pa.RecordBatch], search: BoundedSearch, scale: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray | None, np.ndarray]]:
    """Yield each batch slice with its subvectors and their bounds before and after this round."""
    chunk_size = math.ceil(MAX_BATCH_VALUES / math.prod(search.shape))
    for batch in batches:
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            subvectors = _cut(chunk["vector"], search.shape, scale)
            old_bounds = (
                _unpack_rows(chunk["bounds"], BOUNDS_DTYPE, search.shape[0])
                if search.round
                else None
            )
            yield chunk, subvectors, old_bounds, search.assign(subvectors, old_bounds)


def _cut(
    vectors: pa.Array | pa.ChunkedArray, shape: tuple[int, int], scale: float
) -> np.ndarray:
    """Scale, floor and split vectors into a float64 array indexed by vector, part and dimension."""
    matrix = as_matrix(vectors, math.prod(shape)).astype(np.float64)
    return np.floor(matrix * scale).reshape(-1, *shape)


def _to_record_batch(schema: pa.Schema, **columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the remaining schema fields with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(arrays, schema)


def _pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each matrix row to a binary value."""
    rows = np.ascontiguousarray(matrix).view(np.uint8)
    buffers = [None, pa.py_buffer(rows)]
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers).cast(
        pa.binary()
    )


def _unpack_rows(rows: pa.Array, kind: np.dtype, n_columns: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(False)), kind).reshape(-1, n_columns)
