"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.bloom import MAX_USEFUL_KEYS, BloomFilter
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpointed_with_totals

MAX_BROADCAST_BYTES = 32 * 2**20
# Caps both the number of hot keys and the number of salt values per hot key.
MAX_SALTS = 1000


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table with one row per group onto `df`. Null keys match, as they do in `groupBy`.

    Spark broadcasts `group_values` if its measured size allows. Otherwise it shuffles both sides
    and adaptive query execution (AQE) splits skewed partitions. AQE skips this when the join shares
    its partitioning with an upstream or downstream aggregation. A null-safe condition partitions
    differently from a `groupBy`, so skewed partitions in this join can always be split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    )
    return df.join(group_values.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table on `key` without sending all rows of a hot key to one task.

    Supports inner, left, semi and anti joins. Broadcasts `table` if its measured size allows and
    falls back to `salted_join` otherwise. Null keys never match. Spark cannot prune columns through
    this join, so select the required columns on both sides first.
    """
    _validate_join_type(how)
    lookup, size = _materialize_and_measure(table)
    if fits_broadcast(size):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, how)


def bloom_lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner", hot_keys: bool = True
) -> DataFrame:
    """Join like `lookup_join`, optimized for wide rows with a low match rate.

    `key` must have the same type on both sides. If `table` is too large to broadcast, a Bloom
    filter of its keys is broadcast instead, and only the rows that pass it are shuffled. Left and
    anti joins then need an extra scan of `df`, so it must be deterministic. All rows are shuffled
    only if there are too many keys for the filter to be effective.

    Set `hot_keys=False` to skip hot key detection and salting.
    """
    _validate_join_type(how)
    lookup, (size, n_keys) = checkpointed_with_totals(table, size_of("*"), F.count(key))
    if fits_broadcast(size):
        return df.join(F.broadcast(lookup), key, how)

    def shuffle_join(left: DataFrame) -> DataFrame:
        return (
            salted_join(left, lookup, key, how)
            if hot_keys
            else left.join(lookup, key, how)
        )

    if n_keys > MAX_USEFUL_KEYS:
        return shuffle_join(df)
    candidates, unmatched = BloomFilter.of(lookup, key, n_keys).split(df, key)
    if how in ("inner", "semi"):
        return shuffle_join(candidates)
    return shuffle_join(candidates).unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join` to a table known to be large, without checkpointing or measuring it.

    An extra scan of `df` detects hot keys. Their rows are salted with a hash of all hashable
    columns, and the matching rows of `table` are replicated for each salt value. This does not
    depend on the session's skew join settings.
    """
    _validate_join_type(how)
    n_salts = compute_salt_count(df, key)
    hashable_cols = [field.name for field in df.schema if _is_hashable(field.dataType)]
    salted = df.withColumn("_salt", F.pmod(F.hash(*hashable_cols), n_salts))
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def compute_salt_count(df: DataFrame, key: str) -> Column:
    """Return the salt count for a `key` of any type. Only hot and null keys get more than one."""
    n_salts = min(shuffle_partitions(df.sparkSession), MAX_SALTS)
    value = F.col(key)
    if isinstance(key_type := df.schema[key].dataType, StructType):
        # Structs cannot be literals, so compare hashes. The hash depends on the field types.
        value = F.xxhash64(value.try_cast(key_type.toNullable()))
    (hot_keys,) = (
        df.select(value.alias("key")).freqItems(["key"], support=1 / n_salts).first()
    )
    return F.when(F.isnull(key) | value.isin(hot_keys), n_salts).otherwise(1)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, measure it, and mark it for broadcast if it is within `MAX_BROADCAST_BYTES`.

    Adaptive execution finds out that an aggregate is small only after it has begun to shuffle the
    other side of the join. Measuring first spares that shuffle. A larger frame is joined as usual.
    """
    materialized, (size,) = checkpointed_with_totals(df, size_of("*"))
    return broadcast_if_fits(materialized, size)


def size_of(*columns: str) -> Column:
    """Return an aggregate expression that estimates the total size of `columns` in bytes."""
    return F.sum(F.octet_length(F.to_json(F.struct(*columns))))


def fits_broadcast(size: int | None) -> bool:
    """Whether a measured `size_of`, which is null for no rows, is within `MAX_BROADCAST_BYTES`."""
    return (size or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame, size: int | None) -> DataFrame:
    """Mark `df` for broadcast if its measured size allows."""
    return F.broadcast(df) if fits_broadcast(size) else df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, without moving a whole group to one task as windows do."""
    if not keys:
        return df.withColumns(
            {name: df.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    return join_group_values(
        df, df.groupBy(*keys).agg(*alias_columns(aggregates)), keys
    )


def _materialize_and_measure(table: DataFrame) -> tuple[DataFrame, int | None]:
    """Return `table` in a form that is cheap to reread, along with its estimated size in bytes.

    A file scan, with or without a projection, needs no checkpoint. It is not measured either if the
    file size already rules out a broadcast. Small files are still measured, because compressed
    size can understate the size of the data.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    if source.nodeName() != "LogicalRelation":
        table, (size,) = checkpointed_with_totals(table, size_of("*"))
    elif fits_broadcast(size := int(str(plan.stats().sizeInBytes()))):
        (size,) = table.agg(size_of("*")).first()
    return table, size


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
