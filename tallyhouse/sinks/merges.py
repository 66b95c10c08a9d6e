"""Idempotent appends and upserts for partitioned stored tables.

They read only the partitions affected by the incoming rows, so a key must map to the same
partition every time it is delivered.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.joins import join_group_values, fits_broadcast, size_of
from tallyhouse.operators.ranking import keep_latest
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.stored import StoredTable
from tallyhouse.sources.scratch import cached, checkpointed_with_totals


def append_new(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> set[str]:
    """Append rows whose key is not in the table and return the partitions of all input rows."""
    routes = {table: F.lit(True)}
    bounds = df.agg(*_key_bounds_aggregates(keys, routes)).first().asDict()
    existing_keys, (partitions,) = _read_existing_keys(bounds, keys, routes)
    if partitions:
        table.append(df.join(existing_keys, list(keys), "left_anti"))
    return set(partitions)


def route_new_records(
    df: DataFrame,
    keys: Sequence[str],
    routes: Mapping[StoredTable, Column],
    moves: bool = False,
) -> None:
    """Deduplicate by key and append each new record to the table whose condition it matches.

    A record is new if its key is in none of the tables. `df` is scanned once: the deduplication
    pass also collects the bounds for the key lookup. Set `moves` if a key can be redelivered with
    different values and must therefore be looked up in all partitions.
    """
    keys, bounds = list(keys), Observation()
    with cached(
        df.observe(bounds, *_key_bounds_aggregates(keys, routes)).dropDuplicates(keys)
    ) as deduplicated:
        if deduplicated.count() == 0:
            return
        existing_keys, partitions = _read_existing_keys(bounds.get, keys, routes, moves)
        targets = [table for table, names in zip(routes, partitions) if names]
        if not targets:
            return
        with cached(
            deduplicated.select(*keys).join(existing_keys, keys, "left_semi")
        ) as matched_keys:
            new_rows = deduplicated.join(matched_keys, keys, "left_anti")
            appends = [
                partial(table.append, new_rows.filter(routes[table]))
                for table in targets
            ]
            run_concurrently(df.sparkSession, *appends)


def upsert_latest(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **notes: Any,
) -> set[str]:
    """Upsert `df` into the table, keeping the latest row per key according to `order`.

    Returns the names of the rewritten partitions. If the incoming keys are small enough to
    broadcast, the other rows in those partitions are copied without a shuffle.
    """
    incoming, (partitions, keys_size) = checkpointed_with_totals(
        keep_latest(df, keys, order),
        F.collect_set(table.partition_name()),
        size_of(*keys),
    )
    existing, unchanged = table.read(partitions), None
    if fits_broadcast(keys_size):
        incoming_keys = F.broadcast(incoming.select(*keys))
        existing, unchanged = (
            join_group_values(existing, incoming_keys, keys, how)
            for how in ("semi", "anti")
        )
    merged = keep_latest(existing.unionByName(incoming), keys, order)
    table.replace(merged, partitions, carried=unchanged, **notes)
    return set(partitions)


def _key_bounds_aggregates(
    keys: Sequence[str], routes: Mapping[StoredTable, Column]
) -> list[Column]:
    """Build aggregates for the first key column's range and each table's affected partitions."""
    partitions = {
        f"partitions_{index}": F.collect_set(F.when(condition, table.partition_name()))
        for index, (table, condition) in enumerate(routes.items())
    }
    return alias_columns({"low": F.min(keys[0]), "high": F.max(keys[0]), **partitions})


def _read_existing_keys(
    bounds: Mapping[str, Any],
    keys: Sequence[str],
    routes: Mapping[StoredTable, Column],
    moves: bool = False,
) -> tuple[DataFrame, list[list[str]]]:
    """Return the stored keys within `bounds` and the affected partitions of each table.

    `bounds` holds the results of `_key_bounds_aggregates`. The scan is filtered to its range of the
    first key column. If that column increases over time, Parquet statistics let the reader skip
    nearly all stored rows.
    """
    partitions = [bounds[f"partitions_{index}"] for index in range(len(routes))]
    key_dfs = [
        table.read(None if moves else names).select(*keys)
        for table, names in zip(routes, partitions)
    ]
    in_range = F.col(keys[0]).between(bounds["low"], bounds["high"])
    return reduce(DataFrame.union, key_dfs).filter(in_range), partitions
