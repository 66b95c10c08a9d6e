"""Near-duplicate text detection using the Hamming distance between SimHash fingerprints.

When split into d + 2 blocks, two fingerprints that differ in at most d bits match on at least two
blocks. Bucketing each fingerprint by every pair of its blocks therefore puts them in a common
bucket, as in Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
Oversized buckets are split by the same rule on their remaining bits, which loses no matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.functions.columns import ColumnOrName, record
from tallyhouse.llm.forest import UnionFind
from tallyhouse.llm.frames import deduplicate_rows, unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import map_texts, iter_text_chunks
from tallyhouse.operators.joins import bloom_lookup_join, salted_join
from tallyhouse.operators.linking import connected_components
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

HASH_SEED = 42
SHARED_BLOCKS = 2
MAX_BUCKET = 256


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the SimHash: a long with the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than one shingle is hashed whole; a null or blank text returns 0.
    """
    fingerprint_fn = partial(_compute_fingerprint, shingle_words=shingle_words)
    return map_texts(text, "bigint", lambda: partial(map, fingerprint_fn))


def find_near_duplicate_texts(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (its connected component's minimum id).

    Texts are linked if their `simhash` values differ in at most `max_distance` bits, so all null
    and blank texts are linked. Duplicate rows are preserved. Rows with a null id are linked like
    any other; a component containing only such rows has a null id. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints_df = docs.select(
        F.col(doc_id).alias("id"), simhash(text, shingle_words).alias("print")
    )
    clustered_df = _add_component_min_id(fingerprints_df, max_distance)
    return clustered_df.select("id", "print", "first").toDF(
        doc_id, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `find_near_duplicate_texts`.

    The row with the smallest id is kept, with null ids ranked last. Exactly one row is kept even
    when ids or entire rows are duplicated. If the rows to drop are too many to broadcast, only
    their texts and a few Bloom filter false positives are shuffled.
    """
    wrapped_df = wrap_rows(
        docs, id=doc_id, digest=F.xxhash64(text), print=simhash(text, shingle_words)
    )
    sort_key = record(unnamed=F.isnull("id"), id="id", digest="digest")
    clustered_df = _add_component_min_id(
        wrapped_df.select(sort_key.alias("id"), "print"), max_distance
    )
    duplicates_df = (
        clustered_df.filter(F.col("id") != F.col("first"))
        .select("id.id", "id.digest")
        .distinct()
    )
    join_key = F.struct("id", "digest").alias("key")
    distinct_df = deduplicate_rows(wrapped_df.drop("print")).select("row", join_key)
    return unwrap_rows(
        bloom_lookup_join(
            distinct_df, duplicates_df.select(join_key), "key", "anti", hot_keys=False
        )
    )


def find_hamming_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that form the same connected components as all pairs within `max_distance` bits.

    `fingerprints_df` must have one column of distinct longs. A bucket of size n yields fewer than
    n edges.
    """
    n_blocks = max_distance + SHARED_BLOCKS
    # A bucket above this size has more unmasked bits than blocks, so it can always be split again.
    is_oversized = F.col("count") > max(MAX_BUCKET, 2**n_blocks)
    pending_df, masks = fingerprints_df.toDF("print").withColumn(
        "mask", F.lit(0).cast("bigint")
    ), [0]
    finalized_dfs = []
    while masks:
        refined_masks = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"),
            F.lit([_refine_masks(mask, n_blocks) for mask in masks]).cast(
                "array<array<bigint>>"
            ),
        )
        bucketed_df = pending_df.select(
            "print", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        masked_bits = F.col("print").bitwiseAND(F.col("mask"))
        bucketed_df = bucketed_df.select(
            "print", record(mask="mask", bits=masked_bits).alias("bucket")
        )
        collisions_df = bucketed_df.groupBy("bucket").count().filter(F.col("count") > 1)
        members_df, (masks,) = checkpointed_with_totals(
            salted_join(bucketed_df, collisions_df, "bucket").select(
                "print", "bucket.*", "count"
            ),
            F.collect_set(F.when(is_oversized, F.col("mask"))),
        )
        finalized_dfs.append(members_df.filter(~is_oversized))
        pending_df = members_df.filter(is_oversized)

    buckets = reduce(DataFrame.union, finalized_dfs).groupBy("mask", "bits")
    verify = partial(_verify_links, max_distance=max_distance)
    candidates_df = buckets.agg(F.collect_list("print").alias("prints")).select(
        "prints"
    )
    return candidates_df.mapInArrow(verify, "print long, root long")


def _add_component_min_id(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `first`, the minimum id in the connected component, to rows of `id` and `print`.

    Only multi-row components are joined back. The joins are salted to handle skew from large
    components and frequent fingerprints.
    """
    fingerprints_df = checkpointed(fingerprints_df)
    min_id = F.min("id").alias("id")
    n_rows = F.count("*").alias("n_rows")
    distinct_df = checkpointed(fingerprints_df.groupBy("print").agg(min_id, n_rows))
    edges_df = find_hamming_links(distinct_df.select("print"), max_distance)
    roots_df = connected_components(edges_df).toDF("print", "root")
    members_df = distinct_df.join(roots_df, "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    members_df = checkpointed(members_df)
    components_df = members_df.groupBy("root").agg(
        F.min("id").alias("first"), F.sum("n_rows").alias("n")
    )
    multi_row_df = components_df.filter(F.col("n") > 1).drop("n")
    min_ids_df = salted_join(
        members_df.select("print", "root"), multi_row_df, "root"
    ).drop("root")
    clustered_df = salted_join(fingerprints_df, min_ids_df, "print", "left")
    return clustered_df.withColumn("first", F.coalesce("first", "id"))


def _refine_masks(mask: int, n_blocks: int) -> list[int]:
    """Return `mask` extended by each combination of `SHARED_BLOCKS` blocks of its unset bits."""
    # The top bit of a long is the sign bit, so its value is negative.
    unset_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    blocks = [sum(unset_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [mask + sum(selected) for selected in combinations(blocks, SHARED_BLOCKS)]


def _verify_links(
    batches: Iterator[pa.RecordBatch], *, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs in each bucket and link each match to its union-find root."""
    for batch in batches:
        fingerprints = pc.list_flatten(batch["prints"]).to_numpy()
        bucket_sizes = pc.list_value_length(batch["prints"]).to_numpy()
        bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        union_find = UnionFind(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            union_find.link(matches, matches + offset)
        roots = fingerprints[union_find.roots]
        yield pa.record_batch({"print": fingerprints, "root": roots}).filter(
            fingerprints != roots
        )


def _compute_fingerprint(text: bytes, *, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    overlap, n_words = [], 0
    for chunk in iter_text_chunks(text):
        words = overlap + chunk.lower().split()
        n_words += len(words) - len(overlap)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(length))))
        overlap = words[max(len(words) - length + 1, 0) :]
    if 0 < n_words < length:
        yield iter([b" ".join(overlap)])
