"""Fuzzy string matching by edit distance, without an all-pairs comparison.

If a string is split into k + 1 segments, k edits leave at least one segment intact at nearly the
same position in the other string (Li et al., "Pass-Join", 2011). Segments therefore serve as
blocking keys: only strings that share one are compared.

Common segments, such as email domains, produce oversized buckets. Removing the shared segment from
two similar strings leaves remainders that are just as similar, so these buckets are split
recursively by the same rule until comparing is cheaper than splitting. No matches are lost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import integer_divide
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.linking import connected_components
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

# A bucket is oversized if it needs more than this many comparisons per row.
COMPARISONS_PER_ROW = 64
# Each bucket's join is salted into tiles with about this many strings on each side.
TILE_STRINGS = 1024


def find_similar_strings(
    df: DataFrame, id_col: str, text: str, max_edits: int
) -> DataFrame:
    """Return each row whose text is 1 to `max_edits` edits from another, with a match summary.

    An edit inserts, deletes or replaces one code point. `n_similar` counts the matching rows.
    `nearest_id` and `nearest_distance` describe the closest match, with ties broken by lowest id.
    Null texts never match. Texts are deduplicated before the join, so a frequent text is never
    expanded into pairs.
    """
    rows = df.select(id_col, text).toDF("id", "text").filter(F.isnotnull("text"))
    both_directions = F.array(record(own="a", other="b"), record(own="b", other="a"))
    nearest = F.min(F.struct("distance", "other.id"))
    summaries = (
        find_similar_pairs(_distinct_texts(rows), "text", max_edits)
        .select(F.inline(both_directions), "distance")
        .groupBy("own.text")
        .agg(F.sum("other.n_rows"), nearest["id"], nearest["distance"])
        .toDF("text", "n_similar", "nearest_id", "nearest_distance")
    )
    matched = lookup_join(rows, summaries, "text").select("id", *summaries.columns)
    return matched.toDF(id_col, text, *summaries.columns[1:])


def cluster_by_edit_distance(
    df: DataFrame, id_col: str, text: str, max_edits: int
) -> DataFrame:
    """Cluster rows with non-null text by transitively linking texts within `max_edits` edits.

    `group_id` is the cluster's lowest row id, `group_size` its row count and `n_spellings` its
    distinct text count. `usual_spelling` is the most frequent text, with ties broken by lowest id.
    """
    rows = df.select(id_col, text).toDF("id", "text").filter(F.isnotnull("text"))
    strings = _distinct_texts(rows)
    edges = (
        find_similar_pairs(strings, "text", max_edits)
        .select("a.id", "b.id")
        .toDF("one", "other")
    )
    components = connected_components(edges)
    members = checkpointed(
        strings.join(components.toDF("id", "root"), "id", "left")
        .withColumn("group_id", F.coalesce("root", "id"))
        .drop("root")
    )
    clusters = members.groupBy("group_id").agg(
        F.sum("n_rows").alias("group_size"),
        F.count("*").alias("n_spellings"),
        F.min_by("text", F.struct(-F.col("n_rows"), "id")).alias("usual_spelling"),
    )
    cluster_lookup = lookup_join(
        members.select("group_id", "text"), clusters, "group_id"
    )
    clustered = lookup_join(rows, cluster_lookup, "text").select(
        "id", "text", *clusters.columns
    )
    return clustered.toDF(id_col, text, *clusters.columns)


def find_similar_pairs(strings: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Return row pairs within `max_edits` edits as structs `a` and `b`, with their `distance`.

    Texts must be distinct, and the input is read several times. `a` has the shorter text, or the
    one that sorts first if the lengths are equal. Only texts are bucketed; the other columns are
    joined back onto the matching pairs.
    """
    length = F.length(text)
    # Each string is indexed under its own length (`visits` is false) and probes the buckets for
    # lengths 0 to `max_edits` shorter (`visits` is true).
    roles = [record(visits=F.lit(False), excess=F.lit(0))]
    roles += [record(visits=F.lit(True), excess=F.lit(n)) for n in range(max_edits + 1)]
    rows = strings.select(
        F.col(text).alias("string"), F.col(text).alias("rest"), length.alias("length")
    )
    rows = rows.select("*", F.inline(F.array(*roles))).filter(
        F.col("excess") <= F.col("length")
    )
    rows = rows.withColumn("bucket", F.col("length") - F.col("excess"))

    n_indexed = F.col("n_waiting")
    n_probes = F.col("n_visiting")
    is_oversized = n_indexed / (n_indexed + n_probes) * n_probes > COMPARISONS_PER_ROW
    needs_split = is_oversized & (F.length("rest") - F.col("excess") > max_edits)
    # A string probes every bucket it is indexed in, so a single probe could only match itself.
    has_pairs = (n_indexed > 0) & (n_probes > 1)
    final_buckets = []
    while True:
        rows = _bucket_by_segment(rows, max_edits)
        bucket_sizes = rows.groupBy("bucket").agg(
            F.count_if(~F.col("visits")).alias("n_waiting"),
            F.count_if("visits").alias("n_visiting"),
        )
        rows, (n_rows_to_split,) = checkpointed_with_totals(
            lookup_join(rows, bucket_sizes.filter(has_pairs), "bucket"),
            F.count_if(needs_split),
        )
        final_buckets.append(rows.filter(~needs_split))
        if n_rows_to_split == 0:
            pairs = _compared(reduce(DataFrame.union, final_buckets), max_edits)
            return _join_source_rows(pairs, strings, text)
        rows = _strip_common_affixes(rows.filter(needs_split))


def _distinct_texts(rows: DataFrame) -> DataFrame:
    distinct = rows.groupBy("text").agg(
        F.min("id").alias("id"), F.count("*").alias("n_rows")
    )
    return checkpointed(distinct)


def _bucket_by_segment(rows: DataFrame, max_edits: int) -> DataFrame:
    """Bucket each row by every segment that may be intact, and remove that segment from `rest`."""
    segment = F.col("segment")
    shift = F.col("shift")
    excess = F.col("excess")
    length = F.length("rest") - excess
    start, stop = (
        integer_divide((segment + n) * length, max_edits + 1) + shift for n in (0, 1)
    )
    # At least one intact segment has no more edits than segments on each side, bounding its shift.
    n_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, excess - n_after), F.least(segment, excess + n_after)
    )
    return (
        rows.withColumn("segment", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn(
            "shift", F.explode(F.when(F.col("visits"), shifts).otherwise(F.lit([0])))
        )
        .filter((start >= 0) & (stop <= F.length("rest")))
        .select(
            F.xxhash64(
                "bucket", segment, F.substr("rest", start + 1, stop - start)
            ).alias("bucket"),
            F.concat(F.left("rest", start), F.substr("rest", stop + 1)).alias("rest"),
            *("string", "visits", "excess"),
        )
    )


def _strip_common_affixes(rows: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`.

    They do not affect edit distances and cannot help split the bucket.
    """

    def common_prefix_length(text: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
        )
        return F.array_position(F.array_append(char_matches, False), False) - 1

    min_length = F.min(F.length("rest"))
    n_prefix = F.least(common_prefix_length(F.col("rest")), min_length)
    n_suffix = F.least(common_prefix_length(F.reverse("rest")), min_length - n_prefix)
    affixes = rows.groupBy("bucket").agg(
        n_prefix.alias("n_first"), (n_prefix + n_suffix).alias("n_both")
    )
    stripped = F.substr(
        "rest", F.col("n_first") + 1, F.length("rest") - F.col("n_both")
    )
    return lookup_join(rows, affixes, "bucket").withColumn("rest", stripped)


def _compared(rows: DataFrame, max_edits: int) -> DataFrame:
    def add_salt_keys(
        df: DataFrame, alias: str, side: str, other_side: str
    ) -> DataFrame:
        n_salts, n_other_salts = (
            F.ceil(F.col(f"n_{role}") / TILE_STRINGS) for role in (side, other_side)
        )
        return df.select(
            "bucket",
            F.col("string").alias(alias),
            F.pmod(F.xxhash64("string"), n_salts).alias(side),
            F.explode(F.sequence(F.lit(0), n_other_salts - 1)).alias(other_side),
        )

    indexed = add_salt_keys(rows.filter(~F.col("visits")), "a", "waiting", "visiting")
    probes = add_salt_keys(rows.filter("visits"), "b", "visiting", "waiting")
    a, b = F.col("a"), F.col("b")
    is_ordered = (F.length(a) < F.length(b)) | ((F.length(a) == F.length(b)) & (a < b))
    distance = F.levenshtein(a, b, max_edits)
    pairs = indexed.join(probes, ["bucket", "waiting", "visiting"])
    matches = pairs.filter(is_ordered & (distance > 0))
    return matches.select("a", "b", distance.alias("distance")).distinct()


def _join_source_rows(pairs: DataFrame, strings: DataFrame, text: str) -> DataFrame:
    """Replace the texts `a` and `b` with their full rows from `strings`, as structs."""
    for side in ("a", "b"):
        source_rows = strings.select(
            F.col(text).alias(side), F.struct("*").alias("row")
        )
        pairs = pairs.join(source_rows, side).drop(side).withColumnRenamed("row", side)
    return pairs.select("a", "b", "distance")
