"""Mix corpus sources to target weights using Poisson resampling.

Each document's copy count is drawn from a Poisson distribution whose mean gives its source the
target proportion. This handles both downsampling and upsampling without sorting or collecting any
source. Sampling is hash-based, so task retries produce the same results.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import hashed_uniform
from tallyhouse.llm.frames import deduplicate_rows, unwrap_rows, wrap_rows
from tallyhouse.operators.joins import join_group_values, broadcast_if_small
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpointed_with_totals

COPIES_AT_ONCE = 1024

# Maps a source's name and size to its weight. Weights are relative and need not sum to 1.
WeightFunction = Callable[[Column, Column], Column]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source in `weights`, falling back to `default_weight`."""
    if not all(
        0 <= weight < math.inf for weight in [*weights.values(), default_weight]
    ):
        raise ValueError("weights must be finite and not negative")

    def get_weight(source: Column, size: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(default_weight)))

    return get_weight


def tempered_weights(exponent: float) -> WeightFunction:
    """Weight sources by `size ** exponent`: 1 keeps the original mix, and 0 makes it uniform."""
    return lambda source, size: F.pow(size, exponent)


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    epochs: float = 1.0,
    seed: int = 0,
    details: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Resample and randomly order documents so that source proportions match `weights`.

    Size is measured in text bytes, plus one per document. In expectation, the proportions match
    exactly and the output is `epochs` times the input size. With `details`, adds `rate` (the
    source's mean copy count), `copy` (a 0-based index) and `shuffle_key` (the hash used to
    partition and sort rows), replacing any input columns with those names.

    Null texts are treated as empty, null sources form one group, and null ids are valid. The
    weight of a source with no documents is redistributed proportionally. Rows with the same id,
    source and text are sampled as one document with their rates summed. The result is empty if the
    input is empty or no weight is positive. Texts are never truncated, and all documents in a
    source have the same sampling rate regardless of length.
    """
    size = F.zeroifnull(F.octet_length(text)).cast("bigint") + 1
    digest = F.xxhash64(F.isnull(source), source, text)
    rows = wrap_rows(docs, id=doc_id, digest=digest, source=source, size=size)
    rates = broadcast_if_small(_compute_sampling_rates(rows, weights, epochs))
    rows_with_rates = join_group_values(
        deduplicate_rows(rows.drop("size")), rates, ["source"]
    )

    mean = F.col("rate") * F.col("n_rows")
    uniform = hashed_uniform(F.lit(seed), F.lit("copies"), "id", "digest")
    sampled = rows_with_rates.withColumn("n_copies", poisson_quantile(mean, uniform))
    copies = _explode_copies(
        sampled, spread=not rows_with_rates.filter(mean > COPIES_AT_ONCE).isEmpty()
    )

    shuffle_key = F.xxhash64(F.lit(seed), F.lit("order"), "id", "digest", "copy")
    keyed = copies.select("row", "rate", "copy", shuffle_key.alias("shuffle_key"))
    mixed = keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    return (
        unwrap_rows(mixed, "rate", "copy", "shuffle_key")
        if details
        else unwrap_rows(mixed)
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least `probability`.

    Sums over nine standard deviations on either side of the mean; the remaining tail mass is below
    double precision. Terms are scaled relative to the first because exp(-mean) would underflow.
    """
    half_width = 9 * F.sqrt(mean) + 12
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + half_width))

    def add_term(state: Column, count: Column) -> Column:
        term = state["term"] * mean / count
        next_state = record(
            goal=state["goal"], count=count, term=term, mass=state["mass"] + term
        )
        return F.when(state["mass"] < state["goal"], next_state).otherwise(state)

    def sum_until(target_mass: Column) -> Column:
        initial_state = record(
            goal=target_mass, count=min_count, term=F.lit(1.0), mass=F.lit(1.0)
        )
        return F.aggregate(counts, initial_state, add_term)

    return sum_until(probability * sum_until(F.lit(math.inf))["mass"])["count"]


def _compute_sampling_rates(
    rows: DataFrame, weights: WeightFunction, epochs: float
) -> DataFrame:
    """Compute the expected number of copies per document for each source."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    weighted = sizes.withColumn(
        "weight", weights(F.col("source"), F.col("size")).cast("double")
    )
    sources, (total_size, total_weight) = checkpointed_with_totals(
        weighted, F.sum("size"), F.sum("weight")
    )
    target_size = F.col("weight") / F.lit(total_weight) * F.lit(total_size) * epochs
    rate = (target_size / F.col("size")).alias("rate")
    return sources.filter(F.col("weight") > 0).select("source", rate)


def _explode_copies(sampled: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per `copy` in chunks; `spread` repartitions the chunks to reduce skew."""
    last_copy = F.col("n_copies") - 1
    chunk_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(COPIES_AT_ONCE))
    )
    chunks = sampled.withColumn("start", F.explode(chunk_starts))
    if spread:
        chunks = chunks.repartition(
            shuffle_partitions(sampled.sparkSession), "id", "digest", "start"
        )
    chunk_end = F.least(F.col("start") + COPIES_AT_ONCE - 1, last_copy)
    return chunks.withColumn("copy", F.explode(F.sequence("start", chunk_end)))
