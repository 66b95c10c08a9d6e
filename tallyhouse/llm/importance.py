"""Select corpus documents that resemble a target dataset using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
corpus and target are each modelled as a bag of hashed word n-grams. A document's weight is its
target-to-corpus log-likelihood ratio, and the Gumbel top-k trick samples without replacement.
Log values are stored as integer thousandths so that sums do not depend on evaluation order.

Each text is scanned once. Its bucket indices are compressed and checkpointed for the second pass,
which is much cheaper than rescanning. Only bucket counts and one small row per document are shuffled.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import to_wide_decimal
from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import TextFunction, map_texts, iter_text_chunks
from tallyhouse.operators.joins import bloom_lookup_join
from tallyhouse.operators.ordered import (
    with_running_aggregates,
    group_total,
    running_count,
)
from tallyhouse.sources.scratch import checkpointed

# Fixed-point scale: weights and scores are stored in thousandths of a nat.
STEPS_PER_NAT = 1000
# One value per bucket is collected to the driver and broadcast, which takes 32 MB at this limit.
MAX_BUCKETS = 2**22

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_NGRAM_BAG_SCHEMA = "n_words long, n_features long, buckets binary"


@dataclass(frozen=True)
class NgramHashing:
    """Feature hasher that buckets all n-grams of 1 to `max_words` words by CRC-32."""

    max_words: int = 3
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be positive and n_buckets from 1 to {MAX_BUCKETS}"
            )

    def pattern(self) -> regex.Pattern:
        """Compile a regex for the longest space-delimited n-gram, with prefixes as nested groups.

        Overlapping matches may share the leading space. Matching it instead of using a lookbehind
        lets the engine skip from word to word, which halves the scan time.
        """
        ngram_groups = b"(" * self.max_words + b" ".join([rb"[^ ]+)"] * self.max_words)
        return regex.compile(b" " + ngram_groups + rb"(?= )")

    def scan(self, text: bytes, pattern: regex.Pattern) -> tuple[int, np.ndarray]:
        """Return the word count of a UTF-8 text and the bucket index of each n-gram."""
        chunks = (
            b" ".join(chunk.split())
            for chunk in iter_text_chunks(text.translate(_NORMALIZATION_TABLE))
        )
        # Pad so that the last words can also start a match. N-grams containing padding are dropped.
        padded = b" ".join(
            [b"", *filter(None, chunks), *[b"."] * (self.max_words - 1), b""]
        )
        matches = pattern.finditer(padded, overlapped=True, concurrent=False)
        hashes = array(
            "I", map(crc32, chain.from_iterable(map(regex.Match.groups, matches)))
        )
        hash_matrix = np.frombuffer(hashes, np.uint32).reshape(-1, self.max_words)
        valid_hashes = [
            hash_matrix[: max(len(hash_matrix) - n, 0), -1 - n]
            for n in range(self.max_words)
        ]
        return len(hash_matrix), np.concatenate(valid_hashes) % self.n_buckets

    def packed(self, buckets: np.ndarray) -> bytes:
        """Sort, delta-encode and compress bucket indices to about five bits each."""
        deltas = np.sort(buckets).astype(np.min_scalar_type(self.n_buckets))
        deltas[1:] -= deltas[:-1]
        return pa.compress(deltas, "zstd", asbytes=True)

    def unpacked(self, bags: pa.StructArray) -> Iterator[np.ndarray]:
        """Yield the decoded bucket indices of each n-gram bag."""
        delta_dtype = np.min_scalar_type(self.n_buckets)
        for n_features, compressed in zip(
            bags.field("n_features").to_numpy(), bags.field("buckets")
        ):
            deltas = pa.decompress(
                compressed.as_buffer(), n_features * delta_dtype.itemsize, "zstd"
            )
            yield np.frombuffer(deltas, delta_dtype).cumsum(dtype=np.int64)


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    hashing: NgramHashing = NgramHashing(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_features` and log importance `weight` of each document.

    Both inputs must have a `text` column. A word is a sequence of ASCII alphanumeric or non-ASCII
    characters; only A-Z are lowercased. Both models count every n-gram in the untruncated texts
    and apply add-one smoothing to each bucket.

    Null or empty texts have no features and weight 0. Duplicate rows are each counted and
    returned. An empty target gives a uniform model, and an empty `docs` gives an empty result.
    Other columns are ignored.
    """
    bags = checkpointed(
        docs.select(F.col(doc_id).alias("id"), _hash_ngrams(text, hashing))
    )
    corpus_counts = _compute_smoothed_counts(bags, hashing)
    target_counts = _compute_smoothed_counts(
        target.select(_hash_ngrams(text, hashing)), hashing
    )
    ratios = (target_counts * corpus_counts.sum()) / (
        corpus_counts * target_counts.sum()
    )
    log_ratios = np.array(
        [math.floor(STEPS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()]
    )
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("long")
    def compute_weight(bag: pa.Array) -> pa.Array:
        sums = [
            broadcast_log_ratios.value.take(buckets).sum()
            for buckets in hashing.unpacked(bag)
        ]
        return pa.array(sums, pa.int64())

    weights = bags.select("id", "bag.n_words", "bag.n_features", compute_weight("bag"))
    return weights.toDF(doc_id, "n_words", "n_features", "weight")


def sample_by_weight(
    weights: DataFrame,
    fraction: Fraction,
    min_words: int = 20,
    seed: int = 42,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add a Gumbel-perturbed `score` and a `rank` to the output of `compute_importance_weights`.

    Samples `fraction` of the rows with at least `min_words` words, rounded down. `rank` is 1-based
    for sampled rows and null otherwise. Ties are broken by ascending id, nulls first. The noise
    depends only on `seed` and the id, so duplicate rows get consecutive ranks.
    """
    score = F.col("weight") + _gumbel_noise(seed, doc_id)
    scored = checkpointed(
        weights.select(doc_id, "n_words", "n_features", "weight", score)
    )
    scored = scored.toDF("id", "n_words", "n_features", "weight", "score")
    is_eligible = F.col("n_words") >= min_words
    ranked = with_running_aggregates(
        scored.filter(is_eligible).withColumn("descending", -F.col("score")),
        [],
        ["descending", "id"],
        sample_all=True,
        place=running_count(),
        n_eligible=group_total(F.lit(1)),
    )
    rank = to_wide_decimal("place")
    n_eligible = to_wide_decimal("n_eligible")
    is_sampled = rank * fraction.denominator <= n_eligible * fraction.numerator
    return (
        ranked.select(*scored.columns, F.when(is_sampled, F.col("place")).alias("rank"))
        .unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
        .withColumnRenamed("id", doc_id)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: Fraction,
    min_words: int = 20,
    seed: int = 42,
    hashing: NgramHashing = NgramHashing(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Filter `docs` to the ids selected by `sample_by_weight`, shuffling few unselected rows."""
    weights = compute_importance_weights(docs, target, hashing, doc_id, text)
    sampled = sample_by_weight(weights, fraction, min_words, seed, doc_id).filter(
        F.isnotnull("rank")
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = record(id=doc_id).alias("key")
    return unwrap_rows(
        bloom_lookup_join(
            wrap_rows(docs, key=join_key), sampled.select(join_key), "key", "semi"
        )
    )


def _hash_ngrams(text: str, hashing: NgramHashing) -> Column:
    def make_hasher() -> TextFunction:
        pattern = hashing.pattern()

        def hash_texts(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
            for n_words, buckets in (
                hashing.scan(doc_text, pattern) for doc_text in texts
            ):
                yield n_words, len(buckets), hashing.packed(buckets)

        return hash_texts

    return map_texts(text, _NGRAM_BAG_SCHEMA, make_hasher).alias("bag")


def _compute_smoothed_counts(bags: DataFrame, hashing: NgramHashing) -> np.ndarray:
    """Return add-one smoothed bucket counts as doubles. Each task emits one row per used bucket."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(hashing.n_buckets, np.int64)
        for batch in batches:
            for buckets in hashing.unpacked(batch["bag"]):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = bags.select("bag").mapInArrow(count_buckets, "bucket long, n long")
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    counts = np.ones(hashing.n_buckets)
    counts[bucket_ids.to_numpy()] += totals.to_numpy()
    return counts


def _gumbel_noise(seed: int, doc_id: str) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-STEPS_PER_NAT * F.log(-F.log(uniform)))
