"""Toxicity scoring with a sparse logistic regression model trained by FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Per-coordinate learning rates let it learn a rare insult from a few examples while the weights of
common words converge, and the L1 penalty leaves most weights at exactly zero.

Features are binary indicators for unigrams, bigrams and one-word skip-grams. They are identified by
64-bit hashes, so collisions are negligible even in very long non-toxic texts. A text's score is the
maximum over all its passages (sliding windows of words): one abusive sentence in a long text counts
in full, while weak signals scattered across it do not accumulate.

Abusive words also have inflections and compounds that are each too rare to learn individually. Each
stem is therefore a feature too, with a second feature for when different nearby words share it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import deduplicate_rows
from tallyhouse.llm.tasks import TextFunction, decoded, map_texts
from tallyhouse.llm.training import fit_weights
from tallyhouse.llm.words import Words, WordScanner, mix_hash64
from tallyhouse.sources.scratch import checkpointed_with_totals

# Word offsets for each feature type: unigram, bigram and skip-gram.
GRAM_OFFSETS = ((0,), (0, 1), (0, 2))
STEM_CHARACTERS = 5
PASSAGE_WORDS = 400
PHRASE_WORDS = 5
# Minimum log-likelihood ratio for feature selection: an n-gram's counts must be e^4 times likelier
# under its own toxic rate than under the overall rate. The millions of others would only overfit.
MIN_EVIDENCE = 4.0
MIN_TOXIC_EXAMPLES = 2

_INTERCEPT = -1
_BLOOM_FILTER_SIZE = 2**21
_SIEVE_CELLS = 2**20

# Takes n-gram hashes and returns the indices of the selected ones, with a value for each.
_GramSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is alpha / (beta + gradient norm)."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, rows: list[np.ndarray], labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Fit and return the weights. Each row lists the indices of its active binary features."""
        z = np.zeros(n_features)
        norms = np.zeros(n_features)
        for _ in range(self.epochs):
            for row, label in zip(rows, labels):
                norm = norms[row]
                weights = self._weights(z[row], norm)
                gradient = _sigmoid(weights.sum()) - label
                norms[row] = updated_norm = np.hypot(norm, gradient)
                z[row] += gradient - (updated_norm - norm) / self.alpha * weights
        return self._weights(z, norms)

    def _weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.copysign(np.maximum(np.abs(z) - self.l1, 0), -z)
        return soft_thresholded / ((self.beta + norm) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """The model's non-zero weights, sorted by n-gram hash, and its intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 50_000,
    max_features: int = 2**22,
    n_shards: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the full text of the documents labeled 1 or 0 in `labels`.

    At most `max_examples` labeled ids are sampled by hash. Features are the n-grams from toxic
    examples whose association with either label reaches `MIN_EVIDENCE`. They are broadcast, so only
    the top `max_features` by log-likelihood ratio are kept (32 MB by default). One model is trained
    on all examples unless `n_shards` is above 1, in which case per-shard models are averaged.

    Null ids and null labels are ignored, and an id with conflicting labels is treated as toxic.
    Duplicate rows count once, and null text is treated as empty. Without any toxic examples, the
    model classifies nothing as toxic.
    """
    sampled_labels_df = (
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("boolean").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labeled_df = (
        docs.select(doc_id, text)
        .toDF("id", "text")
        .join(F.broadcast(sampled_labels_df), "id")
    )
    examples_df, (toxic_rate,) = checkpointed_with_totals(
        deduplicate_rows(labeled_df.withColumn("digest", F.xxhash64("text"))),
        F.avg(F.col("label").cast("int")),
    )
    if not toxic_rate:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -math.inf)

    grams = _select_informative_grams(examples_df, toxic_rate, max_features)
    features = F.array_prepend(
        _lookup_gram_indices(docs.sparkSession, grams), _INTERCEPT
    )
    training_df = examples_df.select("id", "label", features.alias("features"))
    train_fn = partial(_learn, learner=learner)
    weights_df = fit_weights(training_df, train_fn, n_shards)
    indices, weights = (
        column.to_numpy() for column in weights_df.toArrow().sort_by("feature").columns
    )
    is_gram = indices != _INTERCEPT
    return ToxicityModel(
        grams[indices[is_gram]], weights[is_gram], float(weights[~is_gram].sum())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add each text's toxicity probability as `output`, replacing any column with that name.

    The score is the maximum over all windows of `PASSAGE_WORDS` consecutive words. Rows are scored
    independently, so there is no shuffle, duplicates are preserved and empty input produces empty
    output. A null or empty text is scored from the intercept alone.
    """
    return docs.withColumn(output, _probability(docs.sparkSession, model, text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, unchanged."""
    return docs.filter(_probability(docs.sparkSession, model, text) < threshold)


def _build_bloom_filter(examples_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the n-grams found in at least `MIN_TOXIC_EXAMPLES` toxic texts.

    Each n-gram sets two bits in one cell. The filter only avoids shuffling n-grams that cannot be
    selected, and has no false negatives even when saturated.
    """
    bitmask_sql = (
        "shiftleft(1L, int(gram >> 58 & 63)) | shiftleft(1L, int(gram >> 52 & 63))"
    )
    cells = (
        examples_df.filter("label")
        .select(
            F.explode(_extract_candidate_grams(examples_df.sparkSession, None)).alias(
                "gram"
            )
        )
        .groupBy("gram")
        .count()
        .filter(F.col("count") >= MIN_TOXIC_EXAMPLES)
        .groupBy(F.pmod("gram", _SIEVE_CELLS).alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_SIEVE_CELLS, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter


def _extract_candidate_grams(spark: SparkSession, sieve: np.ndarray | None) -> Column:
    """Return the distinct n-grams in `text` that pass the Bloom filter `sieve` (all if it is None)."""
    broadcast_filter = spark.sparkContext.broadcast(sieve)

    def setup() -> TextFunction:
        scanner = WordScanner(STEM_CHARACTERS)
        bloom_filter = broadcast_filter.value

        def filter_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if bloom_filter is None:
                return np.arange(len(grams)), grams
            cell = bloom_filter.take(grams & (len(bloom_filter) - 1))
            indices = np.flatnonzero(
                (cell >> (grams >> 58 & 63)) & (cell >> (grams >> 52 & 63)) & 1
            )
            return indices, grams[indices]

        return lambda texts: (
            _sorted_unique(matches.values)
            for matches in _match_grams(scanner, filter_grams, texts)
        )

    return map_texts("text", "array<bigint>", setup)


def _select_informative_grams(
    examples_df: DataFrame, toxic_rate: float, limit: int
) -> np.ndarray:
    """Return up to `limit` top n-grams whose log-likelihood ratio reaches `MIN_EVIDENCE`, in hash order."""

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            observed * F.log(F.try_divide(observed, F.col("n") * expected_rate))
        )

    candidates = _extract_candidate_grams(
        examples_df.sparkSession, _build_bloom_filter(examples_df)
    )
    counts_df = (
        examples_df.select("label", F.explode(candidates).alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("n"), F.count_if("label").alias("n_toxic"))
    )
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n") - F.col("n_toxic")
    llr = llr_term(n_toxic, toxic_rate) + llr_term(n_clean, 1 - toxic_rate)
    selected_df, (n_selected,) = checkpointed_with_totals(
        counts_df.filter((n_toxic >= MIN_TOXIC_EXAMPLES) & (llr >= MIN_EVIDENCE)),
        F.count("*"),
    )
    if n_selected > limit:
        selected_df = selected_df.orderBy(llr.desc(), "gram").limit(limit)
    return np.sort(selected_df.select("gram").toArrow()["gram"].to_numpy())


def _learn(shard: pa.Table, *, learner: FtrlConfig) -> tuple[np.ndarray, np.ndarray]:
    features, local_indices = np.unique(
        pc.list_flatten(shard["features"]), return_inverse=True
    )
    rows = np.split(
        local_indices, np.cumsum(pc.list_value_length(shard["features"]))[:-1]
    )
    weights = learner.fit(rows, shard["label"].to_numpy(), len(features))
    return features[weights != 0].astype(np.int64), weights[weights != 0]


def _lookup_gram_indices(spark: SparkSession, grams: np.ndarray) -> Column:
    """Return the indices into the sorted `grams` array of the n-grams present in `text`."""
    broadcast_grams = spark.sparkContext.broadcast(grams)

    def setup() -> TextFunction:
        matcher = _build_gram_matcher(broadcast_grams.value)
        return lambda texts: (
            _sorted_unique(matches.values).astype(np.int32)
            for matches in matcher(texts)
        )

    return map_texts("text", "array<int>", setup)


def _probability(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    broadcast_model = spark.sparkContext.broadcast(
        (model.grams, model.weights, model.intercept)
    )

    def setup() -> TextFunction:
        grams, weights, intercept = broadcast_model.value
        matcher = _build_gram_matcher(grams)
        return lambda texts: (
            _sigmoid(intercept + matches.worst(weights)) for matches in matcher(texts)
        )

    return map_texts(text, "double", setup)


class _GramMatches(NamedTuple):
    """The n-grams matched in one text, with the word position and value of each."""

    n_words: int
    places: np.ndarray
    values: np.ndarray

    def worst(self, weights: np.ndarray) -> float:
        """Return the maximum sum of `weights` over the distinct n-grams in any one passage."""
        if self.n_words <= PASSAGE_WORDS or len(self.values) == 0:
            return weights[_sorted_unique(self.values)].sum()
        order = np.lexsort((self.places, self.values))
        gram_ids = self.values[order]
        starts = self.places[order]
        # An n-gram counts for windows ending at or after its position, until it expires or recurs.
        ends = starts + PASSAGE_WORDS
        np.minimum(
            ends[:-1], starts[1:], out=ends[:-1], where=gram_ids[1:] == gram_ids[:-1]
        )
        deltas = np.bincount(
            np.r_[starts, ends], np.r_[weights[gram_ids], -weights[gram_ids]]
        )
        return deltas.cumsum()[PASSAGE_WORDS - 1 : self.n_words].max()


def _build_gram_matcher(
    vocab: np.ndarray,
) -> Callable[[list[bytes]], Iterator[_GramMatches]]:
    # Most n-grams are out of vocabulary; a small Bloom filter rejects them before the binary search.
    bloom_filter = np.zeros(_BLOOM_FILTER_SIZE, bool)
    bloom_filter[vocab & (_BLOOM_FILTER_SIZE - 1)] = True

    def lookup_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(bloom_filter.take(grams & (_BLOOM_FILTER_SIZE - 1)))
        vocab_indices = np.searchsorted(vocab, grams[candidates], "right") - 1
        is_match = vocab[vocab_indices] == grams[candidates]
        return candidates[is_match], vocab_indices[is_match]

    return partial(_match_grams, WordScanner(STEM_CHARACTERS), lookup_grams)


def _match_grams(
    scanner: WordScanner, choose: _GramSelector, texts: list[bytes]
) -> Iterator[_GramMatches]:
    words = scanner.scan(list(map(decoded, texts)))
    text_offsets = np.searchsorted(words.text, np.arange(len(texts) + 1))
    matches_by_type = []
    for positions, grams in _hash_grams(words, np.diff(text_offsets)):
        selected, values = choose(grams)
        matches = np.stack([positions[selected], values])
        matches_by_type.append(
            [
                matches[:, a:b]
                for a, b in pairwise(np.searchsorted(matches[0], text_offsets))
            ]
        )
    for (start, end), parts in zip(pairwise(text_offsets), zip(*matches_by_type)):
        positions, values = np.concatenate(parts, axis=1)
        yield _GramMatches(end - start, positions - start, values)


def _hash_grams(
    words: Words, text_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the n-grams' starting word indices (ascending) and hashes."""
    for offsets in GRAM_OFFSETS:
        n = max(len(words.key) - offsets[-1], 0)
        hashes = words.key[:n]
        for offset in offsets[1:]:
            hashes = mix_hash64(hashes + offset) + words.key[offset:][:n]
        within_text = np.flatnonzero(words.text[:n] == words.text[offsets[-1] :])
        yield within_text, hashes[within_text].view(np.int64)
    stemmed_indices = np.flatnonzero(words.end - words.start >= STEM_CHARACTERS)
    for feature_type, indices in enumerate(
        [stemmed_indices, _find_stem_families(words, stemmed_indices, text_lengths)]
    ):
        yield indices, mix_hash64(words.stem[indices] + feature_type).view(np.int64)


def _find_stem_families(
    words: Words, stemmed_indices: np.ndarray, text_lengths: np.ndarray
) -> np.ndarray:
    """Return the sorted subset of `stemmed_indices` whose words complete a stem family.

    A family is three successive distinct forms of a stem within half a passage, or two within a
    passage. Two forms are n times as likely to co-occur by chance in a text of n passages, so in
    that case they must be n times as close, or within one phrase.
    """
    order = stemmed_indices[np.argsort(words.stem[stemmed_indices], kind="stable")]
    stem = words.stem[order]
    text = words.text[order]
    key = words.key[order]
    same_stem = (stem[1:] == stem[:-1]) & (text[1:] == text[:-1])
    # Positions in the sorted order where the word form changes within the same stem and text.
    changes = np.flatnonzero(same_stem & (key[1:] != key[:-1]))
    prev_pos = order[changes]
    next_pos = order[changes + 1]
    max_distance = np.clip(
        PASSAGE_WORDS**2 / text_lengths[text[changes]], PHRASE_WORDS, PASSAGE_WORDS
    )
    completes_family = next_pos - prev_pos < max_distance
    same_group = (stem[changes[1:]] == stem[changes[:-1]]) & (
        text[changes[1:]] == text[changes[:-1]]
    )
    is_third_form = same_group & (words.key[next_pos[1:]] != words.key[prev_pos[:-1]])
    completes_family[1:] |= is_third_form & (
        next_pos[1:] - prev_pos[:-1] < PASSAGE_WORDS / 2
    )
    return np.sort(next_pos[completes_family])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _sigmoid(logit: float) -> float:
    return 0.5 + 0.5 * math.tanh(logit / 2)
