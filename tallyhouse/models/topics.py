"""Topic modelling of reviews with latent Dirichlet allocation (LDA).

The model is a table with one row per word, fitted by expectation maximisation (EM) over all
documents. Each iteration joins every block of documents to the model rows for its words, computes
expected topic counts, and aggregates them by word. No machine ever holds the whole vocabulary.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import hashed_uniform, sum_or_zero
from tallyhouse.functions.text import words
from tallyhouse.models.training import has_settled
from tallyhouse.operators.joins import (
    join_group_values,
    broadcast_if_small,
    broadcast_if_fits,
)
from tallyhouse.operators.ranking import top_k
from tallyhouse.session import shuffle_partitions
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_deduplicated
from tallyhouse.sources.scratch import (
    cached,
    checkpointed,
    checkpointed_with_totals,
    resolve_output_dir,
)

# Minimum document frequency. Rarer words carry too little co-occurrence information.
MIN_TEXTS_PER_WORD = 3
# Downweight stop words: a word in a fraction s of documents is weighted by (1 - s) to this power.
COMMON_WORD_DAMPING = 10
# A single initialisation often merges two topics, so several random starts are fitted together.
N_STARTS = 3
PRIOR_COUNT = 0.1
# A document's topic mixture has converged when no proportion changes by more than this. A looser
# tolerance is enough during fitting, while the topics themselves are still changing.
MIXTURE_TOLERANCE = 1e-7
FITTING_MIXTURE_TOLERANCE = 0.003
# Fitting stops when an iteration improves the per-word log-likelihood by less than this.
TOLERANCE = 0.004
# Larger blocks let more (document, word) entries reuse each model row.
ENTRIES_PER_BLOCK = 2**18
# Documents of similar length are updated together, in batches that fit the CPU cache.
ENTRIES_PER_BATCH = 2**14

# One row per block. Each document has `sizes` consecutive entries: a `words` index and a weight.
_BLOCK_SCHEMA = """
    block long, texts array<long>, sizes array<long>, places array<int>, weights array<double>,
    words array<string>, totals array<double>"""

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def discover_topics(
    df: DataFrame,
    id_col: str,
    text_col: str,
    n_topics: int,
    n_top_words: int = 10,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit a topic model using the words that occur in at least `MIN_TEXTS_PER_WORD` documents.

    Returns the topics (`topic_no`, `leading_words`, `word_weights`) and, for each document with any
    words, its `id_col`, dominant `topic_no` and `topic_shares`, which sum to 1. A document with no
    in-vocabulary words gets a uniform mixture and a null `topic_no`.
    """
    tokenized = df.select(
        F.col(id_col).cast("long").alias("text"), words(text_col).alias("words")
    )
    docs, (n_docs,) = checkpointed_with_totals(
        tokenized.filter(F.size("words") > 0), F.count("*")
    )
    word_totals = F.inline(F.arrays_zip("words", "totals")).alias("word", "total")
    # Pack and partition the documents once so that each iteration shuffles only the model.
    with (
        cached(_build_word_blocks(docs, n_docs)) as blocks,
        cached(blocks.select("block", word_totals)) as block_words,
    ):
        model = _fit_topic_model(blocks, block_words, n_topics, seed)
        schema = "text long, shares array<double>"
        mixtures = checkpointed(
            _apply_per_block(blocks, block_words, model, _infer_block_mixtures, schema)
        )

    shares = F.col("shares")
    return _describe_topics(model, n_top_words), docs.join(
        mixtures, "text", "left"
    ).select(
        F.col("text").alias(id_col),
        F.array_position(shares, F.array_max(shares)).cast("int").alias("topic_no"),
        F.coalesce(shares, F.array_repeat(F.lit(1 / n_topics), n_topics)).alias(
            "topic_shares"
        ),
    )


def _build_word_blocks(docs: DataFrame, n_docs: int) -> DataFrame:
    """Weight each document's in-vocabulary words, then pack and partition them by `block`."""
    counts = (
        docs.select("text", F.explode("words").alias("word"))
        .groupBy("text", "word")
        .count()
    )
    counts, (n_entries,) = checkpointed_with_totals(counts, F.count("*"))
    doc_freqs = counts.groupBy("word").agg(F.count("*").alias("n_texts"))
    vocabulary = broadcast_if_small(
        doc_freqs.filter(F.col("n_texts") >= MIN_TEXTS_PER_WORD)
    )
    weight = (1 + F.log("count")) * (
        1 - F.col("n_texts") / (n_docs + 1)
    ) ** COMMON_WORD_DAMPING
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, math.ceil(n_entries / ENTRIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("text"), n_blocks).alias("block")
    return (
        join_group_values(counts, vocabulary, ["word"])
        .select(block, "text", "word", weight.alias("weight"))
        .groupBy("block")
        .applyInArrow(_pack_block, _BLOCK_SCHEMA)
        .repartition(shuffle_partitions(docs.sparkSession), "block")
    )


def _pack_block(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("text")
    doc_ids, sizes = np.unique(entries["text"].to_numpy(), return_counts=True)
    vocabulary = pc.unique(entries["word"])
    weights = entries["weight"].to_numpy()
    word_indices = pc.index_in(entries["word"], vocabulary).to_numpy()
    arrays = {
        "texts": doc_ids,
        "sizes": sizes,
        "places": word_indices,
        "weights": weights,
        "words": vocabulary,
        "totals": np.bincount(word_indices, weights),
    }
    lists = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    return pa.table({"block": entries["block"][:1], **lists})


def _fit_topic_model(
    blocks: DataFrame, block_words: DataFrame, n_topics: int, seed: int
) -> DataFrame:
    """Return each `word` with its per-topic probabilities (`shares`) from the best of `N_STARTS`.

    A word's `sums` hold its expected count per start and topic, then each start's log-likelihood.
    """
    width = N_STARTS * n_topics
    sums_agg = F.array(
        *[sum_or_zero(F.col("sums")[i]) for i in range(width + N_STARTS)]
    )
    aggregates = F.count("*"), F.sum(F.octet_length("word") + 8 * width), sums_agg

    def random_count(index: Column) -> Column:
        return (
            -F.log(hashed_uniform(F.lit(seed), index, "word"))
            * F.col("total")
            / n_topics
        )

    initial = F.transform(F.sequence(F.lit(1), F.lit(width)), random_count)
    counts = block_words.groupBy("word").agg(F.sum("total").alias("total"))
    counts = counts.select(
        "word", F.concat(initial, F.lit([-math.inf] * N_STARTS)).alias("sums")
    )
    history = []
    while True:
        counts, (n_words, n_bytes, sums) = checkpointed_with_totals(counts, *aggregates)
        totals = F.lit([total + PRIOR_COUNT * n_words for total in sums[:width]])
        word_probs = F.zip_with(
            F.slice("sums", 1, width),
            totals,
            lambda n, total: (n + PRIOR_COUNT) / total,
        )
        history.append(max(sums[width:]) * N_STARTS / (sum(sums[:width]) or 1))
        if n_words == 0 or has_settled(history, TOLERANCE):
            best_offset = int(np.argmax(sums[width:])) * n_topics + 1
            return counts.select(
                "word", F.slice(word_probs, best_offset, n_topics).alias("shares")
            )
        model = broadcast_if_fits(
            counts.select("word", word_probs.alias("shares")), n_bytes
        )
        partial_sums = _apply_per_block(
            blocks, block_words, model, _sums, "word string, sums array<double>"
        )
        counts = partial_sums.groupBy("word").agg(sums_agg.alias("sums"))


def _apply_per_block(
    blocks: DataFrame,
    block_words: DataFrame,
    model: DataFrame,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup each block with the model rows for its words and apply `func`."""
    model_rows = join_group_values(
        block_words.select(F.col("block").alias("own_block"), "word"), model, ["word"]
    )
    return (
        blocks.groupBy("block")
        .cogroup(model_rows.groupBy("own_block"))
        .applyInArrow(func, schema)
    )


def _sums(packed: pa.Table, model: pa.Table) -> pa.Table:
    block = _TextBlock(packed, model, N_STARTS, FITTING_MIXTURE_TOLERANCE)
    counts, log_likelihoods = [], []
    for start in range(N_STARTS):
        word_probs = block.shares[:, start].T
        mixtures = np.repeat(block.mixes[:, start].T, block.sizes, axis=1)
        likelihood = sum(
            prob.take(block.places) * mix for prob, mix in zip(word_probs, mixtures)
        )
        mixtures *= block.weights / likelihood
        counts += [
            prob * np.bincount(block.places, mix)
            for prob, mix in zip(word_probs, mixtures)
        ]
        log_likelihoods.append(
            np.bincount(block.places, block.weights * np.log(likelihood))
        )
    return pa.table(
        {
            "word": model["word"],
            "sums": _to_list_array(np.column_stack(counts + log_likelihoods)),
        }
    )


def _infer_block_mixtures(packed: pa.Table, model: pa.Table) -> pa.Table:
    mixtures = _TextBlock(packed, model, 1, MIXTURE_TOLERANCE).mixes[:, 0]
    return pa.table(
        {"text": pc.list_flatten(packed["texts"]), "shares": _to_list_array(mixtures)}
    )


class _TextBlock:
    """An unpacked block with its topic mixtures. `shares` and `mixes` are (..., start, topic)."""

    def __init__(
        self, packed: pa.Table, model: pa.Table, n_starts: int, tolerance: float
    ):
        self.sizes, local_indices, self.weights = (
            pc.list_flatten(packed[name]).to_numpy()
            for name in ("sizes", "places", "weights")
        )
        model_indices = pc.index_in(pc.list_flatten(packed["words"]), model["word"])
        self.places = model_indices.to_numpy().astype(np.intp)[local_indices]
        self.shares = (
            pc.list_flatten(model["shares"])
            .to_numpy()
            .reshape(len(model), n_starts, -1)
        )
        self.mixes = infer_topic_mixtures(
            self.shares, self.weights, self.sizes, tolerance, self.places
        )


def infer_topic_mixtures(
    word_probs: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
    tolerance: float,
    word_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Infer each document's topic mixture from its `sizes` consecutive `word_probs` and `weights`.

    If given, `word_indices` maps each entry to a row of `word_probs`, so rows need not be repeated.
    """
    mixtures = np.empty((len(sizes), *word_probs.shape[1:]))
    offsets = np.cumsum(sizes) - sizes
    for doc_indices, width in _batch_by_size(sizes):
        # Pad shorter documents with their first word at zero weight.
        is_word = np.arange(width) < sizes[doc_indices, None]
        entries = offsets[doc_indices, None] + np.arange(width) * is_word
        batch_probs = word_probs[
            entries if word_indices is None else word_indices[entries]
        ].swapaxes(1, 2)
        mixtures[doc_indices] = _infer_batch_mixtures(
            batch_probs, weights.ravel()[entries] * is_word, tolerance
        )
    return mixtures


def _batch_by_size(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield batches of document indices with their size rounded up to two significant bits."""
    unit = 2 ** np.maximum(np.frexp(sizes)[1] - 2, 0)
    widths = sizes + -sizes % unit
    for width in np.unique(widths):
        doc_indices = np.flatnonzero(widths == width)
        batch_size = math.ceil(ENTRIES_PER_BATCH / width)
        for offset in range(0, len(doc_indices), batch_size):
            yield doc_indices[offset : offset + batch_size], width


def _infer_batch_mixtures(
    word_probs: np.ndarray, weights: np.ndarray, tolerance: float
) -> np.ndarray:
    """Infer topic mixtures for a batch whose `word_probs` has axes (document, start, word, topic).

    Each mixture is recorded as soon as it converges, so it is independent of the rest of the batch.
    """
    n_docs, n_starts, _, n_topics = word_probs.shape
    mixtures = np.full((n_docs, n_starts, n_topics), 1 / n_topics)
    result, doc_indices, active = (
        mixtures.copy(),
        np.arange(n_docs),
        np.ones(n_docs, bool),
    )
    while len(doc_indices):
        ratios = weights[:, None, None] / (word_probs @ mixtures[..., None]).swapaxes(
            2, 3
        )
        updated = mixtures * (ratios @ word_probs)[:, :, 0] + PRIOR_COUNT
        updated /= updated.sum(axis=2, keepdims=True)
        above_tolerance = np.abs(updated - mixtures).max(axis=(1, 2)) > tolerance
        newly_converged = active & ~above_tolerance
        result[doc_indices[newly_converged]] = updated[newly_converged]
        mixtures, active = updated, active & above_tolerance
        # Dropping documents copies the batch, so wait until a quarter of them have converged.
        if np.count_nonzero(active) <= 0.75 * len(doc_indices):
            batch = word_probs, weights, mixtures, doc_indices, active
            word_probs, weights, mixtures, doc_indices, active = [
                arr[active] for arr in batch
            ]
    return result


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _describe_topics(model: DataFrame, n_top_words: int) -> DataFrame:
    weights = model.select("word", F.posexplode("shares").alias("index", "weight"))
    top_words = top_k(
        weights, ["index"], [F.desc("weight"), F.asc("word")], n_top_words
    )
    ranked = F.sort_array(F.collect_list(F.struct("rank_no", "word", "weight")))
    return top_words.groupBy((F.col("index") + 1).alias("topic_no")).agg(
        ranked["word"].alias("leading_words"), ranked["weight"].alias("word_weights")
    )


def review_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_topics: int = 12
) -> DataFrame:
    """Fit a topic model to the reviews and return each review's topic mixture.

    Each row has the review's topic proportions and the top words of its dominant topic. All topics
    are saved with their word weights to the `topics` table.
    """
    reviews = read_deduplicated(spark, data_dir, "reviews", "review_text")
    topics, mixtures = discover_topics(reviews, "review_id", "review_text", n_topics)
    topics = save_table(
        topics, f"{resolve_output_dir(spark, out_dir, 'review_topics')}/topics"
    )
    enriched = mixtures.join(F.broadcast(topics), "topic_no", "left")
    return enriched.select(*mixtures.columns, "leading_words")
