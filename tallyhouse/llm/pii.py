"""Detect and redact PII using patterns and a skip-chain conditional random field (CRF).

Patterns detect PII with a fixed format. The CRF detects context-dependent PII and labels each text
jointly, so a name introduced with a cue, as in "Dr. Okafor", is also detected in later mentions
that have no cue.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.crf import CHAIN, SkipChainCrf
from tallyhouse.llm.pii_features import N_FEATURES, GraphBuilder
from tallyhouse.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tallyhouse.llm.tasks import TextFunction, iter_batch_slices, decoded, map_texts
from tallyhouse.llm.training import fit_weights
from tallyhouse.llm.words import Words
from tallyhouse.sources.scratch import checkpointed_with_totals

LEARNED_KINDS = ("name", "username", "secret", "telephone", "address")
KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)
BATCH_BYTES = 2**16
# A word is common if its frequency among the examples' lowercase words is at least
# 1 / COMMON_ONE_IN. This also bounds the number of common words.
COMMON_ONE_IN = 20_000
MIN_COMMON_EXAMPLES = 5

# Label 0 marks non-PII words.
_LABELS = (None, *LEARNED_KINDS)
_LOWER_CASE_WORD = r"(?<= )\p{Ll}{2,20}(?= )"


@dataclass(frozen=True)
class Tagger:
    """Trained CRF weights and a vocabulary of words that are usually lowercase."""

    weights: np.ndarray
    common_words: Sequence[str]

    def field(self) -> SkipChainCrf:
        """Build a CRF initialized with these weights."""
        crf = SkipChainCrf(len(_LABELS), N_FEATURES)
        crf.weights[:] = self.weights
        return crf


def find_lower_case_words(ranks: Mapping[bytes, int]) -> list[str]:
    """Return words that are usually lowercase, based on their ranks in a cased BPE vocabulary.

    Ranks reflect frequency, so these words' capitalized forms rank much later or are absent. This
    holds for "sales" but not "mark" or "grace". Short tokens are mostly subwords and are excluded.
    """
    return [
        token.decode().strip()
        for token, rank in ranks.items()
        if re.fullmatch(rb" [a-z]{4,}", token)
        and ranks.get(token.title(), math.inf) > 2.5 * rank
    ]


def fit_tagger(
    examples: DataFrame,
    extra_common_words: Sequence[str] = (),
    max_examples: int = 20_000,
    n_shards: int = 1,
) -> Tagger:
    """Train a tagger on up to `max_examples` rows of `text` and `spans`, sampled by hash.

    Span kinds outside `LEARNED_KINDS` are ignored. For an unlabelled corpus, use
    `pii_examples.generate_synthetic_examples`. With no examples, only patterns will match.

    A common word is tagged as a name only when preceded by a title. Common words are those that
    often appear in lowercase in the examples, plus `extra_common_words`. See `training.fit_weights`
    for `n_shards`.
    """
    labelled = examples.select("text", "spans").dropna()
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_LOWER_CASE_WORD), 0))
    sample, (n_words,) = checkpointed_with_totals(
        labelled.orderBy(F.xxhash64("text", "spans")).limit(max_examples),
        F.sum(F.size(words)),
    )
    counts = sample.select(F.explode(words).alias("word")).groupBy("word").count()
    is_common = F.col("count") >= max(
        (n_words or 0) / COMMON_ONE_IN, MIN_COMMON_EXAMPLES
    )
    frequent_words = [row.word for row in counts.filter(is_common).collect()]
    common_words = sorted({*frequent_words, *extra_common_words})

    sparse_weights = fit_weights(
        sample, partial(_learn, common_words=common_words), n_shards
    ).toArrow()
    weights = SkipChainCrf(len(_LABELS), N_FEATURES).weights
    weights[sparse_weights["feature"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return Tagger(weights, common_words)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text", output: str = "spans"
) -> DataFrame:
    """Add or replace `output` with the PII spans of each full text, ordered by `KINDS`, then start.

    Each span has a `kind` and code point offsets `start` and `end`. All `find_pattern_spans` matches
    are included, and CRF spans never overlap them. Rows are processed independently with no shuffle.
    Duplicates are kept, empty input gives empty output, and null or empty texts have no spans.
    """
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        output, _map_spans(text, tagger, spans_type, lambda _, spans: spans)
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans share one placeholder. All rows, null texts and other columns are preserved.
    """
    redacted = _map_spans(text, tagger, "string", _redact_spans)
    return docs.withColumn(text, F.when(F.isnotnull(text), redacted))


def _map_spans(
    text: str,
    tagger: Tagger,
    result_type: str,
    transform: Callable[[str, list[Span]], object],
) -> Column:
    def make_processor() -> TextFunction:
        detect = partial(
            _detect_spans, GraphBuilder(tagger.common_words), tagger.field()
        )

        def process_batch(encoded_texts: list[bytes]) -> Iterator:
            texts = list(map(decoded, encoded_texts))
            return map(transform, texts, detect(texts))

        return process_batch

    return map_texts(text, result_type, make_processor)


def _detect_spans(
    builder: GraphBuilder, field: SkipChainCrf, texts: list[str]
) -> list[list[Span]]:
    spans = [list(find_pattern_spans(text)) for text in texts]
    nodes, graph = builder.build(texts, field)
    labels = field.marginals(graph).argmax(axis=0)
    for _, node_slice in _covered_nodes(nodes, spans):
        labels[node_slice] = 0

    is_continuation = np.zeros(len(labels) + 1, bool)
    prev_nodes, next_nodes = graph.edges[CHAIN]
    is_continuation[next_nodes] = labels[prev_nodes] == labels[next_nodes]
    start_nodes = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
    end_nodes = np.flatnonzero((labels > 0) & ~is_continuation[1:])
    for label, start_node, end_node in sorted(
        zip(labels[start_nodes], start_nodes, end_nodes)
    ):
        span = Span(
            _LABELS[label], int(nodes.start[start_node]), int(nodes.end[end_node])
        )
        spans[nodes.text[start_node]].append(span)
    return spans


def _covered_nodes(
    nodes: Words, spans: list[list[Span]]
) -> Iterator[tuple[str, slice]]:
    """Yield each span's kind and the slice of nodes it overlaps, across all texts."""
    starts, ends = (nodes.text << 32 | offsets for offsets in (nodes.start, nodes.end))
    for text_index, text_spans in enumerate(spans):
        for kind, start, end in text_spans:
            start_node = np.searchsorted(ends, text_index << 32 | start, "right")
            yield kind, slice(
                start_node, np.searchsorted(starts, text_index << 32 | end)
            )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _learn(
    shard: pa.Table, *, common_words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    crf = SkipChainCrf(len(_LABELS), N_FEATURES)
    builder, batches = GraphBuilder(common_words), []
    for batch_slice in iter_batch_slices(shard["text"], BATCH_BYTES):
        nodes, graph = builder.build(shard["text"][batch_slice].to_pylist(), crf)
        spans = [
            [Span(**span) for span in text_spans]
            for text_spans in shard["spans"][batch_slice].to_pylist()
        ]
        labels = np.zeros(len(nodes.key), np.int64)
        for kind, node_slice in _covered_nodes(nodes, spans):
            labels[node_slice] = _LABELS.index(kind) if kind in _LABELS else 0
        batches.append((graph, labels))
    crf.fit(batches)
    nonzero_indices = np.flatnonzero(crf.weights)
    return nonzero_indices, crf.weights[nonzero_indices]
