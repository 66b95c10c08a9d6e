"""Test the toxicity model against a reference implementation and held-out labels."""

import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import toxicity
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import FtrlConfig, drop_toxic, fit_toxicity, score_toxicity
from tallyhouse.llm.words import WordScanner
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.literal import literal_frame
from tests.llm.support import make_edge_case_texts, generate_text
from tests.support import assert_rows, get_sample_data_dir, query_duckdb

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    # Synthetic insults: a unigram, a bigram of individually harmless words, and a skip-gram.
    def make_phrase(index):
        toxic = ["GRONK", "sour turnip", f"you {generate_text(index, 1)} fool"]
        return [*toxic, "turnip sour", "sour", "turnip", "you", "fool"][index % 8]

    rows = [
        (
            i,
            f"{generate_text(i, 20)} {make_phrase(i)}, {generate_text(-i, 9)}",
            int(i % 8 < 3),
        )
        for i in range(800)
    ]
    edge_cases = [
        (None, "GRONK", 0),
        (900, None, 0),
        (901, "GRONK", None),
        rows[0],
        (0, "", 0),
    ]
    return literal_frame(spark, rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(examples, examples)


def test_ftrl_matches_reference():
    rng = random.Random(0)
    learner = FtrlConfig(alpha=0.7, beta=0.5, l1=1.5, l2=0.2, epochs=1)
    rows = [rng.sample(range(40), 5) for _ in range(300)]
    labels = [int(0 in row or 1 in row) for row in rows]
    z, n = [0.0] * 40, [0.0] * 40

    def weight(i):
        if abs(z[i]) <= 1.5:
            return 0.0
        return -(z[i] - math.copysign(1.5, z[i])) / (
            (0.5 + math.sqrt(n[i])) / 0.7 + 0.2
        )

    for row, label in zip(rows, labels):
        gradient = 1 / (1 + math.exp(-sum(map(weight, row)))) - label
        for i in row:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.7 * weight(i)
            n[i] += gradient**2
    fitted_weights = learner.fit(list(map(np.array, rows)), np.array(labels), 40)
    np.testing.assert_allclose(fitted_weights, list(map(weight, range(40))), atol=1e-12)


@pytest.mark.parametrize("slab", [1, 1000])
def test_tokenization_is_case_insensitive_and_preserves_offsets(monkeypatch, slab):
    monkeypatch.setattr("tallyhouse.llm.words.SLAB_CHARACTERS", slab)
    texts = ["", "Élan, éLAN 😀 x1", "...", "漢字 élan"]
    words = WordScanner().scan(texts)
    tokens = [
        texts[text_index][start:end] for text_index, start, end in zip(*words[:3])
    ]
    assert tokens == ["Élan", "éLAN", "x1", "漢", "字", "élan"]
    assert (words.key == words.key[0]).tolist() == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert len(WordScanner().scan([]).key) == 0


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(frame, model):
    toxic = [
        "gronk!",
        "a Sour turnip",
        "you utter fool",
        f"{generate_text(1, 100_000)} gronk",
    ]
    clean = ["turnip sour", "you fool", "sour", "turnip", generate_text(2, 100_000)]
    assert_rows(
        drop_toxic(frame(zip(toxic + clean), "text string").coalesce(1), model),
        zip(clean),
    )
    assert len(model.weights) < 30


def test_detects_unseen_stem_variants_unless_far_apart(frame):
    # Synthetic insult whose variants each occur only once.
    def make_variants(index):
        return f"gronk{index}er Gronk{index}ish" if index % 4 == 0 else f"gronk{index}"

    rows = [
        (i, f"{generate_text(i, 30)} {make_variants(i)}", int(i % 4 == 0))
        for i in range(400)
    ]
    train_df = frame(rows, LABELLED_SCHEMA)
    clean = ["gronkly", "gronkly gronkly", f"gronkly {generate_text(1, 2000)} gronkest"]
    docs = frame(zip(["gronkly and GRONKEST", *clean]), "text string").coalesce(1)
    assert_rows(drop_toxic(docs, fit_toxicity(train_df, train_df)), zip(clean))


def test_detects_stem_variants_anywhere_in_long_clean_text(frame):
    # Synthetic insult whose variants each occur only once.
    def make_variants(index):
        return f"gronk{index}er gronk{index}ish" if index % 4 == 0 else f"gronk{index}"

    rows = [
        (i, f"{generate_text(i, 30)} {make_variants(i)}", int(i % 4 == 0))
        for i in range(400)
    ]
    train_df = frame(rows, LABELLED_SCHEMA)
    padding_sizes = [(0, 2000), (399, 2000), (10_000, 10_000), (20_000, 0)]
    toxic = [
        f"{generate_text(1, n_before)} gronkly and gronkest {generate_text(2, n_after)}"
        for n_before, n_after in padding_sizes
    ]
    toxic.append(
        f"gronkly {generate_text(1, 2000)} gronkest {generate_text(2, 2000)} gronkly and gronkest"
    )
    clean = [generate_text(1, 20_000), "gronkly", "gronkest"]
    docs = frame(zip(toxic + clean), "text string").coalesce(1)
    assert_rows(drop_toxic(docs, fit_toxicity(train_df, train_df)), zip(clean))


@pytest.mark.parametrize(
    ("n_common", "settings"), [(100_000, {}), (50, {"max_features": 1})]
)
def test_feature_selection_keeps_rare_insult_over_common_ngrams(
    frame, n_common, settings
):
    # A synthetic insult appears in two texts, while harmless words appear in three toxic texts.
    common = " ".join(f"w{i}" for i in range(n_common))
    texts = (
        [("zib", 1)] * 2 + [(common, 1)] * 3 + [(common, 0)] * 12 + [("fine", 0)] * 43
    )
    train_df = frame([(i, *row) for i, row in enumerate(texts)], LABELLED_SCHEMA)
    docs = frame(zip(["zib", "new"]), "text string")
    scores = dict(
        score_toxicity(docs, fit_toxicity(train_df, train_df, **settings)).collect()
    )
    assert scores["zib"] > scores["new"]


def test_saturated_prefilter_does_not_change_model(examples, model, monkeypatch):
    monkeypatch.setattr(toxicity, "_SIEVE_CELLS", 1)
    np.testing.assert_equal(vars(fit_toxicity(examples, examples)), vars(model))


def test_sharded_training_is_independent_of_partitioning(examples):
    coalesced_model = fit_toxicity(examples.coalesce(1), examples, n_shards=3)
    repartitioned_model = fit_toxicity(
        examples.repartition(5), examples.repartition(3), n_shards=3
    )
    np.testing.assert_equal(vars(coalesced_model), vars(repartitioned_model))
    scored = score_toxicity(
        examples.filter("doc_id BETWEEN 1 AND 799"), coalesced_model
    )
    assert scored.filter((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() < 8


def reference_ngrams(text, passage_words):
    """Return all (word index, feature) pairs for a text of whitespace-separated words."""
    words = text.split()
    features = [(i, (word,)) for i, word in enumerate(words)]
    for gap in (1, 2):
        features += [
            (i, (a, gap, b)) for i, (a, b) in enumerate(zip(words, words[gap:]))
        ]
    window_size = min(
        max(passage_words**2 / len(words), toxicity.PHRASE_WORDS), passage_words
    )
    for stem in {word[:5] for word in words if len(word) >= 5}:
        positions = [i for i, word in enumerate(words) if word.startswith(stem)]
        features += [(i, ("stem", stem)) for i in positions]
        runs = [list(run) for _, run in groupby(positions, words.__getitem__)]
        ends = [b[0] for a, b in zip(runs, runs[1:]) if b[0] - a[-1] < window_size]
        triple_spans = [
            (a[-1], c[0]) for a, c in zip(runs, runs[2:]) if words[a[0]] != words[c[0]]
        ]
        ends += [
            last for first, last in triple_spans if last - first < passage_words / 2
        ]
        features += [(i, ("family", stem)) for i in ends]
    return features


def test_feature_extraction_selection_and_scoring_match_reference(frame, monkeypatch):
    def make_text(n_words, vocabulary=("aaaaa", "aaaaab", "aaaaac", *"defghijk")):
        return " ".join(rng.choices(vocabulary, k=n_words))

    def fit_by_counting(_, rows, labels, n_coordinates):
        updates = np.repeat(np.where(labels, 0.01, -0.003), list(map(len, rows)))
        return np.bincount(np.concatenate(rows), updates, n_coordinates)

    monkeypatch.setattr(toxicity, "PASSAGE_WORDS", 20)
    monkeypatch.setattr(FtrlConfig, "fit", fit_by_counting)
    rng = random.Random(0)
    rows = [
        (i, make_text(12) if i < 60 else make_text(9, "dddddefgz"), int(i < 60))
        for i in range(240)
    ]
    bags = [{ngram for _, ngram in reference_ngrams(row[1], 20)} for row in rows]
    toxic, clean = (
        Counter(g for bag in subset for g in bag) for subset in (bags[:60], bags[60:])
    )

    def log_likelihood_ratio(t, c):
        return sum(
            n * math.log(n / (t + c) / prior)
            for n, prior in ((t, 0.25), (c, 0.75))
            if n
        )

    selected = [
        ngram
        for ngram, n in toxic.items()
        if n >= 2 and log_likelihood_ratio(n, clean[ngram]) >= 4
    ]
    weights = {ngram: 0.01 * toxic[ngram] - 0.003 * clean[ngram] for ngram in selected}

    def score(text):
        ngrams = reference_ngrams(text, 20)
        starts = range(max(len(text.split()) - 19, 1))
        passages = [
            {ngram for i, ngram in ngrams if start <= i < start + 20}
            for start in starts
        ]
        max_score = max(
            sum(weights.get(ngram, 0) for ngram in passage) for passage in passages
        )
        return 1 / (1 + math.exp(-(0.01 * 60 - 0.003 * 180 + max_score)))

    train_df = frame(rows, LABELLED_SCHEMA)
    texts = [make_text(n_words) for n_words in range(1, 120, 2)]
    scored = score_toxicity(
        frame(zip(texts), "text string"), fit_toxicity(train_df, train_df)
    )
    assert min(weights.values()) < 0 < weights["family", "aaaaa"]
    assert_rows(scored, zip(texts, map(score, texts)))


def test_handles_edge_case_rows(frame, model):
    docs = frame(
        [(*row, "old") for row in make_edge_case_texts()],
        "doc_id long, text string, score string",
    )
    scored = score_toxicity(docs, model).collect()
    assert [row[:2] for row in scored] == make_edge_case_texts()
    assert all(0 < row.score < 0.5 for row in scored)
    assert (
        scored[0].score
        == scored[1].score
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    assert score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [0] * 5, [1] * 5])
def test_empty_or_single_class_training_data(frame, labels):
    docs = frame(
        [(i, "same text", label) for i, label in enumerate(labels)], LABELLED_SCHEMA
    )
    (row,) = score_toxicity(
        frame([("new",)], "text string"), fit_toxicity(docs, docs)
    ).collect()
    assert (row.score >= 0.5) == any(labels)


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = dict(query_duckdb(data_dir, "SELECT doc_id, toxic FROM labels"))
    held_out = toxicity_scores(spark, data_dir).filter("held_out").collect()
    toxic = [row.predicted for row in held_out if labels.get(row.doc_id) == 1]
    clean = [row.predicted for row in held_out if labels.get(row.doc_id) == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.01


def test_long_document_recall_and_false_positive_rate(spark, frame):
    data_dir = get_sample_data_dir("sf0.1")
    rng = random.Random(0)
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~is_held_out))
    held_out = sorted(
        docs.join(labels, "doc_id")
        .filter(is_held_out)
        .select("toxic", "text")
        .collect()
    )
    clean, toxic = (
        [text for label, text in held_out if label == target] for target in (0, 1)
    )

    def make_clean_text(n_words):
        return " ".join(" ".join(rng.sample(clean, n_words // 200)).split()[:n_words])

    rows = [(0, make_clean_text(20_000)) for _ in range(100)]
    rows += [
        (1, f"{make_clean_text(2500)} {text} {make_clean_text(2500)}") for text in toxic
    ]
    retained_labels = (
        drop_toxic(frame(rows, "toxic int, text string"), model)
        .select("toxic")
        .collect()
    )
    assert retained_labels.count((0,)) >= 98 and retained_labels.count(
        (1,)
    ) < 0.15 * len(toxic)
