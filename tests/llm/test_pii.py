"""Test regex- and CRF-based PII detection. All names and numbers here are fictitious."""

import hashlib
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm.crf import Graph, SkipChainCrf
from tallyhouse.llm.pii import find_personal_data, fit_tagger, redact_personal_data
from tallyhouse.llm.pii_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from tallyhouse.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tallyhouse.llm.queries import fit_corpus_tagger, personal_data
from tallyhouse.sources.catalog import read_table
from tests.llm.support import make_edge_case_texts, generate_text
from tests.support import assert_rows, get_final_plan, query_duckdb


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        reversed_digits = extract_digits(match)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * d - 9 * (d > 4) for d in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    formats = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, formats)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_corpus_tagger(read_table(spark, sample_dir, "documents"))


def redact_texts(frame, weights, *texts):
    docs = frame(zip(texts), "text string").coalesce(1)
    return [row.text for row in redact_personal_data(docs, weights).collect()]


def test_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"0129 .-+(@a_é😀",
        "255.",
        "256.",
        "0001.",
        "1.2.",
        "a@b.c",
        "4111 1111 1111 1111",
    ]
    kinds = set()
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert list(find_pattern_spans(text)) == reference_pii_spans(text), text
        kinds.update(kind for kind, _, _ in reference_pii_spans(text))
    assert kinds == set(PATTERN_KINDS)


@pytest.mark.parametrize("part", ["1", "a", "a.", "a@", "1 ", "+1", "("])
def test_repetitive_input_avoids_quadratic_time(part):
    start = time.process_time()
    list(find_pattern_spans("@ +1" + part * 300_000 + ".1.1.1"))
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    ("chain", "tolerance"), [([0, 2, 3], 1e-5), ([0, 1, 2, 3], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    chain, tolerance
):
    crf = SkipChainCrf(n_labels=3, n_features=5)
    crf.weights[:] = np.random.default_rng(0).normal(0, 0.6, len(crf.weights))
    edges = [(np.array(chain), np.array(chain) + 1), (np.array([0]), np.array([4]))]
    graph = Graph(np.arange(5)[None], edges)

    def count_features(labels):
        counts = SkipChainCrf(3, 5)
        np.add.at(counts.unary, (labels, np.arange(5)), 1)
        for edge_type, (src, dst) in enumerate(edges):
            np.add.at(counts.pairwise[edge_type], (labels[src], labels[dst]), 1)
        return counts.weights

    labellings = np.array(list(product(range(3), repeat=5)))
    all_counts = np.array(list(map(count_features, labellings)))
    expected = np.average(all_counts, axis=0, weights=np.exp(all_counts @ crf.weights))
    np.testing.assert_allclose(
        crf.marginals(graph).ravel(), expected[:15], atol=tolerance
    )
    gradient = crf.gradient(graph, labellings[100])
    np.testing.assert_allclose(gradient, all_counts[100] - expected, atol=tolerance)


def test_labels_propagate_to_distant_mentions_within_document_only(frame, weights):
    filler = generate_text(0, 60_000)
    mentions = "In Lagos, Okafor wrote again. Then OKAFOR left."
    assert redact_texts(
        frame, weights, f"We met Dr. Amara Okafor. {filler}\n{mentions}", mentions
    ) == [
        f"We met Dr. [NAME]. {filler}\nIn Lagos, [NAME] wrote again. Then [NAME] left.",
        mentions,
    ]


def test_messages_propagate_along_strongly_coupled_chain():
    crf = SkipChainCrf(n_labels=2, n_features=2)
    chain = np.arange(19)
    crf.unary[1, 1], crf.pairwise[0] = 5, -12 * (1 - np.eye(2))
    graph = Graph(
        np.eye(1, 20, dtype=int), [(chain, chain + 1), (chain[:0], chain[:0])]
    )
    assert crf.marginals(graph)[1].min() > 0.99


@pytest.mark.parametrize("n_repeats", [1, 12, 50, 5000])
def test_single_context_cue_labels_all_mentions(frame, weights, n_repeats):
    mentions = " Then Okafor left. Please call Okafor." * n_repeats
    texts_with_cue = [
        f"{prefix}{mentions}"
        for prefix in ("Customer Okafor left.", "Dear Okafor, hi.")
    ]
    texts_with_cue.append(f"{mentions} That was Dr. Amara Okafor")
    expected = [
        text.replace("Amara ", "").replace("Okafor", "[NAME]")
        for text in texts_with_cue
    ]
    assert redact_texts(frame, weights, *texts_with_cue, mentions) == [
        *expected,
        mentions,
    ]


def test_common_words_after_context_cue_are_not_redacted(frame, weights):
    non_pii = [
        "Hello, The weather is fine. The end.",
        "Customer Service is closed." + " Service matters." * 50,
        "Contact Information\nInformation is free.",
        "Patient Safety comes first. Safety is all.",
        "Key Features\nFeatures are listed below.",
        "Customer Satisfaction, Patient Education and the User Guide",
        "Author Biography. Patient Monitoring. Please contact Sales. Hello, Nice to see you.",
    ]
    name_cases = {
        "Hi Mark, how are you?": "Hi [NAME], how are you?",
        "Dr. Sales": "Dr. [NAME]",
    }
    assert redact_texts(frame, weights, *non_pii, *name_cases) == [
        *non_pii,
        *name_cases.values(),
    ]


def test_labels_propagate_to_spelling_variants(frame, weights):
    mentions = "Then Muller left. It was Müllers car."
    cases = {
        f"We met Dr. Müller. {mentions}": "We met Dr. [NAME]. Then [NAME] left. It was [NAME] car.",
        "rene.nunez@example.com is how René Núñez signs": "[EMAIL] is how [NAME] signs",
        "We met Dr. Doe. Does it matter?": "We met Dr. [NAME]. Does it matter?",
        mentions: mentions,
    }
    assert redact_texts(frame, weights, *cases) == list(cases.values())


def test_labels_propagate_to_later_mentions_of_two_letter_names(frame, weights):
    mentions = "Then Li left. It was Wu who stayed."
    cases = {
        f"We met Dr. Li. {mentions}": "We met Dr. [NAME]. Then [NAME] left. It was Wu who stayed.",
        f"We met Mr. Wu. {mentions}": "We met Mr. [NAME]. Then Li left. It was [NAME] who stayed.",
        "We met Dr. He, and he left. Ask He.": "We met Dr. [NAME], and he left. Ask [NAME].",
        "li.wu@example.com is how Li Wu signs": "[EMAIL] is how [NAME] signs",
        "username: jo, and then jo left": "username: [USERNAME], and then [USERNAME] left",
    }
    unchanged = [
        mentions,
        "Her name is long. Is it?",
        "It is the name of a town. Of course.",
    ]
    assert redact_texts(frame, weights, *cases, *unchanged) == [
        *cases.values(),
        *unchanged,
    ]


def test_redacts_each_pii_kind_without_false_positives(frame, weights):
    cases = {
        "😀 from 10.0.0.1, card 4111-1111-1111-1111": "😀 from [IP], card [CARD]",
        "+1.22.133.144 and 1.2.3.4@example.com": "[PHONE] and [EMAIL]",
        "mary.jones@example.com is how Mary Jones signs": "[EMAIL] is how [NAME] signs",
        "username: jdoe42, and then jdoe42 left": "username: [USERNAME], and then [USERNAME] left",
        "Password: Hunter22": "Password: [SECRET]",
        "please call 555-123-4567 today": "please call [TELEPHONE] today",
        "she lives at 12 Baker Street in town": "she lives at [ADDRESS] in town",
    }
    non_pii = [
        "The key point is that the user took the road to Rome. Call me later.",
        "Version 2.0 came out on 2024-03-15, as build 300.1.2.3.",
        "Spam Spam\n" * 500,
    ]
    assert redact_texts(frame, weights, *cases, *non_pii) == [*cases.values(), *non_pii]


def test_precision_and_recall_on_held_out_synthetic_spans(spark, sample_dir, weights):
    examples = generate_synthetic_examples(
        read_table(spark, sample_dir, "documents"), 400, seed=1
    )
    rows = find_personal_data(examples, weights, output="found").collect()
    expected, predicted = (
        {
            (row_index, *span)
            for row_index, row in enumerate(rows)
            for span in row[column]
            if span.kind not in PATTERN_KINDS and row.text[span.end] != "@"
        }
        for column in ("spans", "found")
    )
    assert len(expected & predicted) > 0.85 * max(len(expected), len(predicted))


def test_edge_case_rows(frame, weights):
    rows = [(*row, "old") for row in make_edge_case_texts()]
    docs = frame(rows, "doc_id long, text string, spans string")
    assert_rows(redact_personal_data(docs, weights), rows)
    assert_rows(
        find_personal_data(docs, weights),
        [(*row, []) for row in make_edge_case_texts()],
    )
    assert find_personal_data(docs.limit(0), weights).isEmpty()


def test_untrained_tagger_still_redacts_pattern_matches(frame):
    untrained = fit_tagger(frame([(None, None)], EXAMPLES_SCHEMA))
    assert redact_texts(frame, untrained, "Dr. Okafor, a@b.cd") == [
        "Dr. Okafor, [EMAIL]"
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    texts = dict(query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"))
    result = personal_data(spark, sample_dir)
    assert get_final_plan(result).count("ArrowEvalPython") == 1
    for doc_id, *counts, base_sha256, spans in result.collect():
        text = texts.pop(doc_id)
        pattern_spans = reference_pii_spans(text)
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans
        )
        assert counts == [
            sum(span[0] == kind for span in pattern_spans) for kind in PATTERN_KINDS
        ]
        assert base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert spans.startswith(serialized)
        assert (
            pattern_spans
            or not spans
            or re.search("token|password|key", text, re.IGNORECASE)
        )
    assert not texts
