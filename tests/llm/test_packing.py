"""Test that sequence packing preserves the tokenizer's token IDs exactly."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import packing, tokens
from tallyhouse.llm.packing import Piece, balance_steps, pack_documents, pack_pool
from tallyhouse.llm.queries import END_ID, VOCABULARY_FILE, packed_sequences
from tests.llm.support import make_edge_case_texts, generate_text
from tests.support import assert_rows, query_duckdb

TEXTS_SCHEMA = "doc_id long, text string"


def reference_token_ids(texts, tokenizer_file=VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def count_underfilled_sequences(pieces):
    """Count underfilled sequences, asserting that every sequence is contiguous and fits its tier."""
    unused_capacity = []
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        unused_capacity.append(sequence[0].tier - total)
    assert min(unused_capacity) >= 0
    return np.count_nonzero(unused_capacity)


def layout(lengths, tiers):
    pieces = [Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths)]
    full_sequences, remainder = pack_pool(pieces, tiers)
    sequences = [*full_sequences, (None, remainder)]
    return [
        (tier, [(piece.doc_id, len(piece.ids)) for piece in sequence])
        for tier, sequence in sequences
    ]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 1500)
    rng = random.Random(0)
    alphabet = [
        *"abJΣσ İ'sll 12.,!  \t\n\x0b\x1c\x85\xa0\u0301\u030c\x07漢😀",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(
        Path(tokens.get_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    latin = [*map(chr, range(0x21, 0x260)), *" " * 150, *".,'" * 20]
    for chars in [alphabet, latin] * 3:
        texts = ["".join(rng.choices(chars, k=rng.randrange(40))) for _ in range(200)]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert encoded.to_pylist() == reference_token_ids(texts, name)


def test_uses_smallest_fitting_tier_and_fills_gaps_with_shorter_documents():
    assert layout([11, 6, 5, 4, 2], tiers=[4, 8, 16]) == [
        (16, [(0, 11), (2, 5)]),
        (8, [(1, 6), (4, 2)]),
        (4, [(3, 4)]),
        (None, []),
    ]


def test_prefers_exact_fit_pair_over_longer_document():
    assert layout([10, 5, 4, 2], tiers=[16]) == [
        (16, [(0, 10), (2, 4), (3, 2)]),
        (None, [(1, 5)]),
    ]


def test_splits_document_only_when_nothing_fits_gap():
    assert layout([7, 7, 3], tiers=[4, 8]) == [
        (8, [(1, 7), (2, 1)]),
        (8, [(0, 7), (2, 1)]),
        (None, [(2, 1)]),
    ]


def reference_pack_pool(lengths, tiers):
    """Apply the `pack_pool` rules by brute force, checking every piece and pair for each gap."""
    pending = sorted(enumerate(lengths), key=lambda piece: piece[1])
    sequences = []
    while pending:
        gap = tier = min(size for size in tiers if size >= pending[-1][1])
        sequence = []
        while gap and pending:
            sizes = [length for _, length in pending]
            candidates = [i for i, length in enumerate(sizes) if length <= gap]
            exact_fits = [
                i for i in candidates if sequence and gap - sizes[i] in [0, *sizes[:i]]
            ]
            if candidates:
                sequence.append(pending.pop(max(exact_fits or candidates)))
            else:
                sequence.append((pending[0][0], gap))
                pending[0] = pending[0][0], sizes[0] - gap
            gap -= sequence[-1][1]
        if gap:
            return [*sequences, (None, sequence)]
        sequences.append((tier, sequence))
    return [*sequences, (None, [])]


def test_random_pools_match_reference_packer():
    rng, tiers = random.Random(0), [8, 32, 64]
    for _ in range(500):
        lengths = [rng.randint(1, rng.choice(tiers)) for _ in range(rng.randrange(30))]
        assert layout(lengths, tiers) == reference_pack_pool(lengths, tiers), lengths


def test_steps_are_overwritten_and_null_for_null_sequence_id(frame):
    rows = [(1, 8, 8), (2, 8, 4), (2, 8, 4), (None, 8, 1)]
    schema = "sequence_id long, tier int, length long, step string, slot string"
    pieces = frame([(*row, "old", "old") for row in rows], schema)
    result = balance_steps(pieces, tokens_per_step=8)
    assert_rows(
        result, [(1, 8, 8, 1, 0), *[(2, 8, 4, 0, 0)] * 2, (None, 8, 1, None, None)]
    )


def test_edge_case_rows_round_trip_across_pools_and_partitions(frame, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 3000)
    rows = make_edge_case_texts() + [(i, generate_text(i, i)) for i in range(20, 200)]
    docs = (
        frame(rows, TEXTS_SCHEMA)
        .withColumns({"id": F.lit("x"), "start": F.lit("y")})
        .coalesce(3)
    )
    path = tokens.get_tokenizer_path(VOCABULARY_FILE)
    pieces = pack_documents(docs, path, END_ID, tiers=(256, 32, 128)).collect()

    assert count_underfilled_sequences(pieces) <= 3
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4"), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, len(ids) + 1, position, token)
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for position, token in enumerate([*ids, END_ID])
    )


def test_steps_group_sequences_by_tier_and_similar_cost(frame):
    lengths = {
        1: [8],
        2: [2, 2, 2, 2],
        3: [7, 1],
        4: [4, 4],
        5: [4],
        6: [1, 3],
        7: [32],
    }
    rows = [
        (sequence_id, sum(sizes), n, "x")
        for sequence_id, sizes in lengths.items()
        for n in sizes
    ]
    pieces = frame(rows, "sequence_id long, tier int, length long, cost string")
    steps = balance_steps(pieces, tokens_per_step=16)
    expected = [
        (2, 0, 0),
        (4, 0, 1),
        (3, 1, 0),
        (1, 1, 1),
        (6, 0, 0),
        (5, 0, 1),
        (7, 0, 0),
    ]
    assert_rows(steps.select("sequence_id", "step", "slot").distinct(), expected)


def test_empty_input(frame):
    pieces = pack_documents(
        frame([], TEXTS_SCHEMA), tokens.get_tokenizer_path(VOCABULARY_FILE), END_ID
    )
    assert balance_steps(pieces).isEmpty()


def test_sample_documents_pack_losslessly(spark, sample_dir):
    texts = dict(query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"))
    pieces = packed_sequences(spark, sample_dir).collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, token_ids in zip(texts, reference_token_ids(texts.values())):
        ids = np.array([*token_ids, END_ID], "<u4")
        position = 0
        for piece in by_document[doc_id]:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[position:][: piece.length])
            position += piece.length
        assert position == len(ids)

    assert count_underfilled_sequences(pieces) <= 1
    assert {piece.tier for piece in pieces} == set(packing.TIERS)
    avoidable_splits = [
        group
        for group in by_document.values()
        if group[1:] and group[0].doc_tokens <= 4096
    ]
    assert len(avoidable_splits) < 0.1 * len(texts)
