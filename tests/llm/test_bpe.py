"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
import time
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from tallyhouse.llm import bpe, bpe_merges
from tallyhouse.llm.bpe import (
    BpeCodec,
    Vocabulary,
    decode_ids,
    encode_texts,
    round_trip,
)
from tallyhouse.llm.queries import MULTILINGUAL_RANKS_FILE, byte_pair_round_trip
from tallyhouse.llm.tokens import get_tokenizer_path
from tests.llm.support import make_edge_case_texts, generate_text
from tests.support import assert_rows, get_final_plan, query_duckdb

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(get_tokenizer_path(MULTILINGUAL_RANKS_FILE))


def make_tiktoken_encoder(vocabulary):
    settings = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **settings).encode_ordinary


def assert_matches_tiktoken(vocabulary, texts):
    codec = BpeCodec(vocabulary.ranks, vocabulary.pattern)
    utf8_texts = [text.encode() for text in texts]
    token_ids = [ids.tolist() for ids in codec.encode(utf8_texts)]
    assert token_ids == list(map(make_tiktoken_encoder(vocabulary), texts))
    assert codec.tables.decode(pa.array(token_ids, pa.list_(pa.int32()))) == utf8_texts


def test_merges_lowest_rank_first_then_leftmost():
    ranks = BYTE_VOCABULARY | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    token_ids = BpeCodec(ranks, "[a-z]+").encode([b"abc", b"aaa", b"xyz", b"xyzz"])
    assert [ids.tolist() for ids in token_ids] == [
        [97, 256],
        [258, 97],
        [259],
        list(b"xyzz"),
    ]


def test_random_multilingual_texts_match_tiktoken(vocabulary):
    rng = random.Random(0)
    parts = [
        *" \t\n\r\x00\x1c\x85\xa0\u2003'.-é漢я😀7\u0663\u0301",
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    assert_matches_tiktoken(vocabulary, texts)


def test_unicode_pretokenization_matches_tiktoken():
    # A token for each prefix and byte pair reveals whether pre-tokenization kept the two together.
    pairs = {
        prefix + byte: None for prefix in (b"a", b"1", b"!") for byte in BYTE_VOCABULARY
    }
    ranks = BYTE_VOCABULARY | {pair: 256 + index for index, pair in enumerate(pairs)}
    code_points = [
        *range(0x900),
        *range(0x900, 0xD800, 37),
        *range(0xE000, 0x40000, 101),
    ]
    assert_matches_tiktoken(
        Vocabulary(ranks), [chr(code).join("a1!a") for code in code_points]
    )


@pytest.mark.parametrize("seed", range(3))
def test_chunked_merges_match_tiktoken_for_any_rank_order(monkeypatch, seed):
    monkeypatch.setattr(bpe_merges, "PIECE_BYTES", 5)
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    ranks = BYTE_VOCABULARY | {
        token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 35))
    }
    words = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(60)]
    assert_matches_tiktoken(Vocabulary(ranks), [*words, "a" * 99, "b" + "ab" * 50])


def test_encodes_long_words_in_subquadratic_time(vocabulary):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    start = time.process_time()
    assert_matches_tiktoken(
        vocabulary, [long_word, " " + "x" * 200_000, " " * 50_000 + "a"]
    )
    assert time.process_time() - start < 60


def test_memory_limits_do_not_change_results(vocabulary, monkeypatch):
    for name in ("CHUNK_BYTES", "WORDS_AT_ONCE", "MAX_REMEMBERED_BYTES"):
        monkeypatch.setattr(bpe, name, 50)
    monkeypatch.setattr(bpe_merges, "ROWS_AT_ONCE", 150)
    assert_matches_tiktoken(
        vocabulary, [generate_text(1, 200), "", generate_text(2, 49), "", ""]
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    for unknown_id in (256, None):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            BpeCodec(BYTE_VOCABULARY, ".").tables.decode(
                pa.array([[97, unknown_id]], pa.list_(pa.int32()))
            )
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trips_edge_case_rows(frame, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    schema = "doc_id long, text string, token_ids string, decoded int, both int"
    docs_df = frame(
        [(*row, "old", 0, 1) for row in make_edge_case_texts()], schema
    ).coalesce(1)
    expected = [
        (i, text, encode(text or ""), (text or "").encode(), 1)
        for i, text in make_edge_case_texts()
    ]
    assert_rows(decode_ids(encode_texts(docs_df, vocabulary), vocabulary), expected)
    assert_rows(round_trip(docs_df, vocabulary), expected)
    assert round_trip(docs_df.limit(0), vocabulary).isEmpty()
    assert_rows(
        decode_ids(frame([(None,)], "token_ids array<long>"), vocabulary), [(None, b"")]
    )


def test_round_trips_sample_documents_without_shuffle(spark, sample_dir, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"):
        token_ids = encode(text)
        digests = [
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    result_df = byte_pair_round_trip(spark, sample_dir)
    assert_rows(result_df, expected)
    plan = get_final_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
