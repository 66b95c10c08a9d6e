"""Byte-level BPE encoding and decoding from a rank file, with tiktoken-compatible token ids.

Each task pre-tokenizes its texts into words, looks them up in a cache and encodes cache misses with
`bpe_merges`. The vocabulary is broadcast, and no text is shuffled.
"""

import base64
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyhouse.llm.bpe_merges import MergeTables
from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.llm.tasks import TextFunction, decoded, map_texts

# GPT-2-style pre-tokenization: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Use larger chunks than usual to amortise the fixed overhead of each DuckDB query.
CHUNK_BYTES = 2**21
WORDS_AT_ONCE = 2**19
MAX_REMEMBERED_BYTES = 80 * 2**20

# Memory overhead per cache entry, excluding the word's characters and token ids.
_CACHE_ENTRY_BYTES = 130
# End-of-text sentinels. Real words are never empty and real ids are never negative.
_END_WORD, _END_ID = "", -1


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a `.tiktoken` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each text as `output`, replacing any column of that name.

    Special tokens are encoded as ordinary text. A null or empty text yields an empty array, texts
    and words have no length limit, and invalid UTF-8 is replaced with U+FFFD. Among pairs of equal
    rank, the leftmost merges first. Rows are encoded independently, so duplicates are preserved and
    empty input yields empty output.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )
    ids = map_texts(
        text, "array<int>", lambda: BpeCodec(*vocab_bc.value).encode, CHUNK_BYTES
    )
    return docs.withColumn(output, ids)


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each array of token ids into `output`, replacing any column of that name.

    The result is binary rather than a string because a token sequence may end mid-character. A null
    or empty array yields empty bytes, and a null or unknown id fails the job. Duplicate rows are
    preserved and empty input yields empty output.
    """
    ranks_bc = df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = MergeTables(ranks_bc.value)
        return (pa.array(tables.decode(batch), pa.binary()) for batch in batches)

    return df.withColumn(output, decode(F.col(ids).cast("array<int>")))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Combine `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )

    def make_round_trip_fn() -> TextFunction:
        codec = BpeCodec(*vocab_bc.value)

        def encode_and_decode(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
            ids = codec.encode(texts)
            return zip(ids, codec.tables.decode(pa.array(ids, pa.list_(pa.int32()))))

        return encode_and_decode

    result = map_texts(
        text, "token_ids array<int>, decoded binary", make_round_trip_fn, CHUNK_BYTES
    )
    return unwrap_rows(
        wrap_rows(docs, both=result).select("row", "both.*"), "token_ids", "decoded"
    )


class BpeCodec:
    """A per-task BPE encoder with a word cache that resets above `MAX_REMEMBERED_BYTES`."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.tables = MergeTables(ranks)
        self._ranks = ranks
        self._splitter = _PreTokenizer(pattern)
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        terminated = (
            (self._splitter.words(decoded(text)), [_END_WORD]) for text in texts
        )
        words = chain.from_iterable(chain.from_iterable(terminated))
        parts = []
        while batch := list(islice(words, WORDS_AT_ONCE)):
            if self._size > MAX_REMEMBERED_BYTES:
                self._forget()
            self._learn(list(set(batch).difference(self._known)))
            parts.append(b"".join(map(self._known.get, batch)))
        ids = np.frombuffer(b"".join(parts), np.int32)
        ends = np.flatnonzero(ids == _END_ID).tolist()
        return [ids[prev_end + 1 : end] for prev_end, end in zip([-1, *ends], ends)]

    def _learn(self, words: list[str]) -> None:
        ranks = self._ranks
        word_bytes = list(map(str.encode, words))
        # A word in the vocabulary maps to a single token, even if no merge sequence produces it.
        merged = iter(
            self.tables.merge([word for word in word_bytes if word not in ranks])
        )
        tokens = (
            [ranks[word]] if word in ranks else next(merged) for word in word_bytes
        )
        packed = [array("i", ids).tobytes() for ids in tokens]
        self._known.update(zip(words, packed))
        self._size += sum(
            map(len, chain(word_bytes, packed))
        ) + _CACHE_ENTRY_BYTES * len(words)

    def _forget(self) -> None:
        self._known, self._size = {_END_WORD: array("i", [_END_ID]).tobytes()}, 0


class _PreTokenizer:
    """A regex pre-tokenizer consistent with the Unicode tables used by tokenizer libraries.

    The `regex` module adopts new Unicode versions sooner, so it recognises letters and digits that
    those libraries treat as other symbols. Texts containing such characters fall back to the slower
    `tokenizers` matcher.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._slow = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._classes = [
            (regex.compile(char_class), normalizers.Replace(Regex(char_class), ""))
            for char_class in set(regex.findall(r"\\p\{\w+\}", pattern))
        ]
        self._agreed: set[str] = set()

    def words(self, text: str) -> Iterable[str]:
        """Return the words in order, iterating lazily over long texts to limit memory use."""
        if not self._is_agreed(text):
            return (word for word, _ in self._slow.pre_tokenize_str(text))
        if len(text) > CHUNK_BYTES or self._pattern.groups:
            return (match[0] for match in self._pattern.finditer(text))
        return self._pattern.findall(text, concurrent=False)

    def _is_agreed(self, text: str) -> bool:
        non_ascii = text.encode().translate(None, bytes(range(128))).decode()
        if self._agreed.issuperset(non_ascii):
            return True
        unchecked = "".join(set(non_ascii) - self._agreed)
        if any(
            pattern.sub("", unchecked) != normalizer.normalize_str(unchecked)
            for pattern, normalizer in self._classes
        ):
            return False
        self._agreed.update(unchecked)
        return True
