"""Token ids of many texts, from a `tokenizers` vocabulary."""

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 2_000_000
WORDS_AT_ONCE = 4096

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The Latin letters, which never combine with one another, but for İ: in lower case it is two.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_SIMPLE_WORD = re.compile(rf"([{_LATIN}]+)([{re.escape(string.punctuation)}]*)")
_PROBE_TEXT = "One  Élan,\tthen?!\r\nmore: 12 3\x0b\x0c'll \u0301É \n"


def get_tokenizer_path(name: str) -> str:
    """The path of a vocabulary in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Gives the ids that the tokenizer gives for each whole text, without special tokens added.

    A tokenizer that drops white space encodes every word on its own. Only words that are new then
    go through it, and the rest is done in Arrow, which is several times faster.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._learn_spelling()
        by_word = self._encode_words(_PROBE_TEXT.split()).values.to_pylist()
        self._by_word = [by_word] == self._tokenize([_PROBE_TEXT])
        self._forget_words()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of each text."""
        if not self._by_word:
            return pa.array(self._tokenize(texts.to_pylist()), _TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts)
        numbered = pc.dictionary_encode(words.values)
        by_word = self._ids_of(numbered.dictionary).take(numbered.indices)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(words.offsets), by_word.values
        )

    def _ids_of(self, distinct: pa.StringArray) -> pa.ListArray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget_words()
        # Seeking the known words among these few, not the reverse, keeps the hash table small.
        found = pc.index_in(self._words, distinct)
        rows = np.full(len(distinct), -1)
        rows[found.drop_null().to_numpy()] = pc.indices_nonzero(
            found.is_valid()
        ).to_numpy()

        new = distinct.filter(rows < 0)
        rows[rows < 0] = len(self._words) + np.arange(len(new))
        new_ids = [
            self._encode_words(new[first : first + WORDS_AT_ONCE].to_pylist())
            for first in range(0, len(new), WORDS_AT_ONCE)
        ]
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(rows)

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """The letters of a simple word go straight to the model, which saves most of the time."""
        matches = [self._spelling and _SIMPLE_WORD.fullmatch(word) for word in words]
        parts = [
            match.groups() if match else ("", word)
            for word, match in zip(words, matches)
        ]
        rests = list({rest for _, rest in parts})
        rest_ids = dict(zip(rests, self._tokenize(rests)))
        tokenize = self._tokenizer.model.tokenize
        ids = [
            [token.id for token in tokenize(letters.translate(self._spelling))]
            + rest_ids[rest]
            for letters, rest in parts
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _learn_spelling(self) -> dict[int, str]:
        """What the model sees of each Latin letter; empty if that depends on more than it."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        if None in (normalizer, splitter) or any(
            _SIMPLE_WORD.match(t.content) for t in added
        ):
            return {}

        def pieces(text: str) -> list[str]:
            return [
                piece
                for piece, _ in splitter.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        letters = "".join(
            filter(_SIMPLE_WORD.match, map(chr, range(ord(_LATIN[-1]) + 1)))
        )
        spelling = {ord(letter): "".join(pieces(letter)) for letter in letters}
        spelt = letters.translate(spelling)
        holds = all(
            pieces(letters + mark) == [spelt, *pieces(mark)]
            for mark in string.punctuation
        )
        return spelling if holds else {}

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
