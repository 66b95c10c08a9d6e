"""Vectorised word tokenisation of text batches into arrays of offsets and hashes."""

import re
import unicodedata
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SLAB_CHARACTERS = 2**19

# Character class bit flags. A word is a run of characters from the first three classes.
LOWER, UPPER, DIGIT = 1, 2, 4
SPACE, NEWLINE, STOP, COMMA, ASSIGN, DASH, AT, BRACKET, SYMBOL = (
    2**bit for bit in range(3, 12)
)
IN_WORD = LOWER | UPPER | DIGIT
_SINGLE_CHAR_WORD = 2**12

_PUNCTUATION = {
    " \t\xa0": SPACE,
    "\n\r\v\f": NEWLINE,
    ".!?": STOP,
    ",;": COMMA,
    ":=": ASSIGN,
    "-_": DASH,
    "@": AT,
    "()\"'": BRACKET,
}
# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = (slice(0x3041, 0x3100), slice(0x3400, 0xA000))
# This range covers the accented Latin, Greek and Cyrillic letters.
_ACCENTED_CODE_POINTS = range(0xC0, 0x2000)
# Minimum word length for stripping a plural or possessive s, so "does" does not match "Doe".
_INFLECTED_CHARACTERS = 5
_WORD_BOUNDARY_PATTERN = re.compile(r"\s(?=[^\W_])")
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Parallel arrays describing the words in a batch of texts, in order."""

    text: np.ndarray  # index of the text containing the word
    start: np.ndarray  # offset in code points from the start of that text
    end: np.ndarray
    key: np.ndarray  # case-insensitive 64-bit hash
    stem: np.ndarray  # the same hash of the word's prefix, without a trailing s
    initial: np.ndarray  # class of the first character
    classes: (
        np.ndarray
    )  # bitmask of all classes in the word and the separators after it


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit keys using the SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


class WordScanner:
    """Word tokeniser. Create one per task to avoid rebuilding its character lookup tables.

    Stems are truncated to `max_stem_length`. With `ignore_accents`, accented letters hash the same
    as their base letters.
    """

    def __init__(self, max_stem_length: int = 2**31, ignore_accents: bool = False):
        self._stem_characters = max_stem_length
        codes = np.arange(0x110000, dtype=np.uint32)
        characters = codes.view("U1")
        upper_codes = np.flatnonzero(np.strings.isupper(characters))
        self._classes = np.where(
            np.strings.isalpha(characters), np.uint16(LOWER), SYMBOL
        )
        self._classes[upper_codes] = UPPER
        self._classes[np.strings.isdecimal(characters)] = DIGIT
        for marks, character_class in _PUNCTUATION.items():
            self._classes[list(map(ord, marks))] = character_class
        for script in _UNSPACED_SCRIPTS:
            self._classes[script] = LOWER | _SINGLE_CHAR_WORD
        self._folded = np.where(self._classes & IN_WORD, codes, 0)
        self._folded[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
        if ignore_accents:
            base_codes = [
                ord(unicodedata.normalize("NFD", chr(code))[0])
                for code in _ACCENTED_CODE_POINTS
            ]
            self._folded[_ACCENTED_CODE_POINTS] = self._folded[base_codes]
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def scan(self, texts: list[str]) -> Words:
        """Tokenise the texts one chunk at a time to limit the size of per-character arrays."""
        joined = "\n".join([*texts, ""])
        chunk_starts = [0]
        while boundary := _WORD_BOUNDARY_PATTERN.search(
            joined, chunk_starts[-1] + SLAB_CHARACTERS
        ):
            chunk_starts.append(boundary.end())
        chunks = [
            self._scan_slab(joined, *bounds)
            for bounds in pairwise([*chunk_starts, len(joined)])
        ]
        start, end, *other_fields = map(np.concatenate, zip(*chunks))

        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
        )
        return Words(
            text_idx,
            start - text_starts[text_idx],
            end - text_starts[text_idx],
            *other_fields,
        )

    def _scan_slab(
        self, joined: str, chunk_start: int, chunk_end: int
    ) -> tuple[np.ndarray, ...]:
        # Prepend a newline so the chunk's first word follows a separator, like every other word.
        codes = np.frombuffer(
            f"\n{joined[chunk_start:chunk_end]}".encode("utf-32-le"), np.uint32
        )
        classes = self._classes.take(codes)
        in_word = (classes & IN_WORD) > 0
        is_single_char = classes > _SINGLE_CHAR_WORD
        continues_word = (
            in_word[1:] & in_word[:-1] & ~(is_single_char[1:] | is_single_char[:-1])
        )
        start = np.flatnonzero(in_word[1:] & ~continues_word) + 1
        end = np.flatnonzero(in_word[:-1] & ~continues_word) + 1
        folded = self._folded.take(codes)
        is_inflected = (folded[end - 1] == ord("s")) & (
            end - start >= _INFLECTED_CHARACTERS
        )
        stem_end = np.minimum(end - is_inflected, start + self._stem_characters)
        hashes = self._hashes(folded, start, end, stem_end)
        class_masks = np.bitwise_or.reduceat(classes, start)
        return (
            start + chunk_start - 1,
            end + chunk_start - 1,
            *hashes,
            classes[start],
            class_masks,
        )

    def _hashes(
        self, codes: np.ndarray, start: np.ndarray, *ends: np.ndarray
    ) -> list[np.ndarray]:
        """Compute polynomial hashes from `start` to each end using rescaled prefix sums."""
        if len(codes) > len(self._powers):
            self._powers = np.full(len(codes), _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(codes), pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.cumsum(codes * self._powers[: len(codes)])
        start_sums = prefix_sums[start - 1]
        scale = self._inverse_powers[start]
        return [mix_hash64((prefix_sums[end - 1] - start_sums) * scale) for end in ends]
