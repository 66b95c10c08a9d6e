"""Build the feature graph that the skip-chain CRF uses to detect PII.

A word becomes a node if it is a PII candidate: it contains an uppercase letter or a digit, or it
appears near a cue anywhere in the same text. All other words are fixed as non-PII. Chain edges
connect adjacent nodes.

For a word that appears near a cue, the mention with the strongest PII evidence is the anchor. Skip
edges link all other mentions to the anchor, and they use its potentials instead of their own.
Mention matching ignores case, accents and a trailing s, so Müller, MULLER and
Müllers all match. See `_is_linked` for the restrictions on short and common words.
"""

import math
from collections.abc import Sequence

import numpy as np

from tallyhouse.llm import words as classes
from tallyhouse.llm.crf import NO_FEATURE, Graph, SkipChainCrf
from tallyhouse.llm.words import Words, WordScanner

# Cue words that signal nearby PII, by category, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra",
    "greeting": "dear hello hi regards sincerely hallo liebe lieber bonjour hola estimado",
    "role": "name author contact patient customer signed vorname nachname auteur nombre",
    "account": "user username login nickname benutzer benutzername utilisateur usuario",
    "secret": "password passwd pwd secret token key apikey bearer passwort kennwort contraseña",
    "phone": "phone telephone tel call mobile fax telefon téléphone teléfono",
    "street": "street avenue road lane boulevard straße rue calle avenida",
}
# Non-PII words that are often capitalised after a cue, as in "Hello, The" and "Customer Service".
# They supplement the common words from the training data, which may have few letters and headings.
COMMON_WORDS = """
    about access account address advice again agent all also an and any are area at base benefit
    board book but by can card care center centre chain change class code colleague control data day
    design desk detail email error event everyone experience fact factor feature feedback field file
    first folks for form friend from group guest guide guideline health help here history home how
    id idea if in index info input insight interface is issue it item journey key last level line
    link list log login loyalty manager manual map me member menu message method model my name need
    network new no not note now number of office on online or order our outcome overview page people
    person plan please point policy portal privacy profile program reader record report request
    required reset result review right role rule safety search service setting sir staff status step
    story success summary support survey system table takeaway team term thank that the then there
    these they this time to today tool topic type update us value was we welcome what when who with
    work world you your
""".split()
# Noun and adjective suffixes that are rare in names, in the same four languages as the cues.
COMMON_SUFFIXES = (
    "tion sion ment ness ship ity ance ence able ive ung heit keit ción".split()
)

# A context encodes a cue kind (or the @ of an email) and an offset from that cue; 0 means no cue.
_MAILBOX_CUE = len(CUES)
_STREET_CUE = list(CUES).index("street")
_OFFSETS = (1, 2, -1, -2, 3, -3, 4, 0)
_N_CONTEXTS = 1 + len(_OFFSETS) * (len(CUES) + 1)
_LENGTH_BOUNDS = (2, 3, 4, 5, 8, 12, 20)
# Kinds of gap (separator) between two words. `_COMMA` and above mark an entity boundary.
_SPACE, _DASH, _DOT, _GLUE, _BRACKET, _COMMA, _ASSIGN, _STOP, _NEWLINE, _OTHER = range(
    10
)
_N_SHAPES = 16
_N_LENGTHS = len(_LENGTH_BOUNDS) + 1
_N_GAPS = 10
_N_DIGITS = 6
# Word familiarity levels: unknown word, word with a common suffix, or common word.
_FAMILIARITIES = _UNKNOWN, _ORDINARY_ENDING, _COMMON = range(3)
_SUFFIXES = (*COMMON_SUFFIXES, *(f"{suffix}s" for suffix in COMMON_SUFFIXES))

# Cardinality of each component of each feature template, in `_extract_features` order.
_FEATURE_TEMPLATES = (
    (1,),
    (_N_SHAPES, _N_LENGTHS),
    (_N_SHAPES, _N_GAPS),
    (_N_SHAPES, _N_GAPS),
    (_N_CONTEXTS, _N_SHAPES),
    (_N_CONTEXTS, _N_GAPS),
    (_N_CONTEXTS, _N_GAPS, 2),
    (len(_FAMILIARITIES), 2),
    (_N_CONTEXTS, len(_FAMILIARITIES), 2),
    (_N_DIGITS, _N_DIGITS, _N_DIGITS),
)
N_FEATURES = 1 + sum(map(math.prod, _FEATURE_TEMPLATES))


class GraphBuilder:
    """Builds CRF graphs from texts. Create one per task to reuse its lookup tables."""

    def __init__(self, common_words: Sequence[str] = ()):
        self._scanner = WordScanner(ignore_accents=True)
        cues = self._scanner.scan(list(CUES.values()))
        self._cue_kinds = dict(zip(cues.key.tolist(), cues.text.tolist()))
        self._cue_keys = cues.key
        default_words = [word + suffix for word in COMMON_WORDS for suffix in ("", "s")]
        self._common_keys = self._scanner.scan(
            [" ".join([*default_words, *common_words])]
        ).key
        self._gap_kinds = np.array(
            [_classify_gap(bits) for bits in range(0, 2**13, 8)], np.int8
        )

    def build(self, texts: list[str], crf: SkipChainCrf) -> tuple[Words, Graph]:
        """Return the candidate words and their graph, using `crf` to select anchor mentions."""
        words = self._scanner.scan(texts)
        gap_after = self._gap_kinds.take(words.classes >> 3)
        context = self._contexts(words, gap_after)
        mention_key = words.stem + words.text.astype(np.uint64)
        has_cued_mention = np.zeros(len(mention_key), bool)
        has_cued_mention[
            _find_matching_indices(mention_key, mention_key[context > 0])
        ] = True
        has_upper_or_digit = (words.classes & (classes.UPPER | classes.DIGIT)) > 0
        index = np.flatnonzero(has_cued_mention | has_upper_or_digit)

        nodes = Words(*(column[index] for column in words))
        # The first word wraps around to the last gap, which is safe because both are line breaks.
        gap_before = gap_after[index - 1]
        gap_after = gap_after[index]
        context = context[index]
        chain_heads = np.flatnonzero((np.diff(index) == 1) & (gap_after[:-1] < _COMMA))
        familiarity = self._familiarity(texts, nodes, context)
        features = _extract_features(
            nodes, gap_before, gap_after, context, familiarity, chain_heads
        )

        is_linked = _is_linked(
            nodes, mention_key[index], context, gap_before, familiarity
        )
        linked = np.flatnonzero(has_cued_mention[index] & is_linked)
        scores = crf.potentials(features[:, linked])
        evidence = scores[1:].max(axis=0) - scores[0]
        heads, tails = _build_skip_edges(
            mention_key[index[linked]], evidence, context[linked]
        )
        features[:, linked[tails]] = NO_FEATURE
        return nodes, Graph(
            features, [(chain_heads, chain_heads + 1), (linked[heads], linked[tails])]
        )

    def _familiarity(
        self, texts: list[str], nodes: Words, context: np.ndarray
    ) -> np.ndarray:
        familiarity = np.full(len(context), _UNKNOWN)
        for node in np.flatnonzero((context > 0) & (nodes.end - nodes.start > 6)):
            word = texts[nodes.text[node]][nodes.start[node] : nodes.end[node]]
            if word.lower().endswith(_SUFFIXES):
                familiarity[node] = _ORDINARY_ENDING
        familiarity[_find_matching_indices(nodes.key, self._common_keys)] = _COMMON
        return familiarity

    def _contexts(self, words: Words, gap_after: np.ndarray) -> np.ndarray:
        """Encode each word's nearest cue without crossing a boundary; lower codes are stronger."""
        cues = _find_matching_indices(words.key, self._cue_keys)
        kinds = np.array(
            [self._cue_kinds[key] for key in words.key[cues].tolist()], np.int64
        )
        # Like a street cue, the domain after an @ is a cue for the preceding words.
        domains = np.flatnonzero(words.classes[:-1] & classes.AT) + 1
        cues, kinds = np.append(cues, domains), np.append(
            kinds, np.full(len(domains), _MAILBOX_CUE)
        )

        context = np.zeros(len(words.key), np.int16)
        for rank, offset in reversed(list(enumerate(_OFFSETS))):
            in_scope = kinds != _MAILBOX_CUE if offset > 0 else kinds >= _STREET_CUE
            for step in range(offset) if offset > 0 else range(offset, 0):
                # Allow punctuation directly after the cue, as in "Dr." or "password:".
                limit = _NEWLINE if step == 0 else _COMMA
                gap = gap_after.take(cues + step, mode="wrap")
                in_scope &= (gap < limit) & ((kinds != _MAILBOX_CUE) | (gap != _SPACE))
            context[cues[in_scope] + offset] = (
                1 + rank * (len(CUES) + 1) + kinds[in_scope]
            )
        return context


def _classify_gap(bits: int) -> int:
    punctuation = bits & ~classes.SPACE
    has_space = bits & classes.SPACE
    cases = (
        (punctuation & classes.NEWLINE, _NEWLINE),
        (punctuation & classes.ASSIGN, _ASSIGN),
        (punctuation & classes.COMMA, _COMMA),
        (punctuation & classes.STOP, _STOP if has_space else _DOT),
        (punctuation == 0, _SPACE),
        (punctuation == classes.BRACKET, _BRACKET),
        (not has_space, _DASH if punctuation == classes.DASH else _GLUE),
    )
    return next((kind for condition, kind in cases if condition), _OTHER)


def _find_matching_indices(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of hashes found in a small set of `targets`, prefiltering on low bits."""
    prefilter = np.zeros(2**16, bool)
    prefilter[targets.astype(np.uint16)] = True
    candidate_indices = np.flatnonzero(prefilter.take(hashes.astype(np.uint16)))
    return candidate_indices[np.isin(hashes[candidate_indices], targets)]


def _is_linked(
    nodes: Words,
    mention_key: np.ndarray,
    context: np.ndarray,
    gap_before: np.ndarray,
    familiarity: np.ndarray,
) -> np.ndarray:
    """Return a mask of the nodes eligible for skip edges to other mentions of the same word.

    Common and two-character words need an uppercase letter: "Dr. He" links to "He" but not "he".
    Lowercase words also qualify in the local part of an email, or as a value as in "user: jo".
    Single characters and numbers below 1000 are too ambiguous to link.
    """
    length = nodes.end - nodes.start
    has_upper = (nodes.classes & classes.UPPER) > 0
    has_cue = context > 0
    has_letter = has_upper | (nodes.classes & classes.LOWER > 0)
    in_mailbox = has_cue & ((context - 1) % (len(CUES) + 1) == _MAILBOX_CUE)
    is_value = has_cue & (gap_before == _ASSIGN) & ~has_upper & (length == 2)
    is_distinctive = (familiarity != _COMMON) & (
        (length > 2) | np.isin(mention_key, mention_key[is_value])
    )
    return (length >= np.where(has_letter, 2, 4)) & (
        has_upper | in_mailbox | is_distinctive
    )


def _build_skip_edges(
    mention_key: np.ndarray, evidence: np.ndarray, context: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each word's anchor (highest evidence, then strongest cue) to its other mentions."""
    order = np.lexsort(((context - 1) % _N_CONTEXTS, -evidence, mention_key))
    _, group_starts, group_ids = np.unique(
        mention_key[order], return_index=True, return_inverse=True
    )
    anchors = order[group_starts[group_ids]]
    return anchors[order != anchors], order[order != anchors]


def _extract_features(
    nodes: Words,
    gap_before: np.ndarray,
    gap_after: np.ndarray,
    context: np.ndarray,
    familiarity: np.ndarray,
    chain_heads: np.ndarray,
) -> np.ndarray:
    is_capitalised = nodes.initial == classes.UPPER
    shape = (nodes.classes & classes.IN_WORD) + 8 * is_capitalised
    length = nodes.end - nodes.start
    digits = np.where(shape == classes.DIGIT, np.minimum(length, _N_DIGITS - 1), 0)
    digits_before, digits_after = np.zeros((2, len(digits)), np.int64)
    digits_before[chain_heads + 1], digits_after[chain_heads] = (
        digits[chain_heads],
        digits[chain_heads + 1],
    )
    values = (
        (np.zeros_like(length),),
        (shape, np.searchsorted(_LENGTH_BOUNDS, length, "right")),
        (shape, gap_before),
        (shape, gap_after),
        (context, shape),
        (context, gap_before),
        (context, gap_before, is_capitalised),
        (familiarity, is_capitalised),
        (context, familiarity, is_capitalised),
        (digits_before, digits, digits_after),
    )
    offsets = np.cumsum([NO_FEATURE + 1, *map(math.prod, _FEATURE_TEMPLATES)])
    indices = [
        np.ravel_multi_index(parts, sizes)
        for parts, sizes in zip(values, _FEATURE_TEMPLATES)
    ]
    return np.stack(indices) + offsets[:-1, None]
