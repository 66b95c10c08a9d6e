"""Generate synthetic training examples for a corpus without PII annotations.

Synthetic names, usernames, secrets, phone numbers and addresses are injected into corpus passages.
The passages provide in-domain background text, and no real person's data is labelled.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.numeric import hashed_uniform
from tallyhouse.llm.pii_features import CUES, COMMON_WORDS, COMMON_SUFFIXES

PASSAGE_CHARACTERS = 600
EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template pairs for a first PII mention and a later mention without a cue. `{x}` is replaced with
# a cue or a synthetic value, and `<kind|...>` marks the labelled span.
_MENTION_TEMPLATES = (
    ("{Title}. <name|{First} {Last}>", "<name|{Last}>"),
    ("{Title} <name|{First} {Last}>", "<name|{First}>"),
    ("{Title}. <name|{Last}>", "<name|{Last}>'s"),
    ("{Title} <name|{Last}>", "<name|{LAST}>"),
    ("{Title}. <name|{First} {Word}-{Last}>", "<name|{First}>"),
    ("{Title}. <name|{Last:.2}>", "<name|{Last:.2}>"),
    ("{Title}. <name|{Common}>", "<name|{Common}>"),
    ("{Title}. <name|{Abstract}>", "<name|{Abstract}>"),
    ("{Greeting} <name|{First}>,", "<name|{First}>"),
    ("{Greeting} <name|{First} {Last}>,", "<name|{First} {Last}>"),
    ("{Greeting}, <name|{First} {Last}>", "<name|{Last}>"),
    ("{Greeting} {Title}. <name|{Last}>,", "<name|{Last}>"),
    ("{Role}: <name|{First} {Last}>", "<name|{Last}>"),
    ("{Role} <name|{Last}>", "<name|{Last}>"),
    ("{role} <name|{First} {Last}>", "<name|{First}>"),
    ("my name is <name|{First} {Last}>", "<name|{Last}>"),
    ("<name|{first}.{last}>@example.org", "<name|{First} {Last}>"),
    ("{account}: <username|{first}{n2}>", "<username|{first}{n2}>"),
    ("{account}=<username|{first}_{last}>", "<username|{first}_{last}>"),
    ("{Account}: <username|{last}>", "<username|{last}>"),
    ('{secret} = "<secret|{hex}>"', "<secret|{hex}>"),
    ("{secret}=<secret|{mixed}>", "<secret|{mixed}>"),
    ("{Secret} <secret|{mixed}>", "<secret|{mixed}>"),
    ("{Secret}: <secret|{Word}{n2}>", "<secret|{Word}{n2}>"),
    ("{secret} is <secret|{word}{n4}>", "<secret|{word}{n4}>"),
    ("{Phone}: <telephone|{n3}-{m3}-{n4}>", "<telephone|{n3}-{m3}-{n4}>"),
    ("{phone} <telephone|({n3}) {m3}-{n4}>", "<telephone|{m3}-{n4}>"),
    ("{Phone}. <telephone|0{n3} {m3}{n4}>", "<telephone|0{n3} {m3}{n4}>"),
    ("<telephone|{n3}-{m3}-{n4}>", "<telephone|{n3}.{m3}.{n4}>"),
    ("<address|{n2} {Word} {Street}>", "<address|{Word} {Street}>"),
    (
        "<address|{n3} {First} {Word} {Street}>",
        "<address|{n3} {First} {Word} {Street}>",
    ),
    ("<address|{Street} {Word} {n2}>", "<address|{Street} {Word} {n2}>"),
)
# Hard negatives: phrases that resemble the templates above but contain no PII.
_HARD_NEGATIVE_TEMPLATES = (
    "the {secret} {word} of",
    "{Greeting} {word},",
    "{title} {word} {first}",
    "{greeting}. {Word} {word}",
    "a {role}. {Word} {first}",
    "the {role} of {word}",
    "an {account} {word} {first}",
    "{phone} {word} at {n2}",
    "the {street}. {Word}",
    "{secret}. {Word} {first}",
    "{account}, {word}",
    "in {Word} {Last} and {LAST}",
    "Version {n2}.{m3}",
    "on {n4}-{n2}-{n2}",
    "{n3} of {n4}",
    "{n2} {n3} {m3}",
    "commit {hex}",
    "{Greeting}, {Common} {word}",
    "{Greeting} {Common},",
    "{Role}: {Common} {Other}",
    "{role} {Common} {word}",
    "{Role} {Common}",
    "{Role} {Abstract}",
    "{Role} {Common} {Word}",
    "{Heading} {Common} {Other}",
    "{Heading} {Abstract} {Common}",
    "{heading} {common} {other}",
    "{heading}: {common} {other}",
    "{Secret} {Word}",
    "{Account} {Word}",
)
_REPEAT_COUNTS = (0, 0, 0, 1, 1, 1, 1, 2, 2, 3, 5, 20)
_SEPARATORS = (" ", " ", " ", ". ", ", ", "\n")
_SYLLABLES = [
    consonant + vowel for consonant in "bcdfghjklmnprstvwz" for vowel in "aeiou"
]
_ALPHANUMERIC = string.ascii_letters + string.digits
_SPAN_MARKUP = re.compile(r"<(\w+)\|([^>]*)>")


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 2000, seed: int = 0, text: str = "text"
) -> DataFrame:
    """Generate `n_examples` rows of `text` and `spans`, each from one passage sampled by hash.

    If the corpus is empty or too small, random pseudowords are used as the background text.
    """
    texts = docs.select(F.col(text).alias("text"))
    sample_fraction = 3 * n_examples / max(texts.count(), 1)
    max_offset = F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(0))
    start = (
        F.floor(hashed_uniform(F.lit(seed), F.lit("start"), "text") * max_offset).cast(
            "int"
        )
        + 1
    )
    passage = F.substring(F.make_valid_utf8("text"), start, PASSAGE_CHARACTERS)
    passages = (
        texts.where(hashed_uniform(F.lit(seed), "text") < sample_fraction)
        .groupBy(F.pmod(F.xxhash64("text"), n_examples).alias("id"))
        .agg(F.min(passage).alias("passage"))
    )
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLES_SCHEMA))

    def inject_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            examples = [
                _generate_example(Random(f"{seed} {example_id}"), passage)
                for example_id, passage in rows
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    indexed_passages = docs.sparkSession.range(n_examples).join(
        F.broadcast(passages), "id", "left"
    )
    return indexed_passages.mapInArrow(inject_pii, EXAMPLES_SCHEMA)


def _generate_example(rng: Random, passage: str | None) -> dict:
    phrases = []
    for first_mention, later_mention in rng.sample(
        _MENTION_TEMPLATES, rng.randint(0, 3)
    ):
        first_mention, later_mention = _fill_templates(
            rng, first_mention, later_mention
        )
        phrases += [first_mention, *[later_mention] * rng.choice(_REPEAT_COUNTS)]
    # Add hard negatives, including capitalized words that look like later mentions but have no cue.
    for negative in rng.sample(_HARD_NEGATIVE_TEMPLATES, 3):
        negative, later_mention = _fill_templates(
            rng, negative, rng.choice(("{Word}", "{Common}"))
        )
        phrases += [negative, *[later_mention] * rng.randint(1, 2)]

    background_words = (
        passage.split(" ") if passage else [_word(rng) for _ in range(80)]
    )
    # Each part follows the `_SPAN_MARKUP.split` layout: plain text, kind, span text, plain text, ...
    parts = [[f"{word} "] for word in background_words]
    for phrase in phrases:
        left_sep, right_sep = rng.choices(_SEPARATORS, k=2)
        if rng.random() < 0.2:
            left_sep = f". {_word(rng).title()} "
        padded_phrase = f"{_word(rng)}{left_sep}{phrase}{right_sep}{_word(rng)} "
        parts.insert(rng.randint(0, len(parts)), _SPAN_MARKUP.split(padded_phrase))

    text, spans = "", []
    for prefix, *segments in parts:
        text += prefix
        for kind, span_text, suffix in zip(
            segments[::3], segments[1::3], segments[2::3]
        ):
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(span_text)}
            )
            text += span_text + suffix
    return {"text": text, "spans": spans}


def _fill_templates(rng: Random, *templates: str) -> list[str]:
    """Render all templates with the same randomly chosen cues and synthetic values."""
    values = {kind: rng.choice(words.split()) for kind, words in CUES.items()}
    values |= {name: _word(rng) for name in ("first", "last", "word")}
    values |= {
        "common": rng.choice(COMMON_WORDS),
        "other": rng.choice(COMMON_WORDS),
        "abstract": values["word"].ljust(4, "a") + rng.choice(COMMON_SUFFIXES),
        "heading": values[
            rng.choice(("greeting", "role", "account", "secret", "phone"))
        ],
    }
    values |= {name.title(): value.title() for name, value in values.items()}
    values |= {
        "LAST": values["last"].upper(),
        "hex": "".join(rng.choices("0123456789abcdef", k=rng.choice((16, 32, 40)))),
        "mixed": "".join(rng.choices(_ALPHANUMERIC, k=rng.randint(8, 40))),
    }
    for name in ("n2", "n3", "m3", "n4"):
        values[name] = "".join(rng.choices(string.digits, k=int(name[1])))
    return [template.format_map(values) for template in templates]


def _word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=6))[: rng.randint(3, 11)]
