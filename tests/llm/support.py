"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random text from a vocabulary of a few hundred words."""
    rng = random.Random(seed)
    syllables = ["ba", "lo", "mi", "ne", "su", "ré", "ko"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, ties, duplicates and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one\x0bTWO"),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(6)),
        (8, generate_text(8, 120_000)),
        (9, "x" * 30_000),
        (10, "Ünï ÇÖDE 漢字 😀 é \xa0 \x07 <|endoftext|> it's 12.5%"),
        (None, generate_text(11)),
        (None, None),
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
