"""Small test corpora. All text, including addresses, numbers and keys, is synthetic."""

from __future__ import annotations

import random

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = (
    "an ber chi do en fa gu hé ing jo ka le mo ñu or pre qui ro st the u ver".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\v\f\r",
    "a",
    "A b",
    "a b c",
    " two  spaces ",
    "line\r\nline\r\nline",
    "\0nul\0 \0",
    "no\u00a0break\u2028here\u0085now\x1cor",
    "ÉCOLE École İstanbul ΟΔΟΣ \u212a",
    "😀 👩\u200d👩\u200d👧 𝔘𝔫𝔦 漢字かな",
    "\ufeffmark \ufffd ▁piece▁",
    "<s> </s> <unk> <0x41>",
    "x " * 40,
]
# Names that collide with the operators' output and intermediate columns.
COLLIDING_NAMES = """
    SCORE predicted verdict _verdict kept n_words spans matches n_hit document _document found content site line n_lines
    id part place block held_out fingerprint first component_id token_ids term _rank _salt a.b
""".split()


def words(count: int, seed: int) -> list[str]:
    """Generate synthetic words, with short words occurring more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(count)
    ]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate ``n_words`` synthetic words, grouped into sentences and lines."""
    rng = random.Random(seed)
    tokens = words(n_words, seed)
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_random_texts(
    vocabulary: list[str], count: int, max_tokens: int, seed: int = 0
) -> list[str]:
    """Generate random texts from a small ``vocabulary``, so ties, overlaps and duplicates are common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(vocabulary, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]
