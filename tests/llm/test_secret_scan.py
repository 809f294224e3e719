"""Tests for secret patterns, randomness tests and false discovery rate control. All keys here are synthetic."""

import random
import re

import numpy as np
import pytest

from landfall.llm.arrays import lengths_to_offsets
from landfall.llm.randomness import (
    ENCODINGS,
    TESTS,
    combine_p_values,
    run_randomness_tests,
)
from landfall.llm.secret_scan import find_secrets, compute_q_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_random_texts,
    generate_prose,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def generate_random_keys(encoding, length, count):
    rng = random.Random(f"{encoding}{length}")
    return [
        "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


def battery(strings):
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    encoding_indices, p_values = run_randomness_tests(
        data, lengths_to_offsets(lengths)[:-1], lengths
    )
    return [list(ENCODINGS)[i] for i in encoding_indices], p_values


def test_secret_spans_match_reference_regexes(docs):
    keywords = [
        "Token=",
        "api_KEY",
        "\N{LATIN SMALL LETTER LONG S}ecret=",
        "to\N{KELVIN SIGN}en=",
    ]
    fragments = [
        *"=: '\"\né😀",
        *keywords,
        "AKIA",
        "ABCDEFGH",
        "0123abcd",
        "0123abcd" * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(fragments, 3000, 14),
        "a" * 10**6,
        "token: abcdef " * 20_000,
    ]
    seen_kinds = set()
    for row in find_secrets(docs(texts)).collect():
        expected = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, row.text or "")
            if len(match[group]) >= min_length
        ]
        assert [span[:3] for span in row.spans if span.kind != "random"] == sorted(
            expected, key=lambda span: span[1]
        )
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_string_rejection_rate_matches_significance_level(encoding):
    inferred_encodings, p_values = battery(generate_random_keys(encoding, 400, 1000))
    assert (
        set(inferred_encodings) == {encoding}
        and (combine_p_values(p_values) < 1e-5).mean() < 0.01
    )
    rejection_rates = dict(zip(TESTS, (p_values < 0.1).mean(axis=0)))
    assert rejection_rates.pop("group_uniformity") < 0.14 and all(
        0.06 < rate < 0.14 for rate in rejection_rates.values()
    )


@pytest.mark.parametrize(
    ("string", "failing"),
    [
        ("0123456789abcdef" * 4, {"runs", "serial_correlation"}),
        ("08192a3b4c5d6e7f" * 4, {"runs", "serial_correlation"}),
        ("00ff" * 16, {"symbol_uniformity"}),
    ],
)
def test_patterned_strings_fail_expected_randomness_tests(string, failing):
    assert {
        name for name, p_value in zip(TESTS, battery([string])[1][0]) if p_value < 1e-3
    } == failing


def test_q_values_follow_step_up_procedure():
    candidate_counts = np.array([[[900.0, 60, 30, 10]]])
    decoy_fractions = np.array([[[0.944, 0.05, 0.002, 0.004]]])
    assert compute_q_values(candidate_counts, decoy_fractions)[0, 0] == pytest.approx(
        [np.inf, 56 / 100, 6 / 40, 6 / 40]
    )


def test_detects_keys_among_thousands_of_long_words(docs):
    rng = random.Random(0)
    syllables = [syllable for syllable in SYLLABLES if syllable.isascii()]
    long_words = [
        "".join(rng.choices(syllables, k=rng.randint(9, 16))) for _ in range(5000)
    ]
    non_secrets = [
        *long_words,
        *map(str.title, long_words),
        "/usr/share/doc/some-package/examples",
        "A" * 40,
        "ab12" * 9,
    ]
    encodings = ("upper_hex", "base32", "lower_base36", "base62", "base64")
    keys = [
        key
        for encoding in encodings
        for length in (20, 32, 70)
        for key in generate_random_keys(encoding, length, 20)
    ]
    rows = find_secrets(
        docs(
            [
                f"{generate_prose(20, seed)} 😀 {token} end"
                for seed, token in enumerate(non_secrets + keys)
            ]
        )
    ).collect()
    detected = {
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "random"
    }
    assert len(detected & set(keys)) >= 0.97 * len(keys) and len(
        detected - set(keys)
    ) <= 0.02 * len(detected)


def test_standalone_and_assigned_keys_are_each_reported_once(docs):
    (key,) = generate_random_keys("base62", 40, 1)
    rows = find_secrets(docs([key, f"token={key}"])).orderBy("doc_id").collect()
    spans = [span[:4] for row in rows for span in row.spans]
    assert spans == [("random", 0, 40, "base62"), ("assign", 0, 46, "base62")]


def test_q_values_distinguish_keys_from_placeholders(docs):
    (key,) = generate_random_keys("hex", 40, 1)
    texts = [
        f"é token = '{key}'",
        f"token = '{'0' * 40}'",
        "password: changeme",
        f"secret={'x' * 30}.{key}",
    ]
    rows = find_secrets(docs(texts)).orderBy("doc_id").collect()
    actual_spans = [
        [(span.kind, span.encoding, span.q_value is not None) for span in row.spans]
        for row in rows
    ]
    key_spans = [("assign", "hex", True), ("hex", "hex", True)]
    assert actual_spans == [
        key_spans,
        [("assign", "decimal", False), ("hex", "decimal", False)],
        [("assign", None, False)],
        key_spans,
    ]
    assert all(span.q_value <= 0.01 for span in rows[0].spans)


@pytest.mark.parametrize("length", [12, 16, 19])
def test_detects_short_keys_but_not_same_length_words_or_numbers(docs, length):
    rng = random.Random(0)
    syllables = [syllable for syllable in SYLLABLES if syllable.isascii()]
    long_words = [
        "".join(rng.choices(syllables, k=length))[:length] for _ in range(1000)
    ]
    non_secrets = [
        *long_words,
        *map(str.title, long_words),
        *map(str.upper, long_words),
    ]
    # Synthetic account numbers and keys.
    non_secrets += generate_random_keys("decimal", length, 200)
    keys = [
        key
        for encoding in ("hex", "base32", "base62")
        for key in generate_random_keys(encoding, length, 50)
    ]
    rows = find_secrets(
        docs(
            [
                f"{generate_prose(20, seed)} {token} end"
                for seed, token in enumerate(non_secrets + keys)
            ]
        )
    ).collect()
    detected = {row.text[span.start : span.end] for row in rows for span in row.spans}
    assert len(detected & set(keys)) >= 0.9 * len(keys) and len(
        detected - set(keys)
    ) <= 0.02 * len(detected)


def test_short_assigned_key_has_low_q_value(docs):
    (key,) = generate_random_keys("base62", 16, 1)
    (span,) = find_secrets(docs([f"token={key}"])).first().spans
    assert span[:4] == ("assign", 0, 22, "base62") and span.q_value <= 0.01
