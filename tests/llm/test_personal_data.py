"""Tests for PII detection and disclosure scores against pure Python references. All PII here is synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from landfall.llm import personal_data
from landfall.llm.personal_data import DisclosurePolicy, revealing_terms, sanitise
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_texts
from tests.support import get_physical_plan, collect_sorted


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def test_entity_spans_match_reference_regexes(docs):
    numbers = ["255.", "256.", "0009.", "1.2.3.4", "+1 555 0100", "4111 1111 1111 1111"]
    fragments = [*"a@._-+ (1\né😀", "b.c", "x@y.z", *numbers]
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(fragments, 3000, 14)]
    sanitised_df = sanitise(docs(texts), DisclosurePolicy(min_texts=10**6))
    assert "Python" not in get_physical_plan(
        sanitised_df
    ) and "Arrow" not in get_physical_plan(sanitised_df)
    kind_counts = Counter()
    for row in sanitised_df.collect():
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in PII_PATTERNS.items()
            for match in re.finditer(pattern, row.text or "")
            if is_valid(match[0])
        ]
        assert [span[:3] for span in row.spans] == expected, row.text
        redacted_positions = {
            pos for start, end, _ in expected for pos in range(start, end)
        }
        remaining_text = row.text and "".join(
            char for pos, char in enumerate(row.text) if pos not in redacted_positions
        )
        assert (
            row.sanitised_text and re.sub(r"\[[A-Z]+]", "", row.sanitised_text)
        ) == remaining_text
        kind_counts.update(kind for _, _, kind in expected)
    assert len(kind_counts) == 4 and min(kind_counts.values()) > 100


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(docs):
    contact_list = " ".join(f"é{i} u{i}@example.org" for i in range(20_000))
    texts = [
        "1" * 10**6,
        "1 " * 10**5,
        "a" * 10**6 + "@",
        "a@b" + ".c" * 10**5,
        "+1" * 10**5,
        contact_list,
    ]
    span_stats_df = sanitise(docs(texts)).selectExpr(
        "doc_id", "size(spans) n", "get(spans, size(spans) - 1).end last_end"
    )
    assert collect_sorted(span_stats_df.dropna()) == [
        (3, 1, 200_003),
        (5, 20_000, len(contact_list)),
    ]


def test_disclosure_matches_normalised_pmi(docs, hostile):
    rng = random.Random(0)
    policy = DisclosurePolicy(max_disclosure=0.35, min_texts=2)
    tokens = [f"w{i}" for i in range(60)] + [f"p{i}@example.org" for i in range(8)]
    texts = [rng.choices(tokens, k=rng.randint(0, 9)) for _ in range(300)]
    texts += texts[:50]
    doc_freq = Counter(token for text in texts for token in set(text))
    cooccurrences = Counter()
    distinct_texts = defaultdict(set)
    for text in texts:
        pairs = {
            (entity, term)
            for entity in text
            for term in text
            if "@" in entity and "@" not in term
        }
        cooccurrences.update(pairs)
        for pair in pairs:
            distinct_texts[pair].add(tuple(text))
    expected = {}
    for (entity, term), count in cooccurrences.items():
        pmi = math.log(count * len(texts) / (doc_freq[entity] * doc_freq[term]))
        disclosure = pmi / math.log(len(texts) / doc_freq[entity])
        if len(distinct_texts[entity, term]) >= 2 and disclosure >= 0.35:
            expected[term] = max(disclosure, expected.get(term, 0))
    terms_df = revealing_terms(docs([" ".join(text) for text in texts]), policy)
    assert 5 < len(expected) < 55 and dict(
        collect_sorted(terms_df.select("term", "disclosure"))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_revealing_terms_are_generalised_or_removed_across_corpus(
    docs, hostile, monkeypatch, most_broadcast
):
    monkeypatch.setattr(personal_data, "MAX_BROADCAST_TERMS", most_broadcast)
    mentions = [f"Note {i}: Zyxa Thornwick, ZT@example.org" for i in range(30)]
    duplicates = ["Quillfeather wrote to q@example.org"] * 9
    clean_texts = [f"Note {i % 30} on the example org zt" for i in range(300)]
    docs_df = docs(["😀 İ THORNWICK met zyxa.", *mentions, *duplicates, *clean_texts])
    rows = collect_sorted(sanitise(docs_df).select("doc_id", "sanitised_text"))
    assert [text for _, text in rows] == [
        "😀 İ TH* met [REMOVED].",
        *(f"Note {i}: [REMOVED] Th*, [EMAIL]" for i in range(30)),
        *["Quillfeather wrote to [EMAIL]"] * 9,
        *clean_texts,
    ]


def test_entity_in_every_document_has_no_revealing_terms(docs):
    assert revealing_terms(
        docs([f"mail {i} a@example.org" for i in range(5)])
    ).isEmpty()


def test_author_name_is_redacted_regardless_of_distance_to_email(docs):
    bodies = ["and so on " * count for count in (20, 200, 2000)]
    clean_texts = [f"By and so on {i}" for i in range(40)]
    sanitised_df = sanitise(
        docs([*(f"By Thornwick {body}zt@example.org" for body in bodies), *clean_texts])
    )
    expected = [*(f"By [REMOVED] {body}[EMAIL]" for body in bodies), *clean_texts]
    assert collect_sorted(sanitised_df.select("doc_id", "sanitised_text")) == list(
        enumerate(expected)
    )


def test_name_inside_email_address_is_excluded_from_term_counts(docs):
    texts = [f"{i} {'Thornwick' * (i < 3)} thornwick@example.org" for i in range(9)]
    terms_df = revealing_terms(docs([*texts, *["other"] * 40]))
    assert collect_sorted(terms_df.select("term", "disclosure")) == [("thornwick", 1)]


def test_flags_all_names_in_near_duplicate_contact_lists(docs):
    contact_list = " ".join(f"name{i} u{i}@example.org" for i in range(10_000))
    assert (
        revealing_terms(
            docs([*(f"{contact_list} {suffix}" for suffix in "abc"), "other"])
        ).count()
        == 10_000
    )
