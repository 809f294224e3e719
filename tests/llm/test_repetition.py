"""Tests that rolling-hash repetition coverage matches a reference that compares words directly."""

import re
from collections import Counter

import pytest

from landfall.llm.repetition import RepetitionLimits, measure_repetition
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_texts, generate_prose
from tests.support import get_physical_plan, collect_sorted

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_repetition_stats(text):
    words = WORD.findall(text)
    line_counts = Counter(line for line in text.split("\n") if WORD.search(line))
    word_chars = len("".join(words))

    def get_repeated_ngram_words(size):
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        counts = Counter(ngrams)
        positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }
        return [words[pos] for pos in positions]

    duplicate_line_chars = sum(
        count * len("".join(WORD.findall(line)))
        for line, count in line_counts.items()
        if count > 1
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(get_repeated_ngram_words(3)),
        "line_coverage": duplicate_line_chars / (word_chars or 1),
        **{
            f"ngram_coverage_{size}": len("".join(get_repeated_ngram_words(size)))
            / (word_chars or 1)
            for size in (3, 5, 7, 10)
        },
    }


def test_repetition_metrics_match_reference(docs):
    fragments = [
        "a ",
        "a ",
        "é ",
        "a b c d ",
        "longerthaneightbytes ",
        "longerthaneightbyteS ",
        "<#>",
        "\n",
        "\r\n",
        "\0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(fragments, 400, 60),
        generate_prose(100_000, 1) * 2,
    ]
    for row in measure_repetition(docs(texts)).drop("text").collect():
        expected = reference_repetition_stats(texts[row.doc_id] or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected), texts[
            row.doc_id
        ]


def test_filter_flags_at_threshold_boundaries(docs):
    def make_unique_text(prefix, count):
        return " ".join(f"{prefix}{i:03d}" for i in range(count))

    def make_text_with_repeated_passage(length):
        return f"{make_unique_text('a', length)} {make_unique_text('b', 100 - 2 * length)} {make_unique_text('a', length)}"

    texts = [
        make_unique_text("a", 49),
        make_unique_text("a", 50),
        *map(make_text_with_repeated_passage, (15, 16, 25, 26)),
    ]
    rows = collect_sorted(
        measure_repetition(docs(texts)).select("doc_id", "base_failed", "kept")
    )
    assert [row[1:] for row in rows] == [(1, 0), (0, 1), (0, 1), (0, 0), (0, 0), (1, 0)]


def test_filter_applies_custom_limits_and_evaluates_udf_once(docs):
    limits = RepetitionLimits(min_words=0, ngram_coverage={1: 0.5})
    filtered_df = measure_repetition(docs([None, "a b a c", "a b a"]), limits).filter(
        "kept"
    )
    assert collect_sorted(filtered_df.select("doc_id", "ngram_coverage_1")) == [
        (0, 0),
        (1, 0.5),
    ]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
