"""Tests suffix-automaton decontamination against a brute-force sliding-window reference."""

import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall import scratch
from landfall.llm.decontamination import (
    Benchmark,
    find_contamination,
    remove_contamination,
)
from landfall.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_texts,
    generate_prose,
    words,
)
from tests.support import get_physical_plan, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return WORD.findall((text or "").encode().lower().decode())


def contains_sublist(sequence, sublist):
    return any(
        sequence[start : start + len(sublist)] == sublist
        for start in range(len(sequence) + 1)
    )


def reference_contamination(text, items, max_words, max_coverage):
    tokens = normal(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, normal(item)) for item_id, item in items if normal(item)
    ):
        window_size = min(max_words, math.ceil(max_coverage * len(item)))
        for start in range(len(tokens) - window_size + 1):
            if contains_sublist(item, tokens[start : start + window_size]):
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=5),
    st.lists(st.integers(0, 3)),
)
def test_automaton_finds_longest_match_at_each_position(items, tokens):
    lengths = [
        length for _, length in SuffixAutomaton(items, [1] * len(items)).match(tokens)
    ]
    assert lengths == [
        max(
            size
            for size in range(end + 1)
            if any(contains_sublist(item, tokens[end - size : end]) for item in items)
        )
        for end in range(1, len(tokens) + 1)
    ]


@pytest.mark.parametrize(
    ("max_words", "max_coverage", "block_bytes"),
    [(10, 1, 10**6), (4, 1, 10**6), (6, 0.5, 10**6), (5, 1, 150)],
)
def test_hits_match_sliding_window_reference(
    docs, frame, max_words, max_coverage, block_bytes
):
    vocabulary = ["a ", "A, ", "é\n", "É-", "b_"]
    items = [
        *enumerate(
            text
            for text in generate_random_texts(vocabulary, 14, 16, seed=1)
            if len(text) > 6
        )
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "b b b"),
        (101, None),
        (102, "?!"),
        (103, "here"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(vocabulary, 120, 40),
        *(f"😀 {item} x" for _, item in items),
    ]
    result_df = find_contamination(
        docs(texts),
        Benchmark(frame(items, ITEMS_SCHEMA), max_words, max_coverage, block_bytes),
    )
    for row in result_df.collect():
        hit_positions = [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            row.text, items, max_words, max_coverage
        )
        assert row.n_hit == len(hit_positions) and bool(row.longest_match) == bool(
            hit_positions
        )
        if row.longest_match >= max_words:
            long_items = [
                item for item in items if len(normal(item[1])) > row.longest_match
            ]
            assert not reference_contamination(
                row.text, long_items, row.longest_match + 1, 1
            )[1]
        for span in row.spans:
            assert (
                normal(row.text[span.start : span.end])
                == normal(row.text)[span.first_word : span.end_word]
            )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_total_coverage_matches_trigram_reference(docs, frame, block_bytes):
    vocabulary = ["a ", "b, ", "é\n", "c-"]
    items = [*enumerate(generate_random_texts(vocabulary, 14, 18, seed=1))]
    benchmark = Benchmark(
        frame(items, ITEMS_SCHEMA), block_bytes=block_bytes, max_total_coverage=0.75
    )
    n_noncontiguous = 0
    for row in find_contamination(
        docs([*EDGE_CASE_TEXTS, *generate_random_texts(vocabulary, 120, 50)]), benchmark
    ).collect():
        tokens, (_, contiguous_hits, matched_ids) = normal(
            row.text
        ), reference_contamination(row.text, items, 10, 1)
        hit_positions = set(contiguous_hits)
        for item_id, item in ((item_id, normal(item)) for item_id, item in items):
            matches = [
                (i, j)
                for i in range(len(tokens))
                for j in range(len(item) - 2)
                if tokens[i:][:3] == item[j:][:3]
            ]
            if matches and len(
                {j + offset for _, j in matches for offset in range(3)}
            ) >= 0.75 * len(item):
                hit_positions.update(
                    i + offset for i, _ in matches for offset in range(3)
                )
                matched_ids.append(str(item_id))
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == sorted(hit_positions)
        assert row.item_ids == sorted(set(matched_ids)) and bool(
            row.longest_match
        ) == bool(hit_positions)
        n_noncontiguous += len(hit_positions) > len(contiguous_hits)
    assert n_noncontiguous > 10


def test_removes_contaminated_spans_and_preserves_clean_documents(docs, frame):
    item = words(30, 1)
    passage = " ".join(item[5:20])
    too_short = " ".join(item[:9])
    long_text = generate_prose(200_000, 2)
    upper_passage = passage.encode().upper().decode()
    texts = [
        f"Né 😀 ({upper_passage}) end",
        f"{passage}!",
        f"{long_text} 1 {passage}",
        too_short,
        None,
        "",
    ]
    cleaned_df = remove_contamination(
        docs(texts), Benchmark(frame([(1, " ".join(item))], ITEMS_SCHEMA))
    )
    assert collect_sorted(cleaned_df) == [
        (0, "Né 😀 (…) end"),
        (2, f"{long_text} 1 …"),
        (3, too_short),
        (4, None),
        (5, ""),
    ]
    assert get_physical_plan(cleaned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(cleaned_df)


def test_multi_block_matches_single_block_without_persisting_text(
    spark, frame, hostile, tmp_path, monkeypatch
):
    items = [(i, " ".join(words(15, i))) for i in range(12)]
    contaminated = [
        (i % 3 or None, f"{items[i][1]} 1 {items[i - 5][1]} 2") for i in range(12)
    ]
    clean = [(i, generate_prose(50, 100 + i)) for i in range(30)]
    docs_df = frame(
        [*contaminated, *contaminated[:4], *clean, (None, None)], DOCS_SCHEMA
    ).withColumn("found", F.lit("mine"))
    expected_df = find_contamination(docs_df, Benchmark(frame(items, ITEMS_SCHEMA)))

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    result_df = find_contamination(
        docs_df, Benchmark(frame(items, ITEMS_SCHEMA), block_bytes=300)
    )
    assert result_df.columns == expected_df.columns and collect_sorted(
        result_df
    ) == collect_sorted(expected_df)
    scratch_df = spark.read.parquet(*map(str, tmp_path.iterdir()))
    assert (scratch_df.columns, scratch_df.count() <= len(contaminated)) == (
        ["document", "found"],
        True,
    )


def test_removing_span_does_not_create_new_match(docs, frame):
    benchmark = Benchmark(
        frame([(1, "outer left outer right"), (2, "inner words")], ITEMS_SCHEMA)
    )
    cleaned_df = remove_contamination(
        docs(["outer left inner words outer right"]), benchmark
    )
    assert collect_sorted(
        find_contamination(cleaned_df, benchmark).select("n_words", "n_hit")
    ) == [(5, 0)]


def test_empty_benchmark_leaves_documents_unchanged(docs, frame):
    docs_df = docs(EDGE_CASE_TEXTS)
    assert collect_sorted(
        remove_contamination(docs_df, Benchmark(frame([], ITEMS_SCHEMA)))
    ) == collect_sorted(docs_df)
