"""Tests that boilerplate removal applies the distinct-site threshold exactly, though most counts are approximate."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from landfall.llm.boilerplate import (
    count_sites_per_line,
    remove_boilerplate,
    strip_boilerplate,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, words
from tests.support import assert_same_rows, collect_sorted

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_removes_only_lines_at_or_above_site_threshold(frame, hostile):
    rng = random.Random(0)

    def generate_line():
        content = f"line {int(rng.expovariate(0.03))}"
        return rng.choice(["", " \r", content, content, f"\t{content} "])

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate_line() for _ in range(rng.randint(1, 6)))
            for _ in range(300)
        ),
    ]
    texts.append("line 1\nonce\n" * 30_000)
    rows = [
        (rng.choice([i, i, 7, None]), text, rng.choice([None, *"aaaaabcdefg"]))
        for i, text in enumerate(texts)
    ]
    rows += rows[20:60]
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")] |= {site} - {None}
    boilerplate = {
        content
        for content, sites in sites_by_line.items()
        if content and len(sites) >= 4
    }

    def build_expected_row(doc_id, text, site):
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if line.strip(" \t\v\f\r") not in boilerplate
        ]
        return (
            doc_id,
            site,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    result_df = strip_boilerplate(frame(rows, DOCS_SCHEMA), min_sites=4)
    assert 10 < len(boilerplate) < len(sites_by_line) - 10
    assert_same_rows(
        result_df, frame([build_expected_row(*row) for row in rows], result_df.schema)
    )


def test_low_precision_sketch_errors_never_cross_threshold(spark):
    # Line n appears on n sites, twice on each.
    lines_df = spark.range(1, 700).select(
        F.col("id").alias("line"), F.explode(F.sequence(F.lit(1), "id")).alias("n")
    )
    lines_df = lines_df.union(lines_df).withColumn("site", F.xxhash64("line", "n"))
    site_counts = count_sites_per_line(
        lines_df, min_sites=300, log_registers=7
    ).collect()
    assert len(site_counts) == 699 and all(
        (row.n_sites >= 300) == (row.line >= 300) for row in site_counts
    )
    assert {row.is_exact for row in site_counts if row.n_sites != row.line} == {False}


def test_keeps_one_copy_of_document_duplicated_across_sites(frame):
    duplicates = [
        (doc_id, "An article.\n\nIts end.", site)
        for doc_id, site in zip([5, 3, None, 9], "abcd")
    ]
    other_rows = [(10, "Own words.\nIts end.", "a"), (11, None, "a"), (12, " \n", "a")]
    cleaned_df = remove_boilerplate(
        frame(duplicates + other_rows, DOCS_SCHEMA), min_sites=3
    )
    assert collect_sorted(cleaned_df) == [
        duplicates[1],
        (10, "Own words.", "a"),
        *other_rows[1:],
    ]


def test_removes_long_lines_shared_by_three_sites(frame, hostile):
    bodies = [" ".join(words(90, seed)) for seed in range(3)]
    notice = " ".join(words(60, 9))
    expected = [
        f"{bodies[0]}\nThank you\nOn two sites",
        f"{bodies[1]}\nThank you\nOn two sites",
        f"{bodies[2]}\nThank you",
    ]
    rows = [
        (i, f"{text}\n All rights reserved.\n{notice}", "abc"[i])
        for i, text in enumerate(expected)
    ]
    result_df = strip_boilerplate(frame(rows, DOCS_SCHEMA)).select(
        "doc_id", "text", "n_removed"
    )
    assert collect_sorted(result_df) == [
        (i, text, 2) for i, text in enumerate(expected)
    ]


def test_near_duplicates_only_lose_lines_shared_with_unrelated_documents(frame):
    def make_near_duplicate(variant):
        lines = [words(20, seed) for seed in range(10)]
        for line in lines[2:]:
            line[3 * variant] = f"edit{variant}"
        return "\n".join(map(" ".join, lines))

    expected = [
        *map(make_near_duplicate, range(4)),
        make_near_duplicate(0),
        *(" ".join(words(40, seed)) for seed in (20, 21)),
    ]
    rows = [
        (i, f"{text}\nAll rights reserved.", f"site{i}")
        for i, text in enumerate(expected)
    ]
    assert collect_sorted(
        remove_boilerplate(frame(rows, DOCS_SCHEMA)).select("doc_id", "text")
    ) == list(enumerate(expected))
