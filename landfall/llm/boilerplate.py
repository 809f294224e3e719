"""Remove boilerplate: lines shared by many distinct sites, regardless of their frequency within a site.

Lines are split on ``\\n``, trimmed of surrounding whitespace and compared by 64-bit hash. Blank lines
are never boilerplate. Null sites are excluded from site counts, but their documents are still cleaned.

A *long* line (three or more words) rarely repeats by chance, so it has a lower site threshold.
However, near-duplicate documents also share long lines and must keep them. A site is therefore
counted separately only if the line appears in an *original*: a document in which most phrases are
unique among the documents containing candidate lines. All other sites together count as one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column, once, optimizer_barrier
from landfall.llm.frames import row_key, text_column, with_struct_fields, join_findings
from landfall.operators.skew import get_first_row_per_key, skew_aware_join
from landfall.scratch import materialize, new_scratch_path, scratch_scope

# An estimate is trusted only if it is this many standard errors away from the threshold.
_CONFIDENCE_SIGMAS = 6
_LONG_LINE = r"^\s*+\S++\s++\S++\s++\S"
# Number of consecutive words per phrase (shingle). A shorter line forms a single phrase.
_PHRASE_WORDS = 4


def count_sites_per_line(
    lines: DataFrame, min_sites: int, log_registers: int = 10
) -> DataFrame:
    """Count distinct ``site`` values per ``line`` hash, returning ``n_sites`` and an ``is_exact`` flag.

    Each task keeps one HyperLogLog sketch per line and the aggregation merges them, so a line on
    millions of sites costs no more than ``2**log_registers`` registers. Exact counts are computed
    only for lines whose estimate is within the error margin of ``min_sites``.
    """
    margin = math.ceil(
        _CONFIDENCE_SIGMAS * 1.04 / math.sqrt(2**log_registers) * min_sites
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", log_registers))
    estimates = materialize(lines.groupBy("line").agg(estimate.alias("n_sites")))
    is_near_threshold = F.col("n_sites").between(min_sites - margin, min_sites + margin)
    exact_counts = (
        _filter_by_line_hash(lines, estimates.filter(is_near_threshold))
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    return exact_counts.withColumn("is_exact", F.lit(True)).unionByName(
        estimates.filter(~is_near_threshold).withColumn("is_exact", F.lit(False))
    )


def strip_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    site: str = "source",
    key: str = "doc_id",
    text: str = "text",
    min_sites_if_long: int = 3,
) -> DataFrame:
    """Strip lines found on at least ``min_sites`` sites from each text, keeping every row of ``docs``.

    Long lines use the ``min_sites_if_long`` threshold, unless they are shared by near-duplicates.
    Adds ``n_lines`` (the original line count) and ``n_removed``. Null text stays null and has no lines.
    """
    removals = _find_boilerplate_lines(
        docs, min_sites, min_sites_if_long, site, key, text, sparing=False
    )
    joined, findings_col = join_findings(docs, removals, key, text)
    removed_line_numbers = F.col(findings_col)["line_numbers"]
    output_fields = F.struct(
        _remove_lines(text_column(text), removed_line_numbers).alias(text),
        F.coalesce(F.array_size(F.split(text_column(text), "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(removed_line_numbers), F.lit(0))
        .cast("long")
        .alias("n_removed"),
    )
    return with_struct_fields(joined, output_fields).drop(findings_col)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    site: str = "source",
    key: str = "doc_id",
    text: str = "text",
    min_sites_if_long: int = 3,
) -> DataFrame:
    """Like ``strip_boilerplate``, but add no columns and drop documents that are entirely boilerplate.

    Such a document may be an article syndicated across many sites. To keep it in the corpus, the
    duplicate with the smallest key is retained unchanged. Rows with blank or null text are kept.
    """
    removals = _find_boilerplate_lines(
        docs, min_sites, min_sites_if_long, site, key, text, sparing=True
    )
    joined, findings_col = join_findings(docs, removals, key, text)
    retained_docs = joined.filter(
        ~F.col(findings_col)["is_everything"].eqNullSafe(True)
    )
    return retained_docs.withColumn(
        text, _remove_lines(text_column(text), F.col(findings_col)["line_numbers"])
    ).drop(findings_col)


def _find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int,
    min_sites_if_long: int,
    site: str,
    key: str,
    text: str,
    sparing: bool,
) -> DataFrame:
    """Return each affected document's boilerplate ``line_numbers``, with ``is_everything`` set if no content remains."""
    if min(min_sites, min_sites_if_long) < 2:
        raise ValueError("boilerplate is shared by at least two sites")
    spark = docs.sparkSession
    path = new_scratch_path(spark, "removals")
    with scratch_scope(spark):
        lines = materialize(_lines(docs, site, key, text))
        shared_lines = materialize(
            count_sites_per_line(lines, min_sites).filter(F.col("n_sites") > 1)
        )
        frequent_lines = shared_lines.filter(F.col("n_sites") >= min_sites).select(
            "line"
        )
        long_lines = _filter_by_line_hash(
            lines.filter("is_long AND site IS NOT NULL"),
            shared_lines.filter(F.col("n_sites") < min_sites),
        )
        candidates = materialize(
            _filter_by_line_hash(
                long_lines, _filter_by_min_sites(long_lines, min_sites_if_long)
            )
        )
        original_doc_lines = _filter_lines_in_original_docs(
            candidates,
            _extract_phrase_hashes(docs, candidates, frequent_lines, site, key, text),
        )
        boilerplate = frequent_lines.union(
            _filter_by_min_sites(original_doc_lines, min_sites_if_long - 1)
        )
        by_document = _filter_by_line_hash(lines, boilerplate).groupBy(
            "document", "content", "n_filled"
        )
        line_numbers = by_document.agg(
            F.collect_set("line_number").alias("line_numbers")
        )
        removals = line_numbers.withColumn(
            "is_everything", F.size("line_numbers") == F.col("n_filled")
        )
        if sparing:
            removals = materialize(removals)
            canonical_docs = get_first_row_per_key(
                removals.filter("is_everything"),
                ["content"],
                [F.asc_nulls_last("document.id")],
            )
            removals = removals.join(
                canonical_docs.select("document"), "document", "left_anti"
            )
        return materialize(
            removals.select(
                "document", F.struct("line_numbers", "is_everything").alias("found")
            ),
            path,
        )


def _lines(docs: DataFrame, site: str, key: str, text: str) -> DataFrame:
    """Return one narrow row of hashes per non-blank line, so that counting sites shuffles no text."""

    def build_line_struct(line: Column) -> Column:
        return F.struct(
            _line_hash(line).alias("line"), line.rlike(_LONG_LINE).alias("is_long")
        )

    hashed = docs.select(
        row_key(key, text).alias("document"),
        F.xxhash64(text_column(text)).alias("content"),
        F.when(column(site).isNotNull(), F.xxhash64(column(site))).alias("site"),
        optimizer_barrier(
            F.transform(F.split(text_column(text), "\n"), build_line_struct)
        ).alias("lines"),
    ).withColumn("n_filled", F.size(F.array_compact("lines.line")))
    exploded = hashed.select("*", F.posexplode("lines").alias("line_number", "entry"))
    return (
        exploded.select("*", "entry.*")
        .drop("lines", "entry")
        .filter(F.col("line").isNotNull())
    )


def _line_hash(line: Column) -> Column:
    return once(
        F.btrim(line, F.lit(" \t\v\f\r")),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _filter_by_min_sites(lines: DataFrame, min_sites: int) -> DataFrame:
    site_counts = lines.groupBy("line").agg(F.count_distinct("site").alias("n_sites"))
    return site_counts.filter(F.col("n_sites") >= min_sites).select("line")


def _extract_phrase_hashes(
    docs: DataFrame,
    candidates: DataFrame,
    frequent_lines: DataFrame,
    site: str,
    key: str,
    text: str,
) -> DataFrame:
    """Return ``phrase`` hashes per ``holder`` (document and site) in ``candidates``, excluding ``frequent_lines``."""
    candidate_docs = materialize(
        candidates.select("document", F.lit(True).alias("found")).distinct()
    )
    projected = docs.select(column(key), text_column(text), column(site)).toDF(
        "id", "text", "site"
    )
    joined, findings_col = join_findings(
        projected.filter("site IS NOT NULL"), candidate_docs, "id", "text"
    )
    lines = joined.filter(F.col(findings_col)).select(
        F.xxhash64(row_key("id", "text"), F.xxhash64("site")).alias("holder"),
        F.explode(F.split("text", "\n")).alias("line"),
    )

    def hash_phrases(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _PHRASE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, _PHRASE_WORDS))
        )

    phrases = once(F.regexp_extract_all("line", F.lit(r"\S+"), 0), hash_phrases).alias(
        "phrases"
    )
    hashed = materialize(
        lines.select(
            "holder", _line_hash(F.col("line")).alias("line"), phrases
        ).dropna()
    )
    content_lines = skew_aware_join(
        hashed, materialize(frequent_lines), ["line"], "left_anti", has_copies=True
    )
    return content_lines.select("holder", F.explode("phrases").alias("phrase"))


def _filter_lines_in_original_docs(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """Keep the ``lines`` of documents in which most ``phrases`` are unique to that document."""
    phrase_stats = phrases.groupBy("phrase").agg(
        F.min("holder").alias("holder"),
        F.max("holder").alias("last"),
        F.count("*").alias("times"),
    )
    unique_counts = (
        phrase_stats.filter(F.col("holder") == F.col("last"))
        .groupBy("holder")
        .agg(F.sum("times").alias("n_own"))
    )
    original_docs = unique_counts.join(
        phrases.groupBy("holder").count(), "holder"
    ).filter(2 * F.col("n_own") > F.col("count"))
    keyed_lines = lines.withColumn("holder", F.xxhash64("document", "site"))
    return skew_aware_join(
        keyed_lines,
        materialize(original_docs.select("holder")),
        ["holder"],
        "left_semi",
        has_copies=True,
    )


def _filter_by_line_hash(lines: DataFrame, line_hashes: DataFrame) -> DataFrame:
    """Semi-join ``lines`` with ``line_hashes``, which are materialized first so the join has size statistics."""
    return skew_aware_join(
        lines,
        materialize(line_hashes.select("line")),
        ["line"],
        "left_semi",
        has_copies=True,
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        once(F.split(text, "\n"), join_remaining_lines)
    )
