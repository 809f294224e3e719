"""Cluster error messages into recurring causes without pairwise comparisons.

1. Mask variable parts, such as numbers and paths. The normalised message is called its *shape*.
2. Build templates: where several shapes differ only in one word, replace that word with a wildcard.
3. Merge a rare template into a more frequent one if it is a truncated prefix of it, or if it differs
   only by having several words in place of that template's trailing wildcard.

Steps 2 and 3 operate on distinct shapes only, and match them by hashes of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.log_lines import is_error
from landfall.operators.skew import latest, skew_aware_join, materialize_for_size_stats
from landfall.scratch import materialize

WILDCARD = "<*>"

# Patterns for the parts that vary between messages with the same cause, applied in order: stack frames
# (including truncated ones), paths, quoted names, dotted names such as hosts, and words containing digits.
MASKS = {
    r"(?m)^[ \t]++a(?:t(?: .*+)?)?$": "",
    r"\b[a-z][a-z0-9]*+://(?:[^/\n]*+/)*+\S*+": "<path>",
    r"`[^`]*+`?(?:\.`[^`]*+`?)*+|(?<!\w)'[^'\n]*+'|\"[^\"\n]*+\"": "<name>",
    r"(?<![\w.-])[A-Za-z][\w-]*+(?:\.[\w-]++)++": "<name>",
    r"(?<![\w.-])[A-Za-z_.-]*+[0-9][\w.-]*+": "<n>",
}

_MIN_VARIANTS = 3
_MIN_WORDS = 4


def normalise_message(message: Column) -> Column:
    """Strip stack frames from ``message``, mask its variable parts and collapse whitespace."""
    for pattern, mask in MASKS.items():
        message = F.regexp_replace(message, pattern, mask)
    return F.trim(F.regexp_replace(message, r"\s+", " "))


def error_causes(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per cause and affected job, with the cause's totals and an example message."""
    errors = log.filter(is_error(F.col("message"))).distinct()
    error_stats = materialize(
        skew_aware_join(
            errors,
            runs.select("run_id", "job_name"),
            ["run_id"],
            "left",
            skewed_like=log,
        )
        .groupBy(normalise_message(F.col("message")).alias("shape"), "job_name")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.min("message").alias("example"),
            F.min("logged_at").alias("first_seen_at"),
            F.max("logged_at").alias("last_seen_at"),
        )
    )
    shapes = error_stats.groupBy("shape").agg(F.sum("errors").alias("errors"))
    causes = materialize(_merge_rare_templates(materialize(_with_templates(shapes))))
    job_stats = materialize(
        skew_aware_join(error_stats, causes, ["shape"])
        .groupBy("cause", "job_name")
        .agg(
            F.sum("errors").alias("job_errors"),
            F.min(F.struct("merged", "example")).alias("_example"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    cause_totals = job_stats.groupBy("cause").agg(
        F.min("_example")["example"].alias("example"),
        F.sum("job_errors").alias("cause_errors"),
        F.count("job_name").alias("cause_jobs"),
    )
    return skew_aware_join(
        job_stats, materialize_for_size_stats(cause_totals), ["cause"]
    ).select(
        *cause_totals.columns, "job_name", "job_errors", "first_seen_at", "last_seen_at"
    )


def _explode_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per word, with hashes of the preceding words and of all other words in its text.

    Rows carry a digest instead of the full text, so output size is not quadratic in message length.
    """
    hashed = df.withColumn("digest", F.sha2(text_col, 256))
    words = hashed.select(
        "digest", "errors", F.posexplode(F.split(text_col, " ")).alias("place", "word")
    )
    word_hash = F.xxhash64("place", "word")
    running_window = Window.partitionBy("digest").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return words.withColumns(
        {
            "before": F.bit_xor(word_hash).over(running_window).bitwiseXOR(word_hash),
            "others": F.bit_xor(word_hash).over(full_window).bitwiseXOR(word_hash),
            "words": F.count(F.lit(1)).over(full_window),
        }
    )


def _with_templates(shapes: DataFrame) -> DataFrame:
    """Add a ``template`` column: the shape with its most variable word, if any, replaced by a wildcard."""
    words = _explode_words(shapes, "shape").filter(F.col("words") >= _MIN_WORDS)
    variant_counts = (
        words.groupBy("others", "place").count().filter(F.col("count") >= _MIN_VARIANTS)
    )
    wildcards = latest(
        skew_aware_join(words, variant_counts, ["others", "place"]),
        ["digest"],
        ["count", "place"],
    )
    masked = F.transform(
        F.split("shape", " "),
        lambda word, i: F.when(i == F.col("place"), WILDCARD).otherwise(word),
    )
    return (
        shapes.withColumn("digest", F.sha2("shape", 256))
        .join(wildcards.select("digest", "place"), "digest", "left")
        .select("shape", "errors", F.array_join(masked, " ").alias("template"))
    )


def _merge_rare_templates(shapes: DataFrame) -> DataFrame:
    """Map each shape to a ``cause``: its own template, or a more frequent one if ``merged`` is true."""
    templates = shapes.groupBy("template").agg(F.sum("errors").alias("errors"))
    pos = F.col("place")
    is_last = F.col("place") == F.col("words") - 1
    words = (
        _explode_words(templates, "template")
        .filter(pos > 0)
        .withColumn("initial", F.substring("word", 1, 1))
    )
    prefix_keys = ["before", "place", "initial"]
    candidates = words.groupBy(prefix_keys).agg(
        F.max(F.struct("errors", "digest", "word", is_last.alias("is_last"))).alias(
            "leader"
        )
    )
    # Given the same preceding words, probe the most frequent template with the same initial, and that with a mask.
    probes = words.withColumn(
        "initial", F.explode(F.array_distinct(F.array("initial", F.when(pos > 1, "<"))))
    )

    candidate = F.col("leader")
    is_truncated = is_last & (
        candidate["word"].startswith(F.col("word")) | candidate["word"].startswith("<")
    )
    has_trailing_wildcard = candidate["is_last"] & (candidate["word"] == WILDCARD)
    merges = (
        skew_aware_join(probes, candidates, prefix_keys)
        .filter(
            (is_truncated | has_trailing_wildcard)
            & (candidate["errors"] > F.col("errors"))
        )
        .groupBy("digest")
        .agg(F.max(candidate)["digest"].alias("target"))
    )
    targets = templates.select(
        F.sha2("template", 256).alias("target"), F.col("template").alias("frequent")
    )
    merged = materialize_for_size_stats(skew_aware_join(merges, targets, ["target"]))
    return skew_aware_join(
        shapes.withColumn("digest", F.sha2("template", 256)), merged, ["digest"], "left"
    ).select(
        "shape",
        F.coalesce("frequent", "template").alias("cause"),
        F.col("frequent").isNotNull().alias("merged"),
    )
