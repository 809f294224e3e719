"""Queries that run each operator over a full export with production settings.

The export contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``benchmark`` (item_id, text). Where a result or its model-independent columns can be expressed
in SQL, a ``.sql`` file of the same name holds the equivalent DuckDB query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import pieces
from landfall.llm.boilerplate import strip_boilerplate
from landfall.llm.decontamination import Benchmark, find_contamination
from landfall.llm.language_model import score_documents
from landfall.llm.personal_data import ENTITY_KINDS, sanitise
from landfall.llm.quality_classifier import QualityModel, classify, fit_quality_model
from landfall.llm.repetition import measure_repetition
from landfall.llm.secret_scan import FALSE_DISCOVERY_RATE, PATTERNS, find_secrets
from landfall.llm.shards import read_index
from landfall.llm.simhash import near_duplicate_groups
from landfall.llm.spans import listed
from landfall.llm.training_order import write_training_order
from landfall.runtime import spread
from landfall.scratch import new_scratch_path
from landfall.sinks.storage import Storage
from landfall.sources.export import Export


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE-dropout token ids and whether they decode to the original text."""
    return pieces.encode(_load_texts(spark, data_dir), pieces.PieceModel()).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = _load_texts(spark, data_dir)
    scored = classify(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train on ``docs`` and the export's labels, holding out 25% of the labels to evaluate accuracy."""
    return fit_quality_model(
        docs,
        Export(docs.sparkSession, data_dir)
        .table("labels")
        .filter(~_label_is_held_out()),
    )


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    return measure_repetition(_load_texts(spark, data_dir)).drop("text")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matched item ids."""
    overlaps = find_contamination(
        _load_texts(spark, data_dir),
        Benchmark(Export(spark, data_dir).table("benchmark")),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip lines common to many sources and return each document's text with its original and removed line counts."""
    stripped = strip_boilerplate(documents(Export(spark, data_dir)))
    return stripped.select("doc_id", "text", "n_lines", "n_removed")


def training_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write document shards in training order and return their index. ``folder`` defaults to a shared scratch path."""
    folder = folder or new_scratch_path(spark, "shards")
    return read_index(
        spark,
        write_training_order(_load_texts(spark, data_dir), folder, pieces.PieceModel()),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data by kind, its re-identifying terms, and the text with both redacted."""
    sanitised = sanitise(_load_texts(spark, data_dir))
    return sanitised.select(
        "doc_id", *_span_summary(kind.name for kind in ENTITY_KINDS), "sanitised_text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets by kind, plus other strings too random to be ordinary text.

    ``random_spans`` lists the spans of any kind flagged by the randomness tests. Revoke these first.
    """
    random_spans = listed(
        F.filter("spans", lambda span: span["q_value"] <= FALSE_DISCOVERY_RATE)
    ).alias("random_spans")
    return find_secrets(_load_texts(spark, data_dir)).select(
        "doc_id", *_span_summary(PATTERNS), random_spans
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the documents."""
    return score_documents(_load_texts(spark, data_dir), held_out=_assign_fold(10) == 0)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    groups = near_duplicate_groups(_load_texts(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def documents(export: Export) -> DataFrame:
    """Load the export's documents. A single small file may have one row group, so repartition it across all cores."""
    docs = export.table("documents")
    path = export.path("documents")
    return docs if Storage(export.spark, path).is_folder(path) else spread(docs)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(Export(spark, data_dir)).select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _label_is_held_out() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def _span_summary(kinds: Iterable[str]) -> list[Column]:
    """Build columns for the span count of each of ``kinds``, a digest of those spans, and all spans as a string."""
    kinds = list(kinds)

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(filter_spans(*kinds)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    ]
