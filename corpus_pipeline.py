"""Corpus pipeline from landed documents to token IDs: filter, clean, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the export directory. All stages
except the last preserve the input columns. Null and empty texts are scored like any other text by
the quality filter and are treated as near-duplicates of each other by the SimHash stage, which also
removes duplicate rows. An empty input produces an empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import pieces
from landfall.llm.boilerplate import remove_boilerplate
from landfall.llm.decontamination import Benchmark, remove_contamination
from landfall.llm.quality_classifier import filter_accepted_docs
from landfall.llm.queries import documents, train_quality_model
from landfall.llm.simhash import drop_near_duplicates
from landfall.scratch import materialize, scratch_scope, shared_folder
from landfall.sinks.storage import TemporaryFolder
from landfall.sources.export import Export


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and return the documents it accepts."""
    return filter_accepted_docs(docs, train_quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources. If a text is all boilerplate, keep one copy intact."""
    return _recompute_char_counts(remove_boilerplate(docs))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace spans that match the benchmark with an ellipsis and drop documents with no words left.

    Short spans are also removed when together they cover at least 80% of a benchmark item within
    one document, which catches edited copies.
    """
    benchmark = Benchmark(
        Export(spark, sf_dir).table("benchmark"), max_total_coverage=0.8
    )
    return _recompute_char_counts(remove_contamination(docs, benchmark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the text as token IDs using merge-dropout and drop the text column. Null text yields null IDs."""
    return pieces.encode(docs, pieces.PieceModel()).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the export's documents, materializing each output in the shared folder.

    After an output is written, the stage's scratch tables and the previous output are deleted.
    The folder therefore holds at most two copies of the corpus, and only the token IDs at the end.
    """
    docs = documents(Export(spark, sf_dir))
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, shared_folder(spark))
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
