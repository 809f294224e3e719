"""Tests that each pipeline stage removes its injected defects and leaves clean documents unchanged."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm.pieces import decode
from landfall.scratch import shared_folder
from tests.llm.corpus import COLLIDING_NAMES, EDGE_CASE_TEXTS, generate_prose, words
from tests.support import collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {seed: generate_prose(80 + seed, seed) for seed in range(120)}
BENCHMARK_ITEM = " ".join(words(25, 1000))
FOOTER = "All rights reserved by whoever wrote this."


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    texts = {
        doc_id: f"{text}\n{FOOTER}" if doc_id % 3 == 0 else text
        for doc_id, text in CLEAN_TEXTS.items()
    }
    texts[1] = f"{CLEAN_TEXTS[1]} 1 {BENCHMARK_ITEM}"
    texts |= {
        200: CLEAN_TEXTS[2],
        201: CLEAN_TEXTS[2].replace(" ", "  "),
        **dict.fromkeys(range(210, 240), CLEAN_TEXTS[4]),
    }
    # Synthetic low-quality documents.
    low_quality_texts = {
        doc_id: "!! ".join(words(90, doc_id)).upper() for doc_id in range(300, 340)
    }
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "source": f"site{doc_id % 20}",
                "n_chars": len(text),
            }
            for doc_id, text in (texts | low_quality_texts).items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in texts)}
            for doc_id in [*texts, *low_quality_texts][::2]
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def list_stored_tables(spark):
    return {path.parent for path in Path(shared_folder(spark)).rglob("part-*")}


def test_pipeline_outputs_clean_corpus_and_removes_intermediate_tables(
    spark, planted_dir, model
):
    existing_tables = list_stored_tables(spark)
    decoded_df = decode(corpus_pipeline.run(spark, planted_dir), model)
    assert [table.name for table in list_stored_tables(spark) - existing_tables] == [
        "sentencepiece_encoding"
    ]
    expected = CLEAN_TEXTS | {1: f"{CLEAN_TEXTS[1]} 1 …"}
    assert collect_sorted(decoded_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


def test_decontaminate_removes_benchmark_item_with_middle_word_changed(
    spark, docs, tmp_path
):
    item_words = words(17, 2000)
    pq.write_table(
        pa.table({"item_id": [1], "text": [" ".join(item_words)]}),
        tmp_path / "benchmark.parquet",
    )
    prefix = " ".join(item_words[:8])
    suffix = " ".join(item_words[9:])
    texts = [
        f"1 {prefix} changed {suffix} 2",
        f"{prefix} 1 {prefix} 2 {prefix}",
        suffix,
    ]
    decontaminated_df = corpus_pipeline.decontaminate(spark, docs(texts), str(tmp_path))
    assert collect_sorted(decontaminated_df.select("doc_id", "text")) == list(
        enumerate(["1 … changed … 2", *texts[1:]])
    )


def test_empty_corpus_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stages_preserve_input_columns(spark, frame, planted_dir, name):
    rows = [
        (i or None, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(100_000, 0)])
    ]
    docs_df = frame(rows * 2, DOCUMENTS_SCHEMA).select(
        "*", *(F.lit(col_name).alias(col_name) for col_name in COLLIDING_NAMES)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert {row[5:] for row in result_df.collect()} == {tuple(COLLIDING_NAMES)}
