"""Tests for all queries and operators: edge-case rows, empty tables, column name collisions and SQL parity."""

import inspect
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast, cloudpickle
from pyspark.sql import functions as F

from landfall.llm import pieces, queries
from landfall.llm.boilerplate import strip_boilerplate
from landfall.llm.decontamination import Benchmark, find_contamination
from landfall.llm.language_model import score_documents
from landfall.llm.personal_data import sanitise
from landfall.llm.quality_classifier import classify, fit_quality_model
from landfall.llm.repetition import measure_repetition
from landfall.llm.secret_scan import find_secrets
from landfall.llm.shards import read_index
from landfall.llm.simhash import near_duplicate_groups
from landfall.llm.training_order import write_training_order
from landfall.plans import get_equivalent_sql
from landfall.scratch import new_scratch_path
from tests.llm.corpus import COLLIDING_NAMES, EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_same_rows, run_sql

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and name[0] != "_"
    and "spark" in inspect.signature(query).parameters
}
OPERATORS = {
    "encode": lambda df, model: pieces.encode(df, model),
    "classify": lambda df, _: classify(
        df, fit_quality_model(df, df.selectExpr("*", "doc_id % 2 quality"))
    ),
    "measure_repetition": lambda df, _: measure_repetition(df),
    "find_contamination": lambda df, _: find_contamination(
        df, Benchmark(df.selectExpr("*", "doc_id item_id"))
    ),
    "strip_boilerplate": lambda df, _: strip_boilerplate(df, min_sites=2),
    "write_training_order": lambda df, model: read_index(
        df.sparkSession,
        write_training_order(
            df, new_scratch_path(df.sparkSession, "shards"), model, 16
        ),
    ).selectExpr("slot", "crc32"),
    "sanitise": lambda df, _: sanitise(df),
    "find_secrets": lambda df, _: find_secrets(df),
    "score_documents": lambda df, _: score_documents(df, F.col("doc_id") > 9),
    "near_duplicate_groups": lambda df, _: near_duplicate_groups(df),
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, sample_dir):
    """Return a directory with the sample corpus plus edge-case documents, benchmark items and labels."""
    data_dir = tmp_path_factory.mktemp("odd")
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "benchmark": [
            {"item_id": 1000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [{"doc_id": -1, "quality": None}, {"doc_id": -2, "quality": 0}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_equivalent_sql(query)]
)
def test_query_matches_equivalent_sql(spark, odd_dir, name):
    assert_same_rows(
        QUERIES[name](spark, odd_dir),
        run_sql(odd_dir, get_equivalent_sql(QUERIES[name])),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_and_tasks_unpickle_without_package(
    spark, empty_dir, monkeypatch, name
):
    pickled_tasks = []
    original_dumps = cloudpickle.dumps

    def spy_dumps(value, *protocol):
        if not isinstance(value, Broadcast):
            pickled_tasks.append(original_dumps(value))
        return original_dumps(value, *protocol)

    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    assert QUERIES[name](spark, empty_dir).collect() == []
    unpickle_script = "import pickle, sys; sys.modules['landfall'] = None; list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=original_dumps(pickled_tasks),
        check=True,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_with_colliding_names_do_not_affect_results(frame, model, name):
    rows = [
        (i or None, text, "ab"[i % 2])
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(90, 0)] * 2)
    ]
    base_df = frame(
        [*rows, rows[-1], (None, None, None)], "doc_id long, text string, source string"
    )
    # Add one row whose text is deliberately invalid UTF-8.
    invalid_utf8_df = frame([(b"\xff token=abcdef \xc3",)], "bytes binary").selectExpr(
        "99L", "string(bytes)", "'a'"
    )
    base_df = base_df.union(invalid_utf8_df)
    extra_cols_df = base_df.select(
        "*", *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in COLLIDING_NAMES)
    )
    expected_df, actual_df = (
        OPERATORS[name](df, model) for df in (base_df, extra_cols_df)
    )
    assert len({column.lower() for column in actual_df.columns}) == len(
        actual_df.columns
    )

    def to_comparable_table(df):
        select_exprs = [
            c if dtype == "double" else f"binary(string({c})) {c}"
            for c, dtype in expected_df.dtypes
        ]
        return df.selectExpr(select_exprs).toArrow()

    assert_same_rows(
        to_comparable_table(actual_df), baseline := to_comparable_table(expected_df)
    )
    assert name == "write_training_order" or len(baseline) == base_df.count()


@pytest.mark.parametrize(
    ("name", "text", "summary"),
    [
        (
            "personal_data_spans",
            "é 10.0.0.1 a@example.org",
            [1, 1, 0, 0, "email:11:24,ip:2:10"],
        ),
        (
            "secret_spans",
            f"é {'a' * 24} token=made-up",
            [1, 0, 1, "hex:2:26,assign:27:40", ""],
        ),
    ],
)
def test_span_queries_return_counts_offsets_and_sha256(
    spark, tmp_path, name, text, summary
):
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    result_df = QUERIES[name](spark, str(tmp_path)).filter(
        F.col("base_sha256") == F.sha2("spans", 256)
    )
    assert (
        list(result_df.drop("doc_id", "base_sha256", "sanitised_text").first())
        == summary
    )
