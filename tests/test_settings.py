"""Tests for up-front settings parsing and validation. All credentials here are fake."""

import traceback
from urllib.parse import unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.deployment import Deployment, SourceSettings
from landfall.functions.columns import table_list
from landfall.settings import (
    Credentials,
    Source,
    folder_name,
    parse_table_list,
    validate_sources,
)
from landfall.sinks.catalog import build_catalog_name, find_name_collisions
from landfall.sinks.formats import CSV, PARQUET, get_file_format
from landfall.sources.jdbc import Connection

LOGIN = Credentials("made-up-user", "made-up-password")
ARGUMENTS = {
    "JOB_NAME": "job",
    "SOURCE_SCHEMA": "shop",
    "SOURCE_HOST": "db.invalid",
    "SOURCE_PORT": "3306",
    "SOURCE_DB": "shop_db",
    "SECRET_REF": "secret",
    "TARGET_BUCKET": "landing",
    "TARGET_PREFIX": "raw/shop/",
    "TARGET_FORMAT": "CSV",
    "TABLES_TO_EXTRACT": " b, ,a,b",
}


def to_argv(arguments):
    return [
        token for name, value in arguments.items() for token in (f"--{name}", value)
    ]


@pytest.mark.parametrize(
    ("entries", "tables"),
    [
        (None, ()),
        (" , ", ()),
        ("b, a ,,b,A", ("b", "a", "A")),
        ([" x\t", None, "y,x", "Month End"], ("x", "y", "Month End")),
    ],
)
def test_parse_table_list_trims_and_deduplicates(entries, tables):
    assert parse_table_list(entries) == tables


def test_table_list_expression_matches_python_parser(frame):
    texts = [None, "", " b\u00a0,\x1ca\n,,b", "\u200bkept,\u3000"]
    parsed_df = frame([(text,) for text in texts], "text string").select(
        "text", table_list(F.col("text"))
    )
    assert all(
        tuple(names) == parse_table_list(text) for text, names in parsed_df.collect()
    )


@given(st.text(alphabet="a/\\.%:2F_ \0é", min_size=1, max_size=6))
def test_folder_name_encodes_reversibly_to_single_non_hidden_path_segment(name):
    folder = folder_name(name)
    assert "/" not in folder and not folder.startswith(".") and unquote(folder) == name


def test_source_folder_escapes_only_unsafe_characters():
    assert Source("a-b", "db").folder("Month End") == "a-b/Month End"
    assert Source("..", "db").folder("../x") == "%2E./%2E.%2Fx"


@pytest.mark.parametrize("names", [[], ["a", "a"], [str(i) for i in range(37)]])
def test_rejects_invalid_source_lists(names):
    with pytest.raises(ValueError):
        validate_sources([Source(name, "db") for name in names])


def test_only_parquet_and_csv_are_supported():
    assert (get_file_format("Parquet"), get_file_format("csv")) == (PARQUET, CSV)
    with pytest.raises(ValueError, match="json"):
        get_file_format("json")


def test_catalog_names_are_normalized_and_collisions_detected():
    assert build_catalog_name("data-lake", "dev", "Añ b") == "data_lake_dev_a__b"
    assert find_name_collisions(["a-b", "A_b", "ab"]) == {"a-b", "A_b"}


def test_deployment_settings_are_validated_on_construction():
    def make_source(name, **settings):
        return SourceSettings(name, "db", "secret", db_host="db.invalid", **settings)

    with pytest.raises(ValueError, match="share a catalog database"):
        Deployment("lake", [make_source("a-b"), make_source("a_b")])
    with pytest.raises(ValueError, match="format"):
        Deployment("lake", [make_source("a")], output_format="orc")
    with pytest.raises(ValueError, match="both"):
        make_source("a", cursors={"t": "id"}, keep_daily=["t"])
    with pytest.raises(ValueError, match="either"):
        make_source("a", url="jdbc:derby:x")


def test_mysql_connection_configures_tls_cursor_fetch_and_database():
    connection = Connection.mysql("db.invalid", 3307, "odd`db?x", LOGIN)
    properties = connection.properties()
    assert connection.url == "jdbc:mysql://db.invalid:3307/odd%60db%3Fx"
    assert properties["sessionInitStatement"] == "USE `odd``db?x`"
    assert {
        "sslMode": "REQUIRED",
        "useCursorFetch": "true",
        "fetchsize": "10000",
    }.items() <= properties.items()


def test_tls_can_be_made_stricter_but_not_weaker():
    assert (
        Connection.mysql("h", 1, "d", LOGIN, sslMode="VERIFY_CA").properties()[
            "sslMode"
        ]
        == "VERIFY_CA"
    )
    with pytest.raises(ValueError, match="TLS"):
        Connection("jdbc:mysql://h/d?sslMode=DISABLED", "d").properties()


def test_credentials_do_not_leak_in_repr_or_tracebacks():
    connection = Connection(
        "jdbc:mysql://h/d?password=made-up-password",
        "d",
        LOGIN,
        {"token": "made-up-token"},
    )
    assert "made-up" not in repr([LOGIN, connection])
    for secret in (
        '{"username": "made-up-user", "password": "made-up',
        '{"password": "made-up"}',
        '["made-up"]',
    ):
        with pytest.raises(ValueError) as exc_info:
            Credentials.from_json(secret)
        assert "made-up" not in "".join(traceback.format_exception(exc_info.value))
