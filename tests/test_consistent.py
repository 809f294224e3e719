"""Tests that snapshots of a live database are point-in-time consistent despite writes between and after reads."""

from collections import Counter
from datetime import timedelta

import pytest

from landfall.deployment import Deployment, SourceSettings
from landfall.operators.consistent import (
    JournalTables,
    read_consistent_snapshot,
    replay,
    roll_forward,
)
from landfall.plans.landing.jobs import extract_consistent_source
from landfall.scratch import materialize
from tests.awkward import NOW
from tests.support import normalize_rows, run_sql, collect_sorted

KEYS = {"accounts": ["id"], "notes": None}


@pytest.fixture
def bank(derby):
    def build_trigger_sql(table, event, row, values, copies):
        return (
            f'CREATE TRIGGER {table}_{event} AFTER {event} ON "{table}" REFERENCING {row} AS r FOR EACH ROW'
            f' INSERT INTO "{table}_journal" VALUES (NEXT VALUE FOR changes, {copies}, {values})'
        )

    note_count_sql = '(SELECT COUNT(*) FROM "notes" n WHERE n."text" = r."text")'
    derby.execute(
        "CREATE SEQUENCE changes AS BIGINT START WITH 1",
        'CREATE TABLE "accounts" ("id" INT, "balance" INT)',
        'CREATE TABLE "accounts_journal" ("change_id" BIGINT, "copies" INT, "id" INT, "balance" INT)',
        'CREATE TABLE "notes" ("text" VARCHAR(20))',
        'CREATE TABLE "notes_journal" ("change_id" BIGINT, "copies" INT, "text" VARCHAR(20))',
        'INSERT INTO "accounts" VALUES (1, 100), (2, 100), (3, 100), (4, 100)',
        "INSERT INTO \"notes\" VALUES 'kept', 'kept', 'paid', NULL",
        build_trigger_sql("accounts", "INSERT", "NEW", 'r."id", r."balance"', 1),
        build_trigger_sql("accounts", "UPDATE", "NEW", 'r."id", r."balance"', 1),
        build_trigger_sql("accounts", "DELETE", "OLD", 'r."id", r."balance"', 0),
        build_trigger_sql("notes", "INSERT", "NEW", 'r."text"', note_count_sql),
    )
    return derby


def test_snapshot_includes_concurrent_writes_and_excludes_later_writes(bank):
    database = bank.open(split_columns={"accounts": "id"})
    transfer = [
        'UPDATE "accounts" SET "balance" = "balance" - 10 WHERE "id" = 1',
        'UPDATE "accounts" SET "balance" = "balance" + 10 WHERE "id" = 2',
        "INSERT INTO \"notes\" VALUES 'paid'",
    ]
    key_change = [
        'DELETE FROM "accounts" WHERE "id" = 3',
        'INSERT INTO "accounts" VALUES (5, 100)',
    ]
    writes = iter([transfer, transfer + key_change])

    def read_then_apply_writes(table):
        df = materialize(database.read(table))
        bank.execute(*next(writes))
        return df

    snapshot = read_consistent_snapshot(
        read_then_apply_writes, JournalTables(database, list(KEYS)), KEYS
    )
    bank.execute(*transfer)
    assert snapshot.position == 8
    assert collect_sorted(snapshot.tables["accounts"]) == [
        (1, 80),
        (2, 120),
        (4, 100),
        (5, 100),
    ]
    assert collect_sorted(snapshot.tables["notes"]) == [
        (None,),
        ("kept",),
        ("kept",),
        ("paid",),
        ("paid",),
        ("paid",),
    ]


def test_deployment_extracts_journalled_source(spark, lake, bank):
    settings = SourceSettings(
        "bank", bank.schema, "secret", url=bank.url, journalled=KEYS
    )
    fake_secret = '{"username": "app", "password": "made-up"}'
    Deployment("steady", [settings], landing_bucket=lake.root).run(
        spark, lambda _spark, _name: fake_secret
    )
    assert spark.table("steady_dev_bank.accounts").columns[:3] == [
        "id",
        "balance",
        "_extraction_ts",
    ]
    assert (
        collect_sorted(spark.table("steady_dev_bank.notes").select("_source_schema"))
        == [("bank",)] * 4
    )


def test_consistent_extract_matches_sequential_journal_replay(spark, lake, awkward_dir):
    as_of = NOW + timedelta(minutes=44)
    extract_consistent_source(spark, awkward_dir, lake.root, as_of)
    for table, is_keyed in {"accounts": True, "postings": True, "memos": False}.items():
        snapshot = run_sql(
            awkward_dir, f"SELECT * EXCLUDE db_name FROM {table} WHERE db_name = 'hot'"
        )
        since_filter = "" if is_keyed else f"AND committed_at > '{NOW}'"
        journal_sql = f"""
            SELECT DISTINCT log_no, op, {", ".join(snapshot.column_names)} FROM source_journal
            WHERE db_name = 'hot' AND table_name = '{table}' AND committed_at <= '{as_of}' {since_filter} ORDER BY log_no
        """
        state = Counter(normalize_rows(snapshot))
        for _, op, *row in normalize_rows(run_sql(awkward_dir, journal_sql)):
            if is_keyed:
                state = Counter(existing for existing in state if existing[0] != row[0])
            state = (
                state - Counter([tuple(row)])
                if op == "D"
                else state + Counter([tuple(row)])
            )
        data_columns = [
            name for name in snapshot.column_names if name != "_source_table"
        ]
        actual = normalize_rows(
            lake.read(f"main-books/{table}").select(data_columns).toArrow()
        )
        assert Counter(actual) == Counter(
            row[: len(data_columns)] for row in state.elements()
        )


def test_unmatched_delete_does_not_cancel_later_insert(frame):
    entries = [(1, "D"), (2, "D"), (3, "D"), (4, "I"), (4, "I"), (5, "I")]
    log_df = frame(
        [(None, *entry) for entry in entries], "text string, log_no int, op string"
    )
    assert collect_sorted(
        replay(frame([(None,), ("a",)], "text string"), log_df, None, "log_no")
    ) == [(None,), (None,), ("a",)]


def test_roll_forward_deduplicates_row_read_by_two_ranges(frame):
    snapshot_df = frame(
        [(1, "here"), (1, "moved"), (2, "still")], "id int, place string"
    )
    changes_df = frame(
        [(1, "moved", 5, 1)], "id int, place string, change_id int, copies int"
    )
    assert collect_sorted(roll_forward(snapshot_df, changes_df, ["id"])) == [
        (1, "moved"),
        (2, "still"),
    ]


def test_roll_forward_is_null_safe_for_duplicate_keyless_rows(frame, hostile):
    snapshot_df = frame([(None, "a")] * 50 + [(None, None)] * 50, "n int, text string")
    changes_df = frame(
        [(None, "a", 1, 0), (None, "a", 2, 2)],
        "n int, text string, change_id int, copies int",
    )
    assert (
        collect_sorted(roll_forward(snapshot_df, changes_df, None))
        == [(None, None)] * 50 + [(None, "a")] * 2
    )
