"""Tests that snapshot diffs shuffle each value only once and handle nulls, duplicates and missing rows."""

from landfall.operators.versions import TableSnapshots
from tests.support import collect_sorted

SNAPSHOTS_SCHEMA = "db string, day int, id bigint, holder string, status string"


def diff_snapshots(df):
    return TableSnapshots(df, "db", "day", ["id"]).diff()


def test_values_are_shuffled_and_sorted_only_once(frame):
    node = (
        diff_snapshots(frame([("d", 1, 1, "a", "open")], SNAPSHOTS_SCHEMA))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    while node.nodeName() != "Window":
        node = node.children().head()
    assert node.child().schema().catalogString().count("holder") == 1


def test_diff_is_null_safe_for_keys_and_values(frame):
    rows = [
        ("d", 1, None, "a", None),
        ("d", 2, None, "a", ""),
        ("d", 1, 1, None, None),
        ("d", 2, 1, None, None),
    ]
    orphan_rows = [
        (None, 1, 1, "a", "open"),
        (None, 2, 2, "a", "open"),
        ("d", None, 3, "a", "open"),
    ]
    assert collect_sorted(
        diff_snapshots(
            frame([*rows, ("d", 2, 2, None, None), *orphan_rows], SNAPSHOTS_SCHEMA)
        )
    ) == [
        ("d", 2, None, 1, "update", "status"),
        ("d", 2, 2, 1, "insert", None),
    ]


def test_duplicate_row_in_one_snapshot_yields_insert_then_delete(frame):
    df = frame([("d", day, 1, "a", "open") for day in (1, 2, 2, 3)], SNAPSHOTS_SCHEMA)
    assert collect_sorted(diff_snapshots(df)) == [
        ("d", 2, 1, 1, "insert", None),
        ("d", 3, 1, 2, "delete", None),
    ]


def test_empty_input_yields_no_changes(frame):
    assert diff_snapshots(frame([], SNAPSHOTS_SCHEMA)).isEmpty()
