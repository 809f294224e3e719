"""Check that column profiles are exact across data types, nulls, duplicate rows and empty input."""

from landfall.operators.profile import column_profile
from tests.support import collect_sorted

# Three distinct values per type, two of which differ by the smallest representable amount.
CLOSE_VALUES = {
    "bigint": ["9223372036854775807", "9223372036854775806", "-9223372036854775808"],
    "tinyint": ["0", "1", "-128"],
    "decimal(18,2)": [
        "9999999999999999.99",
        "9999999999999999.98",
        "-9999999999999999.99",
    ],
    "decimal(18,18)": ["0.999999999999999999", "0.999999999999999998", "0"],
    "decimal(19,0)": ["9999999999999999999", "9999999999999999998", "0"],
    "double": ["1.0", "1.0000000000000002", "NaN"],
    "date": ["1970-01-01", "1969-12-31", "9999-12-31"],
    "timestamp": [
        "9999-12-31 23:59:59.999999",
        "9999-12-31 23:59:59.999998",
        "0001-01-01",
    ],
    "timestamp_ntz": ["2024-01-01 00:00:00.000001", "2024-01-01", "0001-01-01"],
}


def test_nearly_equal_values_are_counted_as_distinct(frame):
    names = [f"c{i}" for i in range(len(CLOSE_VALUES))]
    rows = 2 * [*zip(*CLOSE_VALUES.values()), (None,) * len(names)]
    raw_df = frame(rows, ", ".join(f"{name} string" for name in names))
    typed_df = raw_df.selectExpr(
        "'d' AS db",
        *(
            f"{name}::{dtype} AS `a.{dtype}`"
            for name, dtype in zip(names, CLOSE_VALUES)
        ),
    )
    assert collect_sorted(column_profile(typed_df, "db")) == [
        ("d", f"a.{t}", 8, 2, 3, None, None) for t in sorted(CLOSE_VALUES)
    ]


def test_counts_null_databases_blanks_and_duplicate_rows(frame):
    nan = float("nan")
    schema = "db string, id bigint, note string, rate double, settled boolean"
    rows = [("d", 1, " ", nan, True)] * 2 + [
        ("d", 0, "", 0.0, False),
        ("d", None, "\té", -0.0, None),
        (None,) * 5,
    ]
    assert collect_sorted(column_profile(frame(rows, schema), "db")) == [
        (None, "id", 1, 1, 0, None, None),
        (None, "note", 1, 1, 0, 0, None),
        (None, "rate", 1, 1, 0, None, None),
        (None, "settled", 1, 1, 0, None, None),
        ("d", "id", 4, 1, 2, None, None),
        ("d", "note", 4, 0, 3, 3, 2),
        ("d", "rate", 4, 0, 2, None, None),
        ("d", "settled", 4, 1, 2, None, None),
    ]
    assert column_profile(frame([], schema), "db").isEmpty()
