"""Generates a small export of edge-case rows. All values, including the corrupt ones, are synthetic.

Key and NOT NULL constraints hold. All other values are sampled from pools of edge cases:
nulls, padding, near-identical names, extreme numbers, ties, cycles, long chains and malformed text.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOW = datetime(2024, 1, 2, 10, tzinfo=timezone.utc)
BEFORE_1970 = datetime(1969, 12, 31, 23, 59, 59, 999_001, timezone.utc)
SHARED_TABLES = [
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
]

DATABASES = ["hot", "hot", "hot", "Hot", "hot ", "", "a/b=%41", "añ*o", "unused"]
SOURCES = {
    "main-books": ("hot", []),
    "Main_Books": ("hot", ["memos"]),
    "with space": ("Hot", [" accounts\t", None, "", "memos,postings", "accounts"]),
    "x=1[a]{b}": ("hot ", ["accounts", "Accounts", "postings"]),
    "_hidden": ("", [" ", ","]),
    "it's-ñ": ("a/b=%41", []),
    "007": ("añ*o", ["postings"]),
    "no-rows": ("vacant", []),
    "no-tables": ("bare", []),
}
TEXTS = [
    *(
        None,
        "",
        " ",
        "frozen",
        "Frozen",
        " frozen",
        "a,b",
        'say "hi"',
        '"',
        "\\",
        "tail\\",
        '\\"',
        "\\N",
        "NULL",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n.",
        "\tpad\x01",
        "é",
        "é",
        "😀",
        "%0A",
        "#note",
        "﻿mark",
        "nul\0l",
    ),
]
NAMES = ["a", "A", "a ", "b", "c", "d", "e", "order", "Month End", "ñ", "～", "😀", ""]
IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-0.01", "12.50", "999999999999.99", "-999999999999.99"]),
]
DATES = [None, date(1, 1, 1), date(1900, 1, 1), date(2023, 5, 6), date(9999, 12, 31)]
COLUMN_TYPES = [
    *(
        "int",
        "INT(11) UNSIGNED",
        "tinyint unsigned",
        "mediumint unsigned",
        "bigint unsigned",
        "integer",
        " int",
    ),
    *(
        "bit(1)",
        "bit(1) ",
        "bit",
        "tinytext",
        "varbinary(3)",
        "decimal(65,30)",
        "decimal(60,2)",
        "decimal(38,38)",
    ),
    *(
        "decimal(100,2)",
        "decimal(5, 2)",
        "decimal",
        "enum('unsigned')",
        "datetime(6)",
        "absent",
        "",
        "ÍNT",
        "year",
    ),
]
JSON_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '[{"channel":"a"}]',
        '"text"',
        "7",
        "{}",
        " \n{ }\t",
        "{",
        '{"channel":"we',
    ),
    *(
        '{"channel":"web"} x',
        '{"channel":"a"}{"channel":"b"}',
        '{"channel":"a"},{"end":""}]',
        "{'channel':'a'}",
    ),
    *(
        '{"channel":"a",}',
        '{"terminal":NaN}',
        '{"terminal":01}',
        '{"x":"\\q"}',
        '{"x":"raw\ttab"}',
        "﻿{}",
    ),
    *(
        '{"channel":7,"terminal":"7"}',
        '{"terminal":7.0}',
        '{"terminal":7e1}',
        '{"terminal":-0}',
        '{"Channel":"a"}',
    ),
    '{"terminal":9223372036854775807}',
    '{"terminal":9223372036854775808}',
    '{"terminal":-9223372036854775808 }',
    '{"channel":"a","channel":1,"terminal":"x","terminal":2,"tags":[1],"tags":null}',
    '{"\\u0063hannel":"\\u00e9\\n\\"\\\\","geo":{"zone":"a","zone":"$b"},"tags":[]}',
    '{"geo":[{"zone":"a"}],"tags":"[1]","channel":""}',
    '{"geo":"{\\"zone\\":\\"a\\"}","tags":{"a":1}}',
    '{"geo":{"zone":{"zone":"a"}},"tags":[[1,2],{"a":[3]},null,"],["],"other":{"channel":"deep"}}',
    '{"channel":"' + "long \\\\ " * 5000 + '","geo" : { "zone" : "😀" } }',
]
FILE_NAMES = [
    "",
    "_SUCCESS",
    "p.parquet",
    "p.csv",
    "P.CSV",
    ".csv",
    "_p.csv",
    "d/p.csv",
    "_temporary/p",
    "_temporary",
]
CSV_HEADERS = [
    "payout_id,payee,amount,paid_on,settled",
    "Settled,PAYEE,payee,Amount",
    "payee",
    "PAID_ON,,Ñ,stamp",
    "",
]
CSV_FIELDS = {
    "payout_id": ["1", "007", "1" * 18, "1" * 19, "-1", "١", '"12"'],
    "amount": ["1", "-0.5", "1.234", "1.", "1" * 13, "1e3"],
    "paid_on": ["2024-02-29", "2023-02-29", "0000-01-01", "0001-01-01", "2024-1-01"],
    "settled": ["true", "false", "false", "TRUE"],
    "stamp": ["2024-01-01T23:59:59.999Z", "1999-12-31T00:00:00.000Z"],
    "": ["0", "-12"],
    "ñ": ["1.5", "3"],
}
CSV_LONG_FIELD = '"' + "\\,q" * 9000 + '"'
CSV_EDGE_CASE_FIELDS = [
    '""',
    " x ",
    '"a,b"',
    '"a\\"b\\\\"',
    'a"b',
    '"open',
    'shut"',
    "back\\",
    '"x""y"',
    CSV_LONG_FIELD,
]


class EdgeCaseExport:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def write(self, output_dir: Path, like: Path) -> str:
        """Write every table to ``output_dir``, using the schemas of the export at ``like``."""
        for name, rows in self.tables().items():
            schema = pq.read_schema(like / f"{name}.parquet")
            self._random.shuffle(rows)
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
            pq.write_table(table, output_dir / f"{name}.parquet")
        for name in SHARED_TABLES:
            pq.write_table(self._shared(name, like), output_dir / f"{name}.parquet")
        return str(output_dir)

    def tables(self) -> dict[str, list[tuple]]:
        tables = {
            "source_configs": self._source_configs(),
            "db_tables": self._db_tables(),
            "accounts": self._accounts(),
            "postings": self._postings(),
            "memos": self._memos(),
            "account_reads": self._account_reads(),
            "account_deltas": self._account_deltas(),
            "csv_lines": self._csv_lines(),
            "db_columns": self._db_columns(),
            "job_runs": self._job_runs(),
            "run_log": self._run_log(),
            "lake_objects": self._lake_objects(),
        }
        return tables | {"source_journal": self._source_journal(tables)}

    def _time(self, max_days_ago: int = 8) -> datetime:
        """Return a random timestamp at or near a run start time or a local date boundary."""
        hours = self._pick([0, 0, 5, 5, 6, 1, 13])
        jitter_micros = self._pick([0, 0, 1, -1, 999, 1_500_000])
        return NOW - timedelta(
            days=self._random.randint(-1, max_days_ago),
            hours=hours,
            microseconds=jitter_micros,
        )

    def _time_or_null(self) -> datetime | None:
        return self._pick([None, BEFORE_1970, *(self._time() for _ in range(8))])

    def _account(self) -> int | None:
        return self._pick(
            [None, 1, 1, 1, 99, self._pick(IDS), self._random.randrange(1, 15)]
        )

    def _values(self) -> tuple:
        status = self._pick(["frozen", "open", "open", "open", self._pick(TEXTS)])
        return (
            self._account(),
            self._pick(TEXTS),
            status,
            self._pick(AMOUNTS),
            self._pick(DATES),
            self._time_or_null(),
        )

    def _repeat_some(self, rows: list[tuple]) -> list[tuple]:
        return (
            rows
            + self._random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 2)
        )

    def _source_configs(self) -> list[tuple]:
        return [
            (name, "db.invalid", 3306, db, "user", "secret", tables)
            for name, (db, tables) in SOURCES.items()
        ]

    def _db_tables(self) -> list[tuple]:
        types = ["BASE TABLE"] * 6 + ["VIEW", "base table"]
        databases = sorted({*DATABASES, "vacant"})
        rows = [
            (db, table, self._pick(types), None)
            for db in databases
            for table in ("accounts", "postings", "memos")
        ]
        rows += [
            ("a/b=%41", "n,ew", "BASE TABLE", NOW),
            ("trade_db", "Orders", "BASE TABLE", None),
        ]
        return rows + [
            ("trade_db", table, self._pick(types), None) for table in SHARED_TABLES
        ]

    def _accounts(self) -> list[tuple]:
        rows = [
            (key, db, *self._values())
            for db in sorted(set(DATABASES))
            for key in [*range(1, 13), *IDS]
        ]
        chain = {key: key + 1 for key in range(1000, 1070)}
        cycle = {2000 + i: 2000 + (i + 1) % 9 for i in range(9)}
        for key, parent in (chain | cycle).items():
            rows.append(
                (
                    key,
                    "hot",
                    parent,
                    None,
                    "frozen" if key in (1000, 2000) else None,
                    None,
                    None,
                    None,
                )
            )
        return rows

    def _postings(self) -> list[tuple]:
        keys = {
            (self._pick([*IDS, *range(2, 400)]), self._pick(DATABASES))
            for _ in range(700)
        }
        keys |= {(10**10 + 7 * i, "hot") for i in range(2000)}
        return [
            (
                *key,
                self._account(),
                self._pick(TEXTS),
                self._pick(AMOUNTS),
                self._pick(
                    ["COP", "COP", "USD", "cop", "COP\n", " COP", "ÑOP", "", None]
                ),
                self._pick([None, 0.0, -0.0, 1.5, float("nan"), float("inf")]),
                self._pick([None, True, False]),
                self._pick(JSON_TEXTS),
                self._time_or_null(),
                self._time(),
            )
            for key in sorted(keys)
        ]

    def _memos(self) -> list[tuple]:
        bodies = [*TEXTS, 'long,\n"text" ' * 4000]
        rows = [
            (
                self._account(),
                self._pick(DATABASES),
                self._time_or_null(),
                self._pick(TEXTS),
                self._pick([None, -128, 127]),
                self._pick(bodies),
                self._pick([None, b"", b"\0", bytes(range(256))]),
                self._pick(TEXTS),
            )
            for _ in range(150)
        ]
        return self._repeat_some([(None, "hot", *[None] * 6), *rows])

    def _account_reads(self) -> list[tuple]:
        rows = []
        for db in sorted(set(DATABASES) - {"hot "}):
            state = {key: self._values() for key in [*range(1, 13), *IDS]}
            for read_at in sorted(
                {
                    self._time(self._pick([3, 3, 400]))
                    for _ in range(1 if db == "Hot" else 12)
                }
            ):
                fraction = self._pick([1, 1, 0.9, 0.5, 0.2])
                for key in self._random.sample(sorted(state), 4):
                    state[key] = tuple(
                        self._pick(pair) for pair in zip(state[key], self._values())
                    )
                rows += [
                    (key, db, read_at, *values)
                    for key, values in state.items()
                    if self._random.random() <= fraction
                ]
        return rows

    def _account_deltas(self) -> list[tuple]:
        keys = sorted(
            {
                (self._pick([*IDS, *range(60)]), self._pick(DATABASES))
                for _ in range(150)
            }
        )
        return self._repeat_some(
            [
                (*key, self._account() or 0, self._pick("IUDDd"), *self._values())
                for key in keys
            ]
        )

    def _source_journal(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        """Generate change events for a small set of rows, so each is deleted, reinserted and deleted again."""
        memos = [
            *tables["memos"][:4],
            (7, "hot", None, "not there yet", None, None, b"", None),
        ]
        rows = []
        for step in range(-150, 151):
            table = self._pick(["accounts", "postings", "memos", "memos"])
            if table == "accounts":
                account_id, db = self._pick(tables["accounts"][:20])[:2]
                values = (self._pick([account_id, 999]), *self._values(), *[None] * 14)
            elif table == "postings":
                posting_id, db, account_id, *rest = self._pick(tables["postings"][:20])
                values = (
                    account_id,
                    *[None] * 6,
                    self._pick([posting_id, 10**12]),
                    *rest[:-1],
                    *[None] * 6,
                )
            else:
                account_id, db, *rest = self._pick(memos)
                values = (account_id, *[None] * 14, *rest)
            rows.append(
                (
                    1000 * step,
                    db,
                    table,
                    self._pick("IUDD"),
                    NOW + timedelta(minutes=step // 5 * 2),
                    *values,
                )
            )
        return self._repeat_some(rows)

    def _csv_lines(self) -> list[tuple]:
        rows = []
        for file_index, n_records in enumerate([400, 30, 30, 30, 30, 0, 1, 30, 30, 0]):
            path = f"{self._pick(['s/t/', 'S/t/', '/', 'flat'])}{file_index}"
            header = CSV_HEADERS[file_index % len(CSV_HEADERS)]
            lines = [header, *(self._csv_record(header) for _ in range(n_records))]
            rows += [
                (path, *line)
                for line in zip(
                    sorted(self._random.sample(range(-50, 5000), len(lines))), lines
                )
            ]
        return rows

    def _csv_record(self, header: str) -> str:
        fields = [
            self._pick(["", *CSV_FIELDS.get(name, CSV_EDGE_CASE_FIELDS)])
            for name in header.lower().split(",")
        ]
        return ",".join(fields) + self._pick([""] * 12 + [","])

    def _db_columns(self) -> list[tuple]:
        keys = {
            (
                self._pick(DATABASES),
                date(2023, 12, self._pick([4, 11, 25])),
                self._pick(NAMES),
                self._pick(NAMES[:4]),
            )
            for _ in range(700)
        }
        rows = [
            (
                *key,
                1,
                self._pick(["int", self._pick(COLUMN_TYPES)]),
                self._pick(["YES", "YES", "NO"]),
                "",
                self._pick([None, None, "gone", self._pick(NAMES), self._pick(NAMES)]),
            )
            for key in sorted(keys)
        ]
        chain = [
            (
                "deep",
                date(2023, 12, 4),
                f"t{n}",
                "up",
                1,
                "int",
                "NO",
                "MUL",
                f"t{n + 1}",
            )
            for n in range(150)
        ]
        return rows + chain

    def _job_runs(self) -> list[tuple]:
        rows = []
        for run_id in range(2, 160):
            started_at = self._time(14)
            ended_at = self._pick(
                [
                    None,
                    *(
                        started_at + timedelta(minutes=m)
                        for m in (0, -5, 3, 60, 300, 3000)
                    ),
                ]
            )
            rows.append(
                (
                    run_id,
                    self._pick(NAMES),
                    self._pick(NAMES[:3]),
                    self._pick(["h", "h", "H", ""]),
                    self._pick([*DATABASES, "deep", "never"]),
                    self._pick(["b", "B"]),
                    self._pick(["parquet", "csv"]),
                    self._pick(
                        [None, "", " , ", "a,t0", " b , c\n,b,gone", "Month End,ñ"]
                    ),
                    "small",
                    self._pick([0, 2, 10]),
                    self._pick([None, None, 5]),
                    started_at,
                    ended_at,
                    self._pick(
                        [
                            "SUCCEEDED",
                            "SUCCEEDED",
                            "FAILED",
                            "TIMEOUT",
                            "STOPPED",
                            "RUNNING",
                            "succeeded",
                        ]
                    ),
                )
            )
        return rows

    def _run_log(self) -> list[tuple]:
        keys = {
            (self._pick([1, 2, 2, 2, 3, 4]), self._pick([*IDS, *range(-20, 600)]))
            for _ in range(900)
        }
        keys |= {(run_id, line_no) for run_id in range(5, 40) for line_no in range(3)}
        minutes = [0, 0, 10, 59, 60, 61, 120]
        rows = [
            (
                *key,
                self._time(4) + timedelta(minutes=self._pick(minutes)),
                self._message(),
            )
            for key in sorted(keys)
        ]
        return self._repeat_some(rows)

    def _message(self) -> str | None:
        table = self._pick(["a", "a", "a", "a", "A", "Month End", "two\nlines", ""])
        row_count = self._pick(
            ["0", "0", "007", "10", "20", "21", "9" * 15, "9" * 19, "١"]
        )
        write = f"Written to s3://{self._pick('bbbB')}/s/{table}/  ({row_count} rows)"
        start = f"→ Extracting table: {table}"
        table_list = f"[s] Extracting 3 table(s): ['{table}', 'b', 'a,b', 'odd]"
        edge_cases = [
            None,
            write + "\n",
            "\t" + write,
            write[:-3],
            f"ERROR not {write}",
            " ERROR",
            "[s] Extraction complete.",
        ]
        return self._pick(
            [
                write,
                f"     {write}",
                start,
                f"  {start}",
                table_list,
                self._pick(edge_cases),
                self._pick(edge_cases),
            ]
        )

    def _lake_objects(self) -> list[tuple]:
        sources = ["a", "A", "a ", ""]
        keys = {
            ("/".join(map(self._pick, (sources, NAMES, FILE_NAMES))), self._pick("bBc"))
            for _ in range(400)
        }
        keys |= {("stray", "b"), ("a/b", "b"), ("a//p.csv", "b")}
        return [
            (*key, self._pick([0, 8_388_607, 8_388_608, 2**50]), self._time())
            for key in sorted(keys)
        ]

    def _shared(self, name: str, like: Path) -> pa.Table:
        table = pq.read_table(like / f"{name}.parquet").slice(
            0, 0 if name == "supplier" else 40
        )
        if name != "orders":
            return table
        edge_cases = {
            "o_orderstatus": [None, "F", "f", "F "],
            "o_totalprice": [None, 1.5, float("nan"), float("-inf")],
        }
        for column, pool in edge_cases.items():
            values = pa.array([self._pick(pool) for _ in range(table.num_rows)])
            table = table.set_column(
                table.schema.get_field_index(column), column, values
            )
        return table


def write_empty_export(output_dir: Path, like: Path) -> str:
    """Write an export in which sources are configured but the data tables are empty."""
    for path in like.glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            (
                table
                if path.stem in ("source_configs", "db_tables")
                else table.slice(0, 0)
            ),
            output_dir / path.name,
        )
    return str(output_dir)
