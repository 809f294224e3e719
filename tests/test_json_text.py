"""Check JSON flattening against a reference implementation that uses Python's strict JSON parser."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.plans.derived.jobs import flatten_json_column
from tests.awkward import JSON_TEXTS
from tests.support import normalize_rows, run_sql


def refuse(constant):
    raise ValueError(constant)


def reference_flatten(text):
    try:
        parsed = json.loads(text or "", parse_constant=refuse)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None, None, None

    def get_field(obj, key, expected_type):
        return obj[key] if type((obj or {}).get(key)) is expected_type else None

    terminal = get_field(parsed, "terminal", int)
    tags = get_field(parsed, "tags", list)
    return (
        True,
        get_field(parsed, "channel", str),
        terminal if terminal is not None and -(2**63) <= terminal < 2**63 else None,
        get_field(get_field(parsed, "geo", dict), "zone", str),
        None if tags is None else len(tags),
    )


def assert_flatten_matches_reference(spark, data_dir):
    postings = run_sql(data_dir, "SELECT db_name, posting_id, details FROM postings")
    json_by_key = {row[:2]: row[2] for row in normalize_rows(postings)}
    actual = normalize_rows(flatten_json_column(spark, data_dir).toArrow())
    assert sorted(row[:2] for row in actual) == sorted(json_by_key)
    assert [
        (json_by_key[row[:2]], row[2:])
        for row in actual
        if row[2:] != reference_flatten(json_by_key[row[:2]])
    ] == []


def test_every_posting_is_flattened(spark, data_dir):
    assert_flatten_matches_reference(spark, data_dir)


def test_malformed_json_is_parsed_strictly(spark, tmp_path):
    # Fuzz synthetic JSON by inserting, replacing and deleting characters.
    rng = random.Random(7)
    valid_json = '{"channel":"a\\"b","terminal":-12,"geo":{"zone":"z","n":[1.5e3,true]},"tags":["x",{}],"more":{"k":"v"}}'
    seeds = [text for text in JSON_TEXTS if text and len(text) < 200] + [
        valid_json
    ] * 30

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'"\\{}[],: 0-+.e/\n\x0c$'])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    texts = [mutate(rng.choice(seeds)) for _ in range(20_000)]
    # Add ignored fields that exceed Spark's parser limits on nesting depth, number length and key length.
    oversized_fields = [
        '"x":' + '[{"y":' * 550 + "0" + "}]" * 550,
        '"x":' + "7" * 1200,
        f'"{"k" * 60_000}":0',
    ]
    texts += [
        f"{{{field},{text[1:]}"
        for field in oversized_fields
        for text in [valid_json, *texts[:300]]
    ]
    texts += [
        f'{{"terminal":{"7" * 1200},"tags":[{"[" * 1100}{"]" * 1100},1],"geo":{{{oversized_fields[2]},"zone":"z"}}}}'
    ]
    table = pa.table(
        {
            "db_name": ["d"] * len(texts),
            "posting_id": range(len(texts)),
            "details": texts,
        }
    )
    pq.write_table(table, tmp_path / "postings.parquet")
    assert_flatten_matches_reference(spark, str(tmp_path))
