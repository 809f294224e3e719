"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from landfall.functions.columns import is_in_hash_sample
from landfall.operators.profile import estimate_distinct
from landfall.operators.splits import find_frequent_keys, compute_split_points
from landfall.plans.derived.jobs import extract_sample
from landfall.plans.ledgers import LEDGER_TABLES
from landfall.plans.profiling import jobs
from tests.support import assert_same_rows, normalize_rows, run_sql, collect_sorted


def get_exact_rows(data_dir, sql):
    return normalize_rows(run_sql(data_dir, sql))


def near(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    expected = {}
    for table in LEDGER_TABLES:
        for name in set(run_sql(data_dir, f"FROM {table} LIMIT 0").column_names) - {
            "db_name"
        }:
            sql = f"SELECT db_name, count({name}), count(DISTINCT {name}) FROM {table} GROUP BY db_name"
            expected |= {
                (table, db, name): counts
                for db, *counts in get_exact_rows(data_dir, sql)
            }
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted(jobs.approx_distinct_profile(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key][0] == count and near(actual[key][1], distinct)
        for key, (count, distinct) in expected.items()
    )


def test_split_points_are_existing_ids_within_rank_tolerance(spark, data_dir):
    ids = dict(
        get_exact_rows(
            data_dir,
            "SELECT db_name, list(posting_id ORDER BY posting_id) FROM postings GROUP BY db_name",
        )
    )
    actual = collect_sorted(jobs.approx_split_points(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (db, split_no) for db in sorted(ids) for split_no in range(1, 8)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for db, split_no, row_count, upper_id in actual:
        assert row_count == len(ids[db]) and upper_id in ids[db]
        assert (
            abs(bisect_right(ids[db], upper_id) - row_count * split_no / 8)
            <= 0.01 * row_count + 1
        )


def test_hot_keys_include_all_above_two_percent_and_none_below_one(spark, data_dir):
    counts = Counter(
        get_exact_rows(
            data_dir,
            "SELECT db_name, account_id FROM postings WHERE account_id IS NOT NULL",
        )
    )
    db_totals = Counter(db for db, _ in counts.elements())
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(jobs.approx_hot_keys(spark, data_dir))
    }
    assert {
        key
        for key, row_count in counts.items()
        if row_count >= 0.02 * db_totals[key[0]]
    } <= actual.keys()
    for key, (total, estimate) in actual.items():
        assert (
            total == db_totals[key[0]]
            and counts[key] >= 0.01 * total
            and abs(estimate - counts[key]) <= 0.01 * total
        )


def test_value_size_percentiles_are_within_rank_tolerance(spark, data_dir):
    size_expr = "coalesce(strlen(body), 0) + coalesce(octet_length(attachment), 0)"
    sizes = dict(
        get_exact_rows(
            data_dir,
            f"SELECT db_name, list_sort(list({size_expr})) FROM memos GROUP BY db_name",
        )
    )
    actual = collect_sorted(jobs.approx_value_sizes(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (db, percentile) for db in sorted(sizes) for percentile in (50, 90, 99)
    ]
    for db, percentile, row_count, max_size, estimate in actual:
        rank = row_count * percentile / 100
        tolerance = 0.005 * row_count + 1
        assert (row_count, max_size) == (
            len(sizes[db]),
            sizes[db][-1],
        ) and estimate in sizes[db]
        assert (
            bisect_left(sizes[db], estimate) <= rank + tolerance
            and bisect_right(sizes[db], estimate) >= rank - tolerance
        )


def test_rolling_distinct_counts_an_account_once_per_week(spark, data_dir):
    accounts = defaultdict(list)
    date_expr = "CAST(committed_at AT TIME ZONE 'Etc/GMT+5' AS DATE)"
    for db, batch_date, account in get_exact_rows(
        data_dir, f"SELECT db_name, {date_expr}, account_id FROM postings"
    ):
        accounts[db, batch_date].append(account)
    actual = collect_sorted(jobs.approx_rolling_distinct(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(ids) for key, ids in accounts.items()
    }
    for db, batch_date, _, daily_estimate, weekly_estimate in actual:
        weekly_ids = [
            ids
            for key, ids in accounts.items()
            if key[0] == db and 0 <= (batch_date - key[1]).days < 7
        ]
        assert near(daily_estimate, len(set(accounts[db, batch_date]) - {None}))
        assert near(weekly_estimate, len(set().union(*weekly_ids) - {None}))


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    row_count = 600_000
    row_id = F.col("id")
    account = (
        F.when(row_id % 50 == 0, -1)
        .when(row_id % 110 == 1, -2)
        .when(row_id % 3 == 2, -3)
        .otherwise(row_id)
    )
    df = spark.range(row_count).select(
        F.lit("d").alias("db"), (row_id + 2**62).alias("key"), account.alias("account")
    )

    for _, split_no, _, upper_id in collect_sorted(
        compute_split_points(df, "db", "key")
    ):
        assert abs(upper_id - 2**62 - row_count * split_no / 8) <= 0.01 * row_count
    frequent = {
        row.account: row.row_estimate
        for row in find_frequent_keys(df, "db", "account").collect()
    }
    assert (
        frequent.keys() == {-1, -3}
        and abs(frequent[-1] - row_count / 50) <= 0.01 * row_count
    )
    assert near(
        estimate_distinct(df.drop("account"), "db").first().distinct_estimate, row_count
    )


def test_samples_ten_percent_of_accounts_with_all_their_postings(spark, data_dir, lake):
    actual = collect_sorted(extract_sample(spark, data_dir, lake.root))
    totals = get_exact_rows(
        data_dir,
        "SELECT db_name, account_id, count(posting_id), sum(amount)"
        " FROM accounts LEFT JOIN postings USING (db_name, account_id) GROUP BY ALL",
    )
    assert actual and set(actual) <= set(totals)
    sample_counts = Counter(row[0] for row in actual)
    for db, account_count in Counter(row[0] for row in totals).items():
        assert (
            abs(sample_counts[db] - account_count / 10)
            <= 1.5 * math.sqrt(account_count) + 1
        )
    assert lake.read("sample/accounts").count() == len(actual)
    assert lake.read("sample/postings").count() == sum(row[2] for row in actual)


def test_hash_sample_is_stable_when_rows_are_added_or_reordered(spark):
    small_df = spark.range(20_000)
    large_df = spark.range(50_000).repartition(5)
    sample_df = small_df.filter(is_in_hash_sample(["id"], 0.1))
    assert abs(sample_df.count() - 2000) < 200
    assert_same_rows(
        large_df.filter(is_in_hash_sample(["id"], 0.1)).filter(F.col("id") < 20_000),
        sample_df,
    )
