"""Jobs that build reports, subsets and flattened tables from landed data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import json_text
from landfall.functions.clock import local_date
from landfall.functions.columns import sum_amounts, is_in_hash_sample
from landfall.functions.lineage import SOURCE_SCHEMA, SOURCE_TABLE
from landfall.operators.extract import extract_table
from landfall.operators.hierarchy import Hierarchy, assign_global_ids
from landfall.operators.pooled import land_pooled, fan_out_to_sources
from landfall.operators.skew import skew_aware_join
from landfall.plans.ledgers import ACCOUNT_KEY, EXPORT_TIME, TRADE, TRADE_TABLES
from landfall.runtime import parallel_map, spread
from landfall.scratch import scratch_scope
from landfall.sinks.lake import Lake
from landfall.sources.export import DATABASE, Export, ExportedDatabase


def landed_order_report(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    extracted_at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Land the orders, then report order count and revenue by status from the landed table.

    Orders with a null, NaN or infinite price are counted but excluded from revenue.
    """
    lake = Lake(spark, lake_root)
    database = ExportedDatabase(Export(spark, data_dir), TRADE.database, TRADE_TABLES)
    landed = extract_table(lake, database, TRADE, "orders", extracted_at)
    price = F.col("o_totalprice")
    return (
        lake.read(landed.folder, landed.schema)
        .groupBy(SOURCE_SCHEMA, SOURCE_TABLE, "o_orderstatus")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.when(F.abs(price) < float("inf"), price)).alias("revenue"),
        )
    )


def cross_source_report(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    extracted_at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Land accounts and postings, then aggregate postings by source, local date, account status and currency.

    Postings are pre-aggregated per account before the join. This reduces a hot account to a few rows
    and replaces a distinct count of accounts with a plain count.
    """
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    sources = export.sources()
    accounts, postings = parallel_map(
        spark,
        lambda table: land_pooled(
            lake, export.table(table), sources, table, extracted_at
        ),
        ["accounts", "postings"],
    )
    join_keys = ["account_id", SOURCE_SCHEMA]
    account_totals = postings.groupBy(
        *join_keys, local_date("created_at").alias("created_date"), "currency"
    ).agg(F.count(F.lit(1)).alias("postings"), sum_amounts("amount").alias("amount"))
    return (
        account_totals.join(
            accounts.select(*join_keys, F.col("status").alias("account_status")),
            join_keys,
            "left",
        )
        .groupBy(SOURCE_SCHEMA, "created_date", "account_status", "currency")
        .agg(
            F.sum("postings").alias("posting_count"),
            F.count("account_id").alias("account_count"),
            F.sum("amount").alias("amount_sum"),
        )
    )


def consolidate_sources(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    extracted_at: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write all sources' accounts to one table with globally unique IDs and remapped parent references."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    sources = export.sources()
    source_accounts = fan_out_to_sources(
        export.table("accounts"), sources, "accounts", extracted_at
    )
    with scratch_scope(spark):
        combined = assign_global_ids(
            source_accounts, sources, "account_id", "parent_id"
        )
        stored = lake.store(combined, "combined/accounts")
    return stored.select(
        SOURCE_SCHEMA,
        "account_id",
        "parent_id",
        "holder",
        "balance",
        "global_id",
        "parent_global_id",
        "id_sources",
    )


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root and depth, flagging dangling parent references and cycles."""
    return Hierarchy(
        Export(spark, data_dir).table("accounts"), DATABASE, "account_id", "parent_id"
    ).roots()


def flatten_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the postings' JSON details into typed columns, keeping all rows. Malformed or mistyped values become null."""
    postings = spread(
        Export(spark, data_dir)
        .table("postings")
        .select(DATABASE, "posting_id", "details")
    )
    details = F.col("details")
    parsed = postings.withColumn(
        "details",
        json_text.parse_object(details, ["channel", "terminal", "geo", "tags"]),
    )
    return parsed.select(
        DATABASE,
        "posting_id",
        details.isNotNull().alias("is_object"),
        json_text.string_member(details, "channel").alias("channel"),
        json_text.integer_member(details, "terminal").alias("terminal"),
        json_text.string_member(
            json_text.object_member(details, "geo", ["zone"]), "zone"
        ).alias("zone"),
        json_text.array_member_length(details, "tags").alias("tag_count"),
    )


def extract_closed_subset(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    status: str = "frozen",
) -> DataFrame:
    """Land the accounts with ``status``, their postings and all their ancestors, preserving referential integrity."""
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    with scratch_scope(spark):
        hierarchy = Hierarchy(
            export.table("accounts"), DATABASE, "account_id", "parent_id"
        )
        accounts = lake.store(
            hierarchy.closure(F.col("status") == status), "subset/accounts"
        )
    seed_accounts = accounts.filter(F.col("distance") == 0)
    postings = lake.store(
        _filter_postings_by_accounts(export.table("postings"), seed_accounts),
        "subset/postings",
    )
    return _with_posting_totals(accounts, postings).select(
        *ACCOUNT_KEY, "parent_id", "distance", "posting_count"
    )


def extract_sample(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Land a deterministic sample of accounts and all their postings for use in a lower environment.

    Sampling depends only on a hash of the account key, so postings can be filtered before the join.
    """
    export = Export(spark, data_dir)
    lake = Lake(spark, lake_root)
    in_sample = is_in_hash_sample(ACCOUNT_KEY, fraction)
    accounts = lake.store(export.table("accounts").filter(in_sample), "sample/accounts")
    postings = lake.store(
        _filter_postings_by_accounts(
            export.table("postings").filter(in_sample), accounts
        ),
        "sample/postings",
    )
    return _with_posting_totals(accounts, postings).select(
        *ACCOUNT_KEY, "posting_count", "amount_sum"
    )


def _filter_postings_by_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    return skew_aware_join(
        postings, accounts.select(ACCOUNT_KEY), ACCOUNT_KEY, "left_semi"
    ).select(postings.columns)


def _with_posting_totals(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    totals = postings.groupBy(ACCOUNT_KEY).agg(
        F.count(F.lit(1)).alias("posting_count"),
        sum_amounts("amount").alias("amount_sum"),
    )
    return accounts.join(totals, ACCOUNT_KEY, "left").fillna({"posting_count": 0})
