"""Reports based on weekly schema snapshots of the source databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import table_list
from landfall.functions.mysql_types import map_mysql_type
from landfall.operators.run_history import RUN_ORDER
from landfall.operators.schemas import (
    find_schema_divergence,
    detect_schema_drift,
    get_latest_captures,
)
from landfall.operators.skew import latest
from landfall.operators.table_graph import TableGraph
from landfall.sources.export import Export


def map_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column's MySQL type to its target type, flagging precision loss and unknown types."""
    columns_df = get_latest_captures(
        Export(spark, data_dir).table("db_columns"), "column_name", "column_type"
    )
    return columns_df.withColumns(map_mysql_type(F.col("column_type"))).drop(
        "column_type"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, dropped and altered columns, which a full overwrite propagates silently."""
    return detect_schema_drift(Export(spark, data_dir).table("db_columns"))


def schema_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schema differences in the same table across databases, before their extracts are combined."""
    return find_schema_divergence(Export(spark, data_dir).table("db_columns"))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort each database's tables into load waves, so each table loads after those it references."""
    return TableGraph(Export(spark, data_dir).table("db_columns")).load_waves()


def linked_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of each database's foreign key graph to identify tables to extract together."""
    return TableGraph(Export(spark, data_dir).table("db_columns")).linked_groups()


def table_list_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each job's latest table list to include all transitive dependencies."""
    export = Export(spark, data_dir)
    table_lists = latest(export.table("job_runs"), ["job_name"], RUN_ORDER).select(
        "job_name",
        F.col("source_db").alias("table_schema"),
        table_list(F.col("tables_to_extract")).alias("listed"),
    )
    return TableGraph(export.table("db_columns")).closure(
        table_lists.filter(F.size("listed") > 0), owner="job_name"
    )
