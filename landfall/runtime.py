"""Spark runtime helpers for concurrent jobs, size estimation and report DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

BYTES_PER_TASK = 128 * 1024**2
# Maximum factor by which ``coalesce_for_write`` reduces the task count.
MAX_COALESCE_FACTOR = 16
SAMPLE_BYTES = 1024**3
# The size Spark reports for a relation with no size estimate, such as a JDBC table.
UNKNOWN_SIZE = 2**63 - 1


def parallel_map(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Apply ``work`` to each item on threads that share the session, returning results in input order.

    All items are processed before the first error is raised, so one failure does not cancel the others.
    """
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        # Wrapping per item gives each call its own copy of the job group and other local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def parallel_map_ordered(
    spark: SparkSession,
    work: Callable[[Item, Callable[[], object]], Result],
    items: Iterable[Item],
    workers: int,
) -> Iterator[Result]:
    """Like ``parallel_map``, for work whose final step must run in input order.

    ``work`` receives an item and a callback that blocks until all earlier items have succeeded, and
    raises if one has failed. Results are yielded up to the first failure, which cancels the rest.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures: list[Future] = []
        for item in items:
            wait_for_previous = futures[-1].result if futures else lambda: None
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(work), item, wait_for_previous
                )
            )
        try:
            yield from (future.result() for future in futures)
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def job_description(spark: SparkSession, description: str) -> Iterator[None]:
    """Set the description of Spark jobs this thread starts inside the block, to identify them in logs."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small report DataFrame, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(rows: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect a small DataFrame, such as configuration or names, raising if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {label}")
    return collected


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one frame")
    if len(dfs) == 1:
        return dfs[0]
    # Spark reanalyzes the plan on every union, so adding one DataFrame at a time would take quadratic time.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the files that ``rows`` reads, ignoring inputs of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_SIZE)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def task_count(rows: DataFrame) -> int:
    """Return a task count for ``rows`` that uses all cores and keeps the input per task small."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes(rows) // BYTES_PER_TASK,
    )


def get_planning_sample_fraction(rows: DataFrame) -> float:
    """Return the fraction of ``rows`` that ``sample_for_planning`` samples."""
    return SAMPLE_BYTES / max(input_bytes(rows), SAMPLE_BYTES)


def sample_for_planning(rows: DataFrame) -> DataFrame:
    """Sample about 1 GiB of ``rows`` to plan partitioning. The sample does not affect results."""
    fraction = get_planning_sample_fraction(rows)
    return rows.sample(fraction, seed=0) if fraction < 1 else rows


def coalesce_for_write(rows: DataFrame, files_per_task: int) -> DataFrame:
    """Coalesce partitions to avoid small files when each task writes ``files_per_task`` files.

    This requires no shuffle and always leaves enough tasks to keep the cluster busy.
    """
    num_tasks = task_count(rows)
    target_partitions = max(
        4 * rows.sparkSession.sparkContext.defaultParallelism,
        num_tasks // min(max(files_per_task, 1), MAX_COALESCE_FACTOR),
    )
    return rows.coalesce(target_partitions) if target_partitions < num_tasks else rows


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing. Large inputs are returned unchanged."""
    if input_bytes(rows) > BYTES_PER_TASK:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
