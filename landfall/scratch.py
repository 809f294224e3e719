"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.sinks.formats import PARQUET
from landfall.sinks.storage import TemporaryFolder

CHANGED = "_changed"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_SCOPE.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch tables on exit. Others are kept because lazy DataFrames depend on them."""
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    token = _SCOPE.set(temp_dir.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back to truncate lineage and give Spark accurate size statistics."""
    path = path or new_scratch_path(rows.sparkSession, "table")
    PARQUET.write(rows, path)
    return PARQUET.read(rows.sparkSession, [path], rows.schema)


def iterate_until_converged(
    state_df: DataFrame, step: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Repeat ``step(state_df, iteration)`` until no row has its ``CHANGED`` column set to true.

    Each state is materialized, and changed rows are counted during that write. A state's directory is
    discarded once the next state has been written, so at most two states are stored at a time.
    """
    spark = state_df.sparkSession
    previous_dir = None
    for iteration in itertools.count():
        observation = Observation()
        state_dir = TemporaryFolder(spark, _SCOPE.get() or shared_folder(spark))
        next_df = step(state_df, iteration).observe(
            observation, F.count_if(CHANGED).alias("rows")
        )
        state_df = materialize(next_df.drop(CHANGED), f"{state_dir.path}/state")
        if previous_dir:
            previous_dir.discard()
        previous_dir = state_dir
        if not observation.get["rows"]:
            return state_df


def expand_frontier(
    first: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Repeat ``step(frontier_df, visited_df)`` until no row is flagged ``CHANGED``, then return both DataFrames.

    Each iteration writes only its own rows, so the traversal's write cost is the total size of its frontiers.
    """
    spark = first.sparkSession
    steps_dir = new_scratch_path(spark, "steps")
    next_df = first.withColumn(CHANGED, F.lit(True))
    for iteration in itertools.count():
        observation = Observation()
        observed_df = next_df.observe(observation, F.count_if(CHANGED).alias("rows"))
        frontier_df = materialize(observed_df.drop(CHANGED), f"{steps_dir}/{iteration}")
        visited_df = PARQUET.read(
            spark, [steps_dir], frontier_df.schema, recursiveFileLookup="true"
        )
        if not observation.get["rows"]:
            return frontier_df, visited_df
        next_df = step(frontier_df, visited_df)
