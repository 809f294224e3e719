"""Corrections to landed data: roll back a bad load, or delete matching rows across folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.columns import column
from landfall.functions.lineage import EXTRACTION_TS
from landfall.operators.skew import skew_aware_join
from landfall.scratch import materialize
from landfall.sinks.lake import Lake

log = logging.getLogger(__name__)

RESTORED = "restored"
NO_PREVIOUS = "no_previous"
UNTOUCHED = "untouched"

_FOLDER = "_folder"


def rollback_load(lake: Lake, folder: str, loaded_at: datetime) -> str:
    """Restore the version replaced by the load with timestamp ``loaded_at``, without reading the source.

    This is a no-op if the folder has no rows from that load, so the rollback is idempotent.
    An empty load has no extraction timestamp to identify it; undo it with ``Lake.roll_back``.
    """
    lake.recover(folder)
    if (
        lake.read(folder, lake.schema(folder))
        .filter(F.col(EXTRACTION_TS) == F.lit(loaded_at))
        .isEmpty()
    ):
        return UNTOUCHED
    try:
        lake.roll_back(folder)
    except FileNotFoundError:
        return NO_PREVIOUS
    return RESTORED


def delete_matching_rows(
    lake: Lake,
    folders: Sequence[str],
    schema: StructType,
    folder_expr: Column,
    keys_df: DataFrame,
) -> DataFrame:
    """Delete rows that match ``keys_df`` on all of its columns from ``folders``, which share one ``schema``.

    Only folders with matching rows are rewritten. The retired versions of all ``folders`` are then purged.
    Returns the matched keys with their ``erased_rows`` counts. ``keys_df`` must be stored outside ``folders``.
    """
    keys = keys_df.columns
    key_counts = (
        lake.read(folders, schema).groupBy(*keys, folder_expr.alias(_FOLDER)).count()
    )
    matched_counts = materialize(key_counts.join(keys_df, keys, "left_semi"))
    if affected := [
        folder for (folder,) in matched_counts.select(_FOLDER).distinct().collect()
    ]:
        remaining = skew_aware_join(
            lake.read(affected, schema), keys_df, keys, "left_anti"
        ).select(*map(column, schema.names))
        with lake.staging() as stage:
            stage.write_each(remaining, folder_expr, tables=affected)
    for path in lake.purge(folders):
        log.warning(
            "WARN %s is an earlier run's copy and may hold erased rows; remove it to finish the erasure",
            path,
        )
    return matched_counts.groupBy(keys).agg(F.sum("count").alias("erased_rows"))
