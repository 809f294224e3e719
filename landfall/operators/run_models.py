"""Predict a run's duration and failure probability from features known at its start.

Both models use hierarchical shrinkage. An estimate starts at the global mean of past runs and
moves towards the means of increasingly specific groups, with larger groups carrying more weight.
Established jobs are predicted from their own history, and new jobs from similar ones. Fitting is
a single aggregation with exact sums, so predictions are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.clock import RUN_LIMIT, SECOND, to_microseconds
from landfall.functions.columns import table_list
from landfall.operators.skew import skew_aware_join, materialize_for_size_stats

# Grouping keys and prior weight (the run count at which the group mean gets 50% weight). Levels go coarse to fine.
Level = tuple[Sequence[str], float]

DURATION_LEVELS: Sequence[Level] = (
    (["listed_tables"], 20),
    (["listed_tables", "worker_type", "workers", "target_format"], 20),
    (["source_db", "listed_tables"], 1),
    (["job_name"], 0.1),
    (["job_name", "listed_tables", "worker_type", "workers"], 1),
)
FAILURE_LEVELS: Sequence[Level] = (
    (["is_retry"], 10),
    (["is_retry", "listed_tables"], 50),
    (["is_retry", "source_host"], 50),
    (["job_name"], 4),
    (["job_name", "is_retry", "listed_tables"], 10),
)

NEAR_TIMEOUT_THRESHOLD = 0.75 * RUN_LIMIT


def predict_durations(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on runs before ``cutoff`` and return ``predicted_seconds`` and ``near_limit`` for the rest."""
    seconds = (
        F.unix_micros("ended_at") - F.unix_micros("started_at")
    ) / to_microseconds(SECOND)
    # Exclude failed and stopped runs: they measure time to interruption, not extraction time.
    log_seconds = F.when(
        F.col("run_state").isin("SUCCEEDED", "TIMEOUT") & (seconds > 0), F.log(seconds)
    )
    default_prior = math.log(RUN_LIMIT.total_seconds() / 2)
    predicted = F.exp("estimate")
    return _with_shrinkage_estimates(
        runs, cutoff, log_seconds, DURATION_LEVELS, default_prior
    ).select(
        "run_id",
        "job_name",
        predicted.alias("predicted_seconds"),
        (predicted >= NEAR_TIMEOUT_THRESHOLD.total_seconds()).alias("near_limit"),
    )


def predict_failures(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on runs before ``cutoff`` and return ``failure_probability`` and the actual outcome for the rest."""
    state = F.col("run_state")
    failed = F.when(state.isin("FAILED", "TIMEOUT"), True).when(
        state == "SUCCEEDED", False
    )
    probability = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(1.0))
    return _with_shrinkage_estimates(
        runs, cutoff, failed.cast("int"), FAILURE_LEVELS, uninformed=0.5
    ).select(
        "run_id",
        "job_name",
        failed.alias("failed"),
        probability.alias("failure_probability"),
    )


def _with_shrinkage_estimates(
    runs: DataFrame,
    cutoff: datetime,
    target: Column,
    levels: Sequence[Level],
    uninformed: float,
) -> DataFrame:
    """Return runs starting at or after ``cutoff``, with an ``estimate`` of ``target`` fitted only on earlier runs.

    ``uninformed`` is the prior to use when there is no training data.
    """
    features_df = runs.withColumns(
        {
            "listed_tables": F.size(table_list(F.col("tables_to_extract"))),
            "is_retry": F.col("retry_of").isNotNull(),
        }
    )
    is_training = F.col("started_at") < F.lit(cutoff)
    stats_df = materialize_for_size_stats(
        features_df.filter(is_training & target.isNotNull())
        .groupBy(*dict.fromkeys(key for keys, _ in levels for key in keys))
        .agg(
            F.sum(target.cast("decimal(12,9)")).alias("_sum"),
            F.count(F.lit(1)).alias("_runs"),
        )
    )
    total = F.sum("_sum").cast("double")
    count = F.sum("_runs")
    global_mean = F.coalesce(stats_df.agg(total / count).scalar(), F.lit(uninformed))

    estimates_df = features_df.filter(~is_training).withColumn("estimate", global_mean)
    for keys, prior_weight in levels:
        groups_df = materialize_for_size_stats(
            stats_df.groupBy(*keys).agg(total.alias("_sum"), count.alias("_runs"))
        )
        smoothed_mean = (F.col("_sum") + prior_weight * F.col("estimate")) / (
            F.col("_runs") + prior_weight
        )
        joined_df = skew_aware_join(
            estimates_df, groups_df, keys, "left", skewed_like=features_df
        )
        estimates_df = joined_df.withColumn(
            "estimate", F.coalesce(smoothed_mean, "estimate")
        ).drop("_sum", "_runs")
    return estimates_df
