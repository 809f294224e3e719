"""Job outcomes and database host concurrency, derived from run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.clock import RUN_LIMIT, local_date, to_microseconds
from landfall.operators.ordered import OrderedGroups

RUN_ORDER = ["started_at", "run_id"]


def daily_outcomes(runs: DataFrame) -> DataFrame:
    """Classify each local date since a job's first run as succeeded, recovered, running, failed or missed.

    Runs are only expected on dates when at least one job ran, so pausing the whole schedule is not a miss.
    """
    dated_df = runs.withColumn("run_date", local_date("started_at"))
    succeeded = F.col("run_state") == "SUCCEEDED"
    outcome = (
        F.when(F.min_by(succeeded, F.struct(*RUN_ORDER)), "succeeded")
        .when(F.bool_or(succeeded), "recovered")
        .when(F.bool_or(F.col("run_state") == "RUNNING"), "running")
        .otherwise("failed")
    )
    actual_df = dated_df.groupBy("job_name", "run_date").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.count("retry_of").alias("retry_count"),
        outcome.alias("outcome"),
        F.min(F.when(succeeded, F.col("ended_at"))).alias("ready_at"),
    )
    # The array has one entry per day, regardless of the number of runs.
    calendar = (
        dated_df.select("run_date").distinct().agg(F.collect_list("run_date")).scalar()
    )
    expected_df = (
        dated_df.groupBy("job_name")
        .agg(F.min("run_date").alias("_first"))
        .withColumn("_calendar", calendar)
        .select(
            "job_name",
            F.explode(F.filter("_calendar", lambda day: day >= F.col("_first"))).alias(
                "run_date"
            ),
        )
    )
    return expected_df.join(actual_df, ["job_name", "run_date"], "left").fillna(
        {"run_count": 0, "retry_count": 0, "outcome": "missed"}
    )


def peak_concurrency(runs: DataFrame) -> DataFrame:
    """Return peak concurrency, measured at run starts, and when it was first reached, per host and local date.

    Runs with no end time are assumed to last ``RUN_LIMIT``. Concurrency is a running sum of start
    and end events, which avoids a self-join.
    """
    start = F.col("started_at")
    end = F.coalesce(
        "ended_at",
        F.timestamp_micros(F.unix_micros(start) + to_microseconds(RUN_LIMIT)),
    )
    events = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")),
    )
    deltas_df = (
        runs.filter(end > start)
        .select("source_host", F.inline(events))
        .groupBy("source_host", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    return (
        OrderedGroups.of(deltas_df, ["source_host"], ["at"])
        .running_sum(deltas_df, "load", F.col("change"))
        .filter(F.col("starts") > 0)
        .groupBy("source_host", local_date("at").alias("run_date"))
        .agg(
            F.sum("starts").alias("run_count"),
            F.max("load").alias("peak_runs"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
        )
    )
