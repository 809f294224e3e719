"""Evaluate the duration and failure models on held-out runs and check for data leakage."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from landfall.operators.run_models import predict_durations, predict_failures
from landfall.plans.monitoring.jobs import (
    TRAINING_CUTOFF,
    learn_run_duration,
    learn_run_failure,
)
from landfall.sources.export import Export
from tests.support import run_sql, collect_sorted


@pytest.fixture(params=["sf0.01", "sf0.1"])
def larger_dir(request, data_root):
    return str(data_root / request.param)


def test_duration_model_beats_median_baseline_on_holdout(spark, larger_dir):
    runs = run_sql(
        larger_dir,
        "SELECT run_id, started_at, ln(epoch(ended_at - started_at)) AS actual FROM job_runs"
        " WHERE ended_at > started_at AND run_state IN ('SUCCEEDED', 'TIMEOUT')",
    ).to_pandas()
    scored = learn_run_duration(spark, larger_dir).toPandas().merge(runs)
    model_mae = (scored.predicted_seconds.map(math.log) - scored.actual).abs().mean()
    baseline_mae = (
        (runs[runs.started_at < TRAINING_CUTOFF].actual.median() - scored.actual)
        .abs()
        .mean()
    )
    assert len(scored) >= 100 and model_mae <= 0.3 * baseline_mae
    assert (scored.near_limit == (scored.predicted_seconds >= 2700)).all()


def test_failure_model_meets_auc_threshold(spark, larger_dir):
    scored = learn_run_failure(spark, larger_dir).dropna().toPandas()
    n_failed = scored.failed.sum()
    n_succeeded = (~scored.failed).sum()
    concordant_pairs = (
        scored.failure_probability.rank()[scored.failed].sum()
        - n_failed * (n_failed + 1) / 2
    )
    assert (
        min(n_failed, n_succeeded) >= 20
        and concordant_pairs / (n_failed * n_succeeded) >= 0.75
    )


@pytest.mark.parametrize(
    ("predict", "value", "highest"),
    [
        (predict_durations, "predicted_seconds", 10**6),
        (predict_failures, "failure_probability", 1),
    ],
)
class TestBothModels:
    def test_predictions_ignore_holdout_labels_and_row_order(
        self, spark, awkward_dir, predict, value, highest
    ):
        runs = Export(spark, awkward_dir).table("job_runs")
        is_holdout = F.col("started_at") >= F.lit(TRAINING_CUTOFF)
        perturbed_runs = runs.repartition(3).withColumns(
            {
                "run_state": F.when(is_holdout, "TIMEOUT").otherwise(
                    F.col("run_state")
                ),
                "ended_at": F.when(
                    is_holdout, F.col("started_at") + timedelta(days=1)
                ).otherwise(F.col("ended_at")),
            }
        )
        predictions = collect_sorted(
            predict(runs, TRAINING_CUTOFF).select("run_id", value)
        )
        assert len(predictions) == runs.where(is_holdout).count()
        assert all(0 < predicted <= highest for _, predicted in predictions)
        assert (
            collect_sorted(
                predict(perturbed_runs, TRAINING_CUTOFF).select("run_id", value)
            )
            == predictions
        )

    def test_predicts_every_run_without_training_data(
        self, spark, awkward_dir, predict, value, highest
    ):
        runs = Export(spark, awkward_dir).table("job_runs")
        predictions = predict(runs, TRAINING_CUTOFF - timedelta(days=999))
        assert (
            predictions.where(F.col(value).between(1e-9, highest)).count()
            == runs.count()
        )
