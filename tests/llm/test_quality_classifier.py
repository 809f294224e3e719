"""Tests that the quality classifier fits Gaussian kernel ridge regression and generalises to unseen documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm.quality_classifier import (
    FourierFeatures,
    classify,
    document_statistics,
    fit_quality_model,
    isotonic_regression,
)
from landfall.llm.queries import quality_scores
from landfall.sources.export import Export
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, words
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(count):
    """Yield (text, label) pairs: two thirds prose, one third corrupted with uppercase, repetition or symbols."""
    rng = random.Random(0)
    corruptions = [
        lambda word: word.upper() + "!!",
        lambda word: f"{word} " * 9,
        lambda word: word + "###",
    ]
    for seed in range(count):
        length = rng.choice([5, 40, 300])
        if seed % 3:
            yield generate_prose(length, seed), 1
        else:
            yield " ".join(map(rng.choice(corruptions), words(length, seed))), 0


TEXTS, QUALITY = zip(*generate_labelled_texts(300))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(
        points.min(axis=0), points.max(axis=0), bandwidths, 20_000, seed=1
    )(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=12))
def test_isotonic_regression_matches_max_min_formula(points):
    means, counts = np.transpose(points)

    def weighted_mean(first, last):
        return np.average(means[first : last + 1], weights=counts[first : last + 1])

    indices = range(len(points))
    expected = [
        max(min(weighted_mean(a, b) for b in indices[i:]) for a in indices[: i + 1])
        for i in indices
    ]
    assert isotonic_regression(means * counts, counts) == pytest.approx(expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_aggregated_normal_equations_yield_ridge_solution(
    docs, frame, hostile, partitions
):
    quality_model = fit_quality_model(
        docs(TEXTS).repartition(partitions),
        frame(list(enumerate(QUALITY)), LABELS_SCHEMA),
        ridge=0.5,
    )
    features = quality_model.features(document_statistics(pa.array(TEXTS)))
    gradient = (
        features.T @ (features @ quality_model.weights + quality_model.prior - QUALITY)
        + 0.5 * quality_model.weights
    )
    assert (
        np.abs(gradient).max() < 1e-8
        and (np.diff(quality_model.probabilities) >= 0).all()
    )


def test_classifies_unlabelled_documents_and_scores_edge_cases(docs, frame):
    docs_df = docs([*TEXTS, *EDGE_CASE_TEXTS, generate_prose(200_000, 1)])
    labels_df = frame(
        [*list(enumerate(QUALITY))[:200] * 2, (None, 0), (250, None), (10**6, 0)],
        LABELS_SCHEMA,
    )
    scored_rows = collect_sorted(
        classify(docs_df, fit_quality_model(docs_df, labels_df)).drop("text")
    )
    assert [predicted for _, _, predicted in scored_rows[200:300]] == list(
        QUALITY[200:]
    ) and scored_rows[-1][2] == 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored_rows
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1), ([(0, 0), (0, 1)], 0.5)],
)
def test_uninformative_labels_produce_constant_score(docs, frame, labels, score):
    docs_df = docs(TEXTS[:9])
    quality_model = fit_quality_model(docs_df, frame(labels, LABELS_SCHEMA))
    assert collect_sorted(
        classify(docs_df, quality_model).select("score").distinct()
    ) == [(score,)]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    export = Export(spark, str(data_root / "sf0.01"))
    held_out_df = (
        quality_scores(spark, export.folder)
        .filter("held_out")
        .join(export.table("labels"), "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.97
