"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so training uses every labelled document and
tasks return only partial sums. Scores are calibrated to probabilities by isotonic regression on
leave-one-out scores, which have a closed form for ridge regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column, unique_column_name, optimizer_barrier
from landfall.llm.arrays import to_list_array, mix64, share, totals
from landfall.llm.frames import (
    sum_vectors,
    text_column,
    vectorised_udf,
    with_struct_fields,
)
from landfall.llm.texts import TextBatch, byte_class, duplicate_mask
from landfall.runtime import fits_broadcast
from landfall.scratch import materialize, scratch_scope

# Minimum predicted probability of good quality for a document to be accepted.
THRESHOLD = 0.7
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "capitals",
    "digits",
    "symbols",
    "pauses",
    "exclamations",
    "beyond_ascii",
    "short_words",
    "capitalised_words",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
)

_CHARACTER_KINDS = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "symbols": byte_class(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "pauses": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "beyond_ascii": byte_class(rb"[\xC0-\xFF]"),
}
# Calibration histogram bins of width 0.001. Ridge scores target 0 and 1 but can fall outside that range.
_SCORE_EDGES = np.linspace(-0.5, 1.5, 2001)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full text. Ratios are square-rooted to stabilise their variance."""
    batch = TextBatch(texts)
    words, lines = batch.words(), batch.lines()
    lengths = words.ends - words.starts
    hashes = batch.hashes(words)
    text_indices = words.owners
    word_bytes = totals(lengths, words.bounds)
    prev_hashes = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(hashes, 1), 0
    )
    word_masks = {
        "short_words": lengths <= 3,
        "capitalised_words": batch.among(_CHARACTER_KINDS["capitals"])[words.starts],
        "stuttered_words": hashes == prev_hashes,
        "repeated_words": duplicate_mask(hashes, text_indices),
        "repeated_pairs": duplicate_mask(mix64(prev_hashes) + hashes, text_indices),
    }
    duplicate_line_bytes = duplicate_mask(batch.hashes(lines), lines.owners) * (
        lines.ends - lines.starts
    )

    ratios = {
        name: share(batch.count(char_class), word_bytes)
        for name, char_class in _CHARACTER_KINDS.items()
    }
    ratios |= {
        name: share(totals(mask, words.bounds), words.counts)
        for name, mask in word_masks.items()
    }
    ratios["repeated_lines"] = share(
        totals(duplicate_line_bytes, lines.bounds), np.diff(batch.bounds)
    )
    values = {name: np.sqrt(value) for name, value in ratios.items()} | {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(share(word_bytes, words.counts)),
        "log_line_length": np.log1p(words.counts / lines.counts),
    }
    return np.column_stack([values[name] for name in STATISTICS]).astype(np.float32)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate a Gaussian kernel. Inputs are clipped to the training range."""

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        widths: np.ndarray,
        n_features: int,
        seed: int,
    ) -> FourierFeatures:
        """Sample ``n_features`` features for a kernel with per-statistic standard deviations ``widths``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(widths), n_features)) / widths[:, None]
        return cls(low, high, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(statistics, self.low, self.high) @ self.frequencies + self.phases
        )
        return np.cos(angles) * np.sqrt(2 / len(self.phases))


@dataclass(frozen=True)
class QualityModel:
    """Fitted model parameters, which take a few kilobytes regardless of the training set size."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.prior + self.features(statistics) @ self.weights,
            self.knots,
            self.probabilities,
        )


def classify(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Only the text column is used. Empty texts are scored normally. No shuffle is required.
    """
    return with_struct_fields(docs, _predict_quality(text, model, threshold))


def filter_accepted_docs(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows for which ``classify`` predicts 1, preserving the input schema."""
    prediction_col = unique_column_name(docs, "verdict")
    scored = docs.withColumn(
        prediction_col, optimizer_barrier(_predict_quality(text, model, threshold))
    )
    return scored.filter(F.col(prediction_col)["predicted"] == 1).drop(prediction_col)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.05,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a classifier for ``label`` (0 or 1) on all ``docs`` that join to ``labels`` on ``key``.

    ``bandwidth`` is the kernel width, in units of the typical distance from the mean document.
    Null labels and keys are ignored, and multiple labels for a key are averaged. With a single class,
    every score equals that class. With no labelled documents, every score is 1 and nothing is rejected.
    """
    targets = labels.groupBy(column(key).alias("key")).agg(
        F.avg(column(label).cast("double")).alias("target")
    )
    texts = docs.select(column(key).alias("key"), text_column(text).alias("text"))
    # Skip unlabelled texts if the labels fit a broadcast. Otherwise compute statistics first to avoid shuffling text.
    candidate_texts = (
        texts.join(targets, "key", "left_semi") if fits_broadcast(targets) else texts
    )
    with_statistics = with_struct_fields(candidate_texts, _statistics_column("text"))
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            with_statistics.join(targets.dropna(), "key").select("statistics", "target")
        )
        statistic_cols = [
            F.col("statistics")[index] for index in range(len(STATISTICS))
        ]
        agg_exprs = (
            F.array(*map(agg_fn, statistic_cols))
            for agg_fn in (F.min, F.max, F.stddev_pop)
        )
        prior, *summaries = examples.agg(
            F.coalesce(F.avg("target"), F.lit(1.0)), *agg_exprs
        ).first()
        low, high, stddev = np.nan_to_num(np.array(summaries, np.float64))
        widths = bandwidth * np.sqrt(len(STATISTICS)) * np.where(high > low, stddev, 1)
        features = FourierFeatures.draw(low, high, widths, n_features, seed)

        def featurise(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            statistics = (
                batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
            return features(statistics), batch["target"].to_numpy()

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            design_matrix, target = featurise(batch)
            return design_matrix.T @ np.column_stack([design_matrix, target - prior])

        equations = sum_vectors(
            examples, compute_normal_equations, n_features * (n_features + 1)
        ).reshape(n_features, -1)
        # Avoid ``inv``: its multithreaded LU decomposition can hang after a fork, and starting Spark forks the process.
        inverse = np.linalg.pinv(
            equations[:, :-1] + ridge * np.eye(n_features), hermitian=True
        )
        weights = inverse @ equations[:, -1]

        def bin_leave_one_out_scores(batch: pa.RecordBatch) -> np.ndarray:
            design_matrix, target = featurise(batch)
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            scores = prior + (design_matrix @ weights - leverage * (target - prior)) / (
                1 - leverage
            )
            bins = np.digitize(scores, _SCORE_EDGES)
            return np.array(
                [
                    np.bincount(bins, values, len(_SCORE_EDGES) + 1)
                    for values in (None, scores, target)
                ]
            )

        histogram = sum_vectors(
            examples, bin_leave_one_out_scores, 3 * (len(_SCORE_EDGES) + 1)
        ).reshape(3, -1)

    counts, score_sums, positives = (
        histogram[:, histogram[0] > 0] if histogram.any() else np.ones((3, 1))
    )
    return QualityModel(
        features,
        weights,
        prior,
        score_sums / counts,
        isotonic_regression(positives, counts),
    )


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing least-squares fit of ``sums / counts``, using pool adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_sums, pooled_counts, pool_sizes = np.transpose(pools)
    return np.repeat(pooled_sums / pooled_counts, pool_sizes.astype(int))


def _statistics_column(text: str) -> Column:
    def compute_batch_statistics(texts: pa.Array) -> dict:
        values = document_statistics(texts).ravel()
        return {
            "statistics": to_list_array(
                values, np.arange(0, len(values) + 1, len(STATISTICS))
            )
        }

    return vectorised_udf(compute_batch_statistics, "statistics array<float>")(text)


def _predict_quality(text: str, model: QualityModel, threshold: float) -> Column:
    def predict_batch(texts: pa.Array) -> dict:
        scores = model.probability(document_statistics(texts))
        return {"score": scores, "predicted": scores >= threshold}

    return vectorised_udf(predict_batch, "score double, predicted int")(
        text_column(text)
    )
