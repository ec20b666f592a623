"""Probability calibration for a small set of scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestock.llm.kernels.logistic import log_loss, minimize

_BINS_PER_UNIT = 20
_MAX_ABS_SCORE = 30
_PRIOR_STRENGTH = 0.1


def fit_platt_scaling(
    df: DataFrame, scores: Sequence[Column], prior: Sequence[float]
) -> list[float]:
    """Fit a logistic regression of the binary `label` on the scores and return its intercept and slopes (Platt, 1999).

    Scores are binned on a fixed grid in Spark, so the data collected to the driver is bounded regardless of row count.
    The fit is weakly regularised towards `prior`, which is returned as is unless both classes are present.
    """
    score_bin = F.array(
        F.lit(1.0),
        *(
            F.rint(_clip_score(score) * _BINS_PER_UNIT) / _BINS_PER_UNIT
            for score in scores
        ),
    )
    histogram = sorted(df.groupBy(score_bin, "label").count().collect())
    if len({label for _, label, _ in histogram}) < 2:
        return list(prior)
    features, labels, counts = (
        np.array(column, float) for column in zip(*histogram, strict=True)
    )
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(
        labels == 1, 1 - 1 / (counts @ labels + 2), 1 / (counts @ (1 - labels) + 2)
    )

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        (losses, logit_grads), penalty_grad = log_loss(
            features @ coefs, targets
        ), _PRIOR_STRENGTH * (coefs - prior)
        return (
            counts @ losses + penalty_grad @ (coefs - prior) / 2,
            features.T @ (counts * logit_grads) + penalty_grad,
        )

    return minimize(objective, np.array(prior, float)).tolist()


def probability(scores: Sequence[Column], coefs: Sequence[float]) -> Column:
    """Apply coefficients from `fit_platt_scaling`. Scores are clipped to the same range as during fitting."""
    logit = sum(
        (
            _clip_score(score) * slope
            for score, slope in zip(scores, coefs[1:], strict=True)
        ),
        F.lit(coefs[0]),
    )
    return 1 / (1 + F.exp(-logit))


def _clip_score(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(-_MAX_ABS_SCORE)), F.lit(_MAX_ABS_SCORE))


def clean_binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per doc_id, dropping null ids, non-binary values and ids with conflicting labels."""
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return label_range_df.filter("label = highest").selectExpr(
        "doc_id", "int(label) AS label"
    )
