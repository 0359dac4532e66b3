"""Semi-supervised document quality classification by co-training (Blum and Mitchell, 1998).

One logistic model uses content features and another uses metadata features. In each round, both score every unlabelled
document, and each model's most confident predictions become pseudo-labels for the other. Finally, each view is
calibrated on held-out true labels, and a stacked logistic model combines the two.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.quality_views import VIEW_WIDTHS, FeatureViews, decode_features
from lotgauge.llm.selection import bottom_k_per_group
from lotgauge.llm.text import to_struct_array, make_text_udf
from lotgauge.sources.scratch import materialize

_MARGINS_SCHEMA = "content double, metadata double"

_L2_PENALTY = 0.05
_NUM_FOLDS = 4


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, view: str) -> _Examples:
        return cls(
            decode_features(table[view].combine_chunks(), view),
            table["label"].to_numpy().astype(float),
        )

    def where(self, mask: np.ndarray) -> _Examples:
        return _Examples(self.features[mask], self.labels[mask])

    def plus(self, other: _Examples) -> _Examples:
        return _Examples(
            np.vstack([self.features, other.features]),
            np.concatenate([self.labels, other.labels]),
        )


class _Classifier(NamedTuple):
    weights: dict[str, np.ndarray]
    log_odds: dict[str, Column]
    pseudo_labelled: set[int]

    def scores(self, margins: DataFrame) -> DataFrame:
        """Replace the two margin columns with the per-view and combined probabilities."""
        probabilities = {
            name: 1 / (1 + F.exp(-value)) for name, value in self.log_odds.items()
        }
        return margins.withColumns(probabilities).drop(*VIEW_WIDTHS)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    views: FeatureViews = FeatureViews(),
    min_score: float = 0.5,
    **train_kwargs,
) -> DataFrame:
    """Return each row's ``doc_id``, its probability of being good (``score``), and ``kept`` (``score >= min_score``).

    ``content_score`` and ``metadata_score`` are the calibrated per-view probabilities, and ``pseudo_labelled`` flags
    documents that one view labelled for the other. ``labels`` has ``doc_id`` and ``quality`` (1 is good, 0 is bad).
    ``train_kwargs``, including the labelled sample size limit, are passed to ``cotrain``.

    Null text is treated as empty, and a null category as a regular value. Null labels are ignored, and conflicting
    labels resolve to bad. Rows with a null id are scored but excluded from training; duplicate rows are all scored but
    deduplicated for training. Texts are never truncated. Without labels every score is 0.5, and empty input yields no
    rows. Other columns are ignored.
    """
    features_df = _materialize_views(docs, views)
    classifier = cotrain(features_df, labels, **train_kwargs)
    flags = {
        "kept": F.col("score") >= min_score,
        "pseudo_labelled": _doc_id_in(classifier.pseudo_labelled),
    }
    return classifier.scores(
        _with_margins(features_df, classifier.weights)
    ).withColumns(flags)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    views: FeatureViews = FeatureViews(),
    min_score: float = 0.5,
    **train_kwargs,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``.

    Each row is filtered on its own score, even if its id is duplicated or null. Scoring is map-side, so no text is
    joined or shuffled.
    """
    classifier = cotrain(_materialize_views(docs, views), labels, **train_kwargs)
    margins = views.mapped(
        partial(_compute_margins, classifier.weights), _MARGINS_SCHEMA
    )
    margins_df = docs.select(
        F.struct("*").alias("row"), margins.alias("margins")
    ).select("row", "margins.*")
    return (
        classifier.scores(margins_df)
        .filter(F.col("score") >= min_score)
        .select("row.*")
    )


def cotrain(
    features_df: DataFrame,
    labels: DataFrame,
    max_labelled: int = 10_000,
    exchanges: int = 3,
    growth: float = 0.1,
    confidence: float = 0.9,
) -> _Classifier:
    """Fit and calibrate both models on a materialized table of ``doc_id`` and the two feature views.

    The models are fitted on at most ``max_labelled`` labelled documents, sampled by id hash. In each of up to
    ``exchanges`` rounds, a view produces pseudo-labels from predictions of at least ``confidence``, capped per class at
    ``growth`` times that class's sample size. This bounds the training set while every unlabelled document remains a
    candidate for pseudo-labelling.
    """
    truth = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.expr("int(min(quality) > 0) AS label"))
    )
    sample = (
        truth.join(features_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    sample_table = _collect_with_views(sample, features_df)
    labelled = {view: _Examples.of(sample_table, view) for view in VIEW_WIDTHS}
    pseudo = {view: _Examples.of(sample_table[:0], view) for view in VIEW_WIDTHS}
    weights = {view: _fit_logistic(*labelled[view]) for view in VIEW_WIDTHS}

    num_positive = int(labelled["content"].labels.sum())
    quotas = (
        math.ceil(growth * (len(sample_table) - num_positive)),
        math.ceil(growth * num_positive),
    )
    pseudo_labelled_ids: set[int] = set()
    for _ in range(exchanges if all(quotas) else 0):
        candidates = features_df.filter(
            F.isnotnull("doc_id") & ~_doc_id_in(pseudo_labelled_ids)
        )
        unlabelled = materialize(_with_margins(candidates, weights)).join(
            truth, "doc_id", "left_anti"
        )
        batch = _collect_with_views(
            _select_most_confident(unlabelled, quotas, confidence), features_df
        )
        if not len(batch):
            break
        pseudo_labelled_ids.update(batch["doc_id"].to_pylist())
        for view in VIEW_WIDTHS:
            pseudo[view] = pseudo[view].plus(
                _Examples.of(batch.filter(pc.not_equal(batch["teacher"], view)), view)
            )
            weights[view] = _fit_logistic(
                *labelled[view].plus(pseudo[view]), start=weights[view]
            )

    oof_margins = {
        view: _cross_fitted_margins(labelled[view], pseudo[view], weights[view])
        for view in VIEW_WIDTHS
    }
    return _Classifier(
        weights,
        _calibrate_log_odds(oof_margins, labelled["content"].labels),
        pseudo_labelled_ids,
    )


def _materialize_views(docs: DataFrame, views: FeatureViews) -> DataFrame:
    return materialize(
        docs.select("doc_id", views.stored().alias("views")).select("doc_id", "views.*")
    )


def _collect_with_views(sample: DataFrame, features_df: DataFrame) -> pa.Table:
    """Collect a bounded sample of documents and their feature views to the driver, in deterministic order."""
    joined = (
        features_df.join(F.broadcast(sample), "doc_id")
        .groupBy(*sample.columns)
        .agg(F.min(F.struct(*VIEW_WIDTHS)).alias("v"))
    )
    return (
        joined.select(*sample.columns, "v.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in sample.columns])
    )


def _doc_id_in(ids: set[int]) -> Column:
    return F.expr(
        f"(doc_id IN ({', '.join(f'{int(doc_id)}L' for doc_id in sorted(ids)) or 'NULL'})) IS TRUE"
    )


def _compute_margins(weights: dict[str, np.ndarray], *stored: pa.Array) -> pa.Array:
    # Unlike a matrix product, a row-wise sum gives the same result regardless of the row's position in the batch.
    features = {
        view: decode_features(encoded, view)
        for view, encoded in zip(VIEW_WIDTHS, stored)
    }
    return to_struct_array(
        **{
            view: np.einsum("ij,j->i", features[view], weights[view])
            for view in VIEW_WIDTHS
        }
    )


def _with_margins(features_df: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    margins = make_text_udf(partial(_compute_margins, weights), _MARGINS_SCHEMA)(
        *VIEW_WIDTHS
    )
    return (
        features_df.withColumn("margins", margins)
        .drop(*VIEW_WIDTHS)
        .select("*", "margins.*")
        .drop("margins")
    )


def _select_most_confident(
    margins: DataFrame, quotas: tuple[int, int], confidence: float
) -> DataFrame:
    """Select each view's most confident predictions per class, deduplicating on both margins so copies count once."""
    predictions = (
        margins.groupBy(*VIEW_WIDTHS)
        .agg(F.min("doc_id").alias("doc_id"))
        .unpivot("doc_id", list(VIEW_WIDTHS), "teacher", "margin")
        .filter(F.abs("margin") >= math.log(confidence / (1 - confidence)))
        .selectExpr(
            "teacher", "int(margin > 0) AS label", "-abs(margin) AS doubt", "doc_id"
        )
    )
    ranked = bottom_k_per_group(predictions, ["teacher", "label"], max(quotas))
    return ranked.filter(f"place <= if(label = 0, {quotas[0]}, {quotas[1]})").select(
        "doc_id", "teacher", "label"
    )


def _cross_fitted_margins(
    labelled: _Examples, pseudo_labelled: _Examples, start: np.ndarray
) -> np.ndarray:
    """Compute the out-of-fold margin for each labelled example."""
    folds = np.empty(len(labelled.labels), int)
    folds[np.argsort(labelled.labels, kind="stable")] = (
        np.arange(len(folds)) % _NUM_FOLDS
    )
    margins = np.zeros(len(folds))
    for fold in range(_NUM_FOLDS):
        weights = _fit_logistic(
            *labelled.where(folds != fold).plus(pseudo_labelled), start=start
        )
        margins[folds == fold] = labelled.features[folds == fold] @ weights
    return margins


def _calibrate_log_odds(
    margins: dict[str, np.ndarray], labels: np.ndarray
) -> dict[str, Column]:
    """Build log-odds expressions from the margin columns: one per view using Platt scaling, and one combined."""
    num_positive = labels.sum()
    ones = np.ones(len(labels))
    targets = np.where(
        labels > 0,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    columns, calibrated = {}, []
    for view, view_margins in margins.items():
        slope, intercept = _fit_logistic(
            np.column_stack([view_margins, ones]), targets
        ).tolist()
        columns[f"{view}_score"] = F.col(view) * slope + intercept
        calibrated.append(view_margins * slope + intercept)
    *coefs, intercept = _fit_logistic(
        np.column_stack([*calibrated, ones]), targets
    ).tolist()
    return {
        **columns,
        "score": sum(column * coef for column, coef in zip(columns.values(), coefs))
        + intercept,
    }


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with a step-halving line search."""
    full_weights = np.zeros(features.shape[1])
    is_active = features.any(axis=0)
    features, weights = (
        features[:, is_active],
        (full_weights if start is None else start)[is_active],
    )

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + _L2_PENALTY * weights @ weights / 2

    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -(features @ weights)))
        gradient = features.T @ (probabilities - targets) + _L2_PENALTY * weights
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    full_weights[is_active] = weights
    return full_weights
