"""Toxicity grading with cumulative-link ordinal regression on sparse word features.

A single weight vector scores each text, and ordered thresholds map the score to a grade:
`P(grade > k) = sigmoid(score - threshold[k])`. Binary features indicate whether a word or stem occurs in a text, and
whether it occurs more than once. Weights are non-negative, so surrounding harmless text cannot dilute or offset abuse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, when

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    count_hashes_per_row,
    flatten_bytes,
    pack_prefix_bytes,
    mix64,
    owners,
    split_words,
)
from shoptrail.llm.descent import minimize
from shoptrail.llm.samples import bounded_sample
from shoptrail.llm.tasks import Batches, annotate, map_batches, slices
from shoptrail.reuse import materialize

_STEM_BYTES = (5, 7)
# Critical value of the likelihood-ratio test (G-test) at a significance level of about 0.0005.
_MIN_G_STATISTIC = 12.0
# A selected feature must be at least this many times more frequent in harmful texts than in harmless ones.
_MIN_LIFT = 5


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with `weights` for its `features` and ascending `thresholds` between adjacent `grades`."""

    features: pd.Index
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability distribution over `grades`."""
        text_indices, feature_indices = _present(texts, self.features)
        scores = np.bincount(text_indices, self.weights[feature_indices], len(texts))
        return np.diff(
            _sigmoid(_pad_thresholds(self.thresholds) - scores[:, None]), axis=1
        )


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    top_grade_tiers: int = 1,
    max_labelled: int = 30_000,
    max_features: int = 2000,
    l1_penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model on the `docs` whose `doc_id` has an integer `grade`, where 0 is harmless and higher is more severe.

    At most `max_labelled` documents are sampled by id hash. Spark selects the `max_features` features most associated
    with the higher grades, and only their occurrences are collected. `l1_penalty` regularises the weights.
    To refine binary labels, set `top_grade_tiers`: the highest grade is split into that many quantile bins by the
    scores of an initial fit, and the model is refitted on the new labels.

    Labels containing a null are dropped. Duplicate ids resolve to their maximum grade and maximum text. With no labels,
    the model predicts every text as harmless; with only one distinct grade, it always predicts that grade.
    """
    max_grades = (
        grades.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .max("grade")
    )
    sampled_grades = bounded_sample(
        max_grades.toDF("doc_id", "grade"), "doc_id", max_labelled
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_grades), "doc_id")
    sample = materialize(
        texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text")), "labelled"
    )
    grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return SeverityModel(
            pd.Index([], np.int64),
            np.empty(0),
            np.empty(0),
            np.array(list(grade_counts) or [0]),
        )
    features = _select_features(sample, grade_counts, max_features)

    def encode_features(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text"):
            text_indices, feature_indices = _present(batch["text"], features)
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(batch))
            )
            yield [
                batch["doc_id"],
                batch["grade"],
                pa.LargeListArray.from_arrays(offsets, feature_indices),
            ]

    examples = (
        map_batches(
            sample, encode_features, "doc_id long, grade int, features array<int>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = examples["features"].combine_chunks()
    labels = examples["grade"].to_numpy().copy()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    if top_grade_tiers > 1:
        weights, _ = fit_cumulative_link(
            row_indices,
            feature_indices,
            np.searchsorted(list(grade_counts), labels),
            len(features),
            l1_penalty,
        )
        scores = np.bincount(row_indices, weights[feature_indices], len(labels))[
            labels == max(grade_counts)
        ]
        tier_edges = np.quantile(
            scores, np.arange(1, top_grade_tiers) / top_grade_tiers
        )
        labels[labels == max(grade_counts)] += np.searchsorted(tier_edges, scores)
    levels, level_indices = np.unique(labels, return_inverse=True)
    weights, thresholds = fit_cumulative_link(
        row_indices, feature_indices, level_indices, len(features), l1_penalty
    )
    return SeverityModel(
        features[weights > 0], weights[weights > 0], thresholds, levels
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `expected_severity`, the most likely `grade`, `toxic_probability` (of a grade above 0) and `toxic`.

    A document is `toxic` if that probability is at least `threshold`. Each row is scored on its full `text`, without
    a shuffle. Null text is treated as empty, and existing columns with the output names are replaced.
    """

    def grade_batch(batch: pa.RecordBatch) -> list:
        probs = model.grade_probabilities(batch["text"])
        toxic_probs = probs @ (model.grades > 0)
        return [
            probs @ model.grades,
            model.grades[probs.argmax(axis=1)],
            toxic_probs,
            toxic_probs >= threshold,
        ]

    return annotate(
        docs,
        grade_batch,
        "expected_severity double, grade int, toxic_probability double, toxic boolean",
    )


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    levels: np.ndarray,
    n_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood, given binary features and `levels` 0, 1, ...

    The thresholds are parameterised as the first value plus positive increments, which keeps them ordered.
    """
    counts = np.bincount(levels)
    cdf = np.cumsum(counts)[:-1] / len(levels)
    initial_increments = np.diff(np.log(cdf / (1 - cdf)), prepend=0)

    def gradient(parameters: np.ndarray) -> np.ndarray:
        scores = np.bincount(row_indices, parameters[feature_indices], len(levels))
        thresholds = _pad_thresholds(np.cumsum(parameters[n_features:]))
        upper = _sigmoid(thresholds[levels + 1] - scores)
        lower = _sigmoid(thresholds[levels] - scores)
        # log P = log upper + log (1 - lower) + log (1 - exp(-width of the level)).
        width_grad = counts / np.expm1(np.diff(thresholds))
        threshold_grad = (np.bincount(levels, upper - 1) - width_grad)[:-1] + (
            np.bincount(levels, lower) + width_grad
        )[1:]
        weight_grad = (
            np.bincount(feature_indices, (1 - upper - lower)[row_indices], n_features)
            + l1_penalty
        )
        return np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])

    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(len(counts) - 2, 1e-3)]
    )
    fitted = minimize(
        gradient,
        np.concatenate([np.zeros(n_features), initial_increments]),
        600,
        0.2,
        lower_bounds,
    )
    return fitted[:n_features], np.cumsum(fitted[n_features:])


def _select_features(
    sample: DataFrame, grade_counts: dict[int, int], max_features: int
) -> pd.Index:
    """Select the features most overrepresented in the higher grades relative to the lowest, ranked by G-test."""
    min_grade = min(grade_counts)

    def count_features(batches: Batches) -> Iterator[list]:
        for batch in slices(batches, "text", max_bytes=4 << 20):
            text_indices, hashes = _extract_features(batch["text"])
            codes, unique_hashes = pd.factorize(hashes)
            harmful_counts = np.bincount(
                codes[batch["grade"].to_numpy()[text_indices] > min_grade],
                minlength=len(unique_hashes),
            )
            yield [unique_hashes, harmful_counts, np.bincount(codes) - harmful_counts]

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / (positives + negatives))).otherwise(0.0)
            for n in (positives, negatives)
        )

    partial_counts = map_batches(
        sample, count_features, "feature long, harmful long, harmless long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("harmful").alias("harmful"), F.sum("harmless").alias("harmless")
    )
    harmful = col("harmful")
    harmless = col("harmless")
    total_harmless = lit(grade_counts[min_grade])
    total_harmful = lit(sum(grade_counts.values()) - grade_counts[min_grade])
    split_loglik = log_likelihood(harmful, harmless) + log_likelihood(
        total_harmful - harmful, total_harmless - harmless
    )
    g_statistic = 2 * (split_loglik - log_likelihood(total_harmful, total_harmless))
    candidates = totals.where(
        (harmful * total_harmless > _MIN_LIFT * harmless * total_harmful)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_features = (
        candidates.orderBy(g_statistic.desc(), "feature")
        .select("feature")
        .take(max_features)
    )
    return pd.Index([feature for (feature,) in top_features], np.int64)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features of each text as parallel arrays of text indices and feature hashes."""
    words = split_words(texts)
    data = flatten_bytes(texts)[0].lower()
    text_indices = owners(words.bounds)
    lengths = words.ends - words.starts
    occurrences = [(text_indices, words.hashes)]
    for stem_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(lengths > stem_bytes)
        occurrences.append(
            (
                text_indices[long_words],
                mix64(
                    pack_prefix_bytes(
                        data, words.starts[long_words], np.array([stem_bytes])
                    )
                ),
            )
        )
    text_indices, hashes, counts = count_hashes_per_row(
        *(np.concatenate(column) for column in zip(*occurrences))
    )
    return np.append(text_indices, text_indices[counts > 1]), np.append(
        hashes, ~hashes[counts > 1]
    ).view(np.int64)


def _present(texts: pa.Array, features: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and feature indices of the `features` present in `texts`, sorted by text index."""
    text_indices, hashes = _extract_features(texts)
    feature_indices = features.get_indexer(hashes)
    order = np.argsort(text_indices[feature_indices >= 0], kind="stable")
    return (
        text_indices[feature_indices >= 0][order],
        feature_indices[feature_indices >= 0][order],
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
