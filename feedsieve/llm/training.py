"""Shared classifier utilities: bounded training samples and calibration on all labels."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsieve.llm.corpus import sigmoid
from feedsieve.llm.slabs import text_bytes
from feedsieve.operators.skew import lookup_join
from feedsieve.session import create_literal_df, materialize

_CALIBRATION_BINS = 200


@dataclass(frozen=True)
class SampleBounds:
    """Per-class limits on the labelled sample used for single-process training.

    Documents are sampled by hash and never truncated. Any that exceed the remaining byte budget
    are skipped.
    """

    documents: int = 4000
    text_bytes: int = 16 << 20


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by doc_id, dropping nulls and non-binary values. Conflicts resolve to 1."""
    grouped = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    return materialize(grouped.agg(F.max("label").cast("int").alias("label")), "labels")


def sample_texts(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[list[bytes], list[bytes]]:
    """Sample distinct texts for labels 0 and 1, independently of input partitioning.

    `labels` must be the output of `clean_labels`.
    """
    matched_labels = labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    class_dfs = [matched_labels.filter(F.col("label") == label) for label in (0, 1)]
    sampled_ids = [
        df.orderBy(F.xxhash64("doc_id")).limit(bounds.documents) for df in class_dfs
    ]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(
        F.broadcast(functools.reduce(DataFrame.union, sampled_ids)), "doc_id"
    )
    texts = texts.select("label", F.xxhash64("text").alias("hash"), "text")
    texts = materialize(texts.distinct(), "sample")

    sample_keys = []
    budget_used = np.zeros((2, 2), np.int64)
    sizes = texts.select("label", "hash", F.octet_length("text")).orderBy(
        "hash", "label"
    )
    for label, text_hash, size in sizes.take(2 * bounds.documents):
        if (
            budget_used[label] + (1, size) <= (bounds.documents, bounds.text_bytes)
        ).all():
            budget_used[label] += (1, size)
            sample_keys.append((label, text_hash))
    sample_keys = create_literal_df(
        documents.sparkSession, sample_keys, "label int, hash bigint"
    )
    sample = (
        texts.join(F.broadcast(sample_keys), ["label", "hash"])
        .toArrow()
        .sort_by("hash")
    )
    pairs = list(zip(sample["label"].to_pylist(), text_bytes(sample["text"])))
    return tuple(
        [text for label, text in pairs if label == target] for target in (0, 1)
    )


def calibrated_score(df: DataFrame, labels: DataFrame, *raw_scores: Column) -> Column:
    """Convert `raw_scores` in [-1, 1] to the probability of label 1 using Platt scaling.

    The calibration is fitted on a fixed-size histogram of all labelled rows in `df`. `labels` must
    be the output of `clean_labels`. Returns 0.5 if no rows are labelled.
    """
    clamped = [
        F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)) for value in raw_scores
    ]
    bins = [F.round(value * _CALIBRATION_BINS) for value in clamped]
    counts = (
        lookup_join(df, labels, ["doc_id"]).groupBy("label", *bins).count().collect()
    )
    if not counts:
        return F.lit(0.5)
    label, *centres, weight = np.array(sorted(counts), float).T
    design = np.column_stack(
        [np.ones_like(label), *np.divide(centres, _CALIBRATION_BINS)]
    )
    intercept, *slopes = _platt_fit(design, label == 1, weight)
    return sigmoid(
        intercept + sum(value * slope for value, slope in zip(clamped, slopes))
    )


def _platt_fit(
    design: np.ndarray, is_positive: np.ndarray, weight: np.ndarray
) -> list[float]:
    """Fit a logistic regression using Newton's method.

    Smoothed targets keep the coefficients finite when the classes are separable.
    """
    n_positive = weight[is_positive].sum()
    n_negative = weight[~is_positive].sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    coefs = np.zeros(design.shape[1])

    def loss(params: np.ndarray) -> float:
        return weight @ (np.logaddexp(0, design @ params) - target * (design @ params))

    for _ in range(100):
        probability = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (weight * probability * (1 - probability)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (weight * (probability - target)))[0]
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-9:
            break
    return coefs.tolist()
