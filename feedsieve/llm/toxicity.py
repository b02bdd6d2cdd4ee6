"""Toxicity scoring with a convolutional network and per-language decision thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.llm.slabs import map_texts, cache_per_worker, text_bytes
from feedsieve.llm.text_cnn import Network, NetworkSettings, train
from feedsieve.llm.training import (
    SampleBounds,
    calibrated_score,
    clean_labels,
    sample_texts,
)
from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize

_LARGE_LOG_ODDS = 20
_THRESHOLD_STEPS = 100


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    settings: NetworkSettings = NetworkSettings(),
    default_threshold: float = 0.3,
) -> DataFrame:
    """Train on `labels` (doc_id, label; 1 is toxic) and score `documents` (doc_id, text, lang).

    The network is trained on a sample limited by `bounds`. Calibration and threshold tuning use all
    labelled rows. A document's full text is the only model input; its language only selects the
    threshold.

    Returns one row per input row: doc_id, lang, `score` (the probability of label 1), `threshold`
    and `flagged` (score >= threshold). Null text is scored as an empty string, and duplicate rows
    get the same result. Null labels are ignored; with no labels, every score is 0.5. A null
    language uses `default_threshold`. Empty input returns no rows.
    """
    labels = clean_labels(labels)
    weights = train(*sample_texts(documents, labels, bounds), settings)
    get_network = cache_per_worker(documents.sparkSession, Network, *weights)
    scored = map_texts(
        documents.select("doc_id", "lang", "text"),
        lambda slab: [get_network().log_odds(text_bytes(slab["text"]))],
        "log_odds double",
    )
    scored = materialize(scored, "toxicity")
    raw_score = F.tanh(F.col("log_odds") / _LARGE_LOG_ODDS)
    scored = scored.withColumn("score", calibrated_score(scored, labels, raw_score))
    thresholds = tune_language_thresholds(
        lookup_join(scored, labels, ["doc_id"]), default_threshold
    )
    df = lookup_join(scored, thresholds, ["lang"], "left").fillna(
        default_threshold, "threshold"
    )
    return df.selectExpr(
        "doc_id", "lang", "score", "threshold", "score >= threshold AS flagged"
    )


def tune_language_thresholds(
    labelled: DataFrame, default: float, min_examples: int = 5
) -> DataFrame:
    """Return the `threshold` that maximizes F1 per `lang`, given (lang, score, label) rows.

    Thresholds are searched in steps of 0.01, and ties are broken by distance from `default`.
    Languages with fewer than `min_examples` of either class are excluded. Scores are binned first,
    so each language's window partition has only about 100 rows.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = labelled.groupBy("lang", score_bin).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    cutoff = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    true_pos = F.sum(is_flagged * F.col("toxic"))
    predicted_pos = F.sum(is_flagged * F.col("rows"))
    candidates = counts.withColumn("cut", cutoff).groupBy("lang", "cut")
    candidates = candidates.agg(
        F.try_divide(2 * true_pos, predicted_pos + F.sum("toxic")).alias("f1"),
        F.least(F.sum("toxic"), F.sum("rows") - F.sum("toxic")).alias("examples"),
    ).withColumn("threshold", F.col("cut") / _THRESHOLD_STEPS)
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), F.abs(F.col("threshold") - default), "threshold"
    )
    ranked = candidates.filter(F.col("examples") >= min_examples)
    ranked = ranked.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter("rank = 1").select("lang", "threshold")
