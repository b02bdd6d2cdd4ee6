"""Detect misplaced decimal points in quantities and prices, using manual audit labels.

Such an error shifts a row's unit price by 10x or more from its partner's baseline. The features
are therefore log-scale distances from the partner's medians, fed to a logistic regression. The
model is stored as two small tables, so scoring takes only a join and a column expression.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.values import with_parsed_fields
from feedsieve.learning.common import HOLDOUT_FROM, quantize_log, is_holdout
from feedsieve.operators.skew import lookup_join
from feedsieve.session import cached
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_staged, read_table

log = logging.getLogger(__name__)

MODEL_NAME = "miskeyed_rows"
_MIN_ROWS_FOR_BASELINE = 3
_MAX_DISTANCE = 3.0


def train(
    staged_df: DataFrame, labels: DataFrame, model_dir: str, holdout_from: datetime
) -> None:
    """Train a model and save it to the new directory `model_dir`.

    Partner baselines are computed from all staged rows. Weights are fitted only on labelled rows
    that landed before `holdout_from`.
    """
    spark = staged_df.sparkSession
    parsed_df = _parse_fields(staged_df)
    medians = [
        F.median(quantize_log(v)).alias(f"usual_{k}")
        for k, v in _log_magnitudes().items()
    ]
    baselines = parsed_df.groupBy("partner_code").agg(
        F.count("*").alias("rows"), *medians
    )
    baselines.filter(F.col("rows") >= _MIN_ROWS_FOR_BASELINE).write.parquet(
        f"{model_dir}/norms"
    )

    labelled_df = _parse_fields(
        staged_df.filter(~is_holdout(holdout_from)).join(labels, "row_id")
    )
    features = _features()
    train_df = _with_partner_baselines(labelled_df, model_dir).select(
        array_to_vector(F.array(*features.values())).alias("features"), _label()
    )
    weights = [0.0] * (len(features) + 1)
    with cached(train_df):
        if train_df.select(F.min("label") < F.max("label")).first()[0]:
            model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
                train_df
            )
            weights = [model.intercept, *model.coefficients.toArray().tolist()]
    weight_cols = [
        F.lit(w).alias(name) for name, w in zip(["intercept", *features], weights)
    ]
    spark.range(1, numPartitions=1).select(*weight_cols).write.parquet(
        f"{model_dir}/weights"
    )


def score(staged_df: DataFrame, model_dir: str) -> DataFrame:
    """Return row_id, landed_at and `miskey_score` (0 to 1) for all rows, including invalid ones."""
    weights = staged_df.sparkSession.read.parquet(f"{model_dir}/weights").first()
    margin = sum(
        (weights[name] * value for name, value in _features().items()),
        weights.intercept,
    )
    miskey_score = (1 / (1 + F.exp(-margin))).alias("miskey_score")
    return _with_partner_baselines(_parse_fields(staged_df), model_dir).select(
        "row_id", "landed_at", miskey_score
    )


def holdout_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Compute the area under the ROC curve on the labelled holdout rows."""
    holdout_df = (
        scores.filter("is_holdout")
        .join(labels, "row_id")
        .select("miskey_score", _label())
    )
    return BinaryClassificationEvaluator(rawPredictionCol="miskey_score").evaluate(
        holdout_df
    )


def learn_miskeyed_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: datetime = HOLDOUT_FROM,
) -> DataFrame:
    """Train and save the model, score every staged row and log the holdout AUC."""
    staged_df = read_staged(spark, data_dir)
    labels = read_table(spark, data_dir, "audit_labels")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.model(MODEL_NAME).new_version() as model_dir:
        train(staged_df, labels, model_dir, holdout_from)
    scores = score(staged_df, model_dir).select(
        "row_id", is_holdout(holdout_from).alias("is_holdout"), "miskey_score"
    )
    scores = warehouse.table("miskey_scores").replace(scores)
    log.info("holdout area under the ROC curve: %.4f", holdout_auc(scores, labels))
    return scores


def _parse_fields(df: DataFrame) -> DataFrame:
    return with_parsed_fields(df, "partner_code", "qty", "price_amt")


def _label() -> Column:
    return (F.col("miskeyed") == 1).cast("double").alias("label")


def _with_partner_baselines(df: DataFrame, model_dir: str) -> DataFrame:
    baselines = df.sparkSession.read.parquet(f"{model_dir}/norms")
    return lookup_join(df, baselines, ["partner_code"], "left")


def _log_magnitudes() -> dict[str, Column]:
    """Return logs of absolute values, to include credit notes. Zero or invalid text yields null."""
    log_qty, log_price = (
        F.log(F.abs(F.col(f).cast("double"))) for f in ("qty", "price_amt")
    )
    return {"unit_price": log_price - log_qty, "qty": log_qty, "price": log_price}


def _features() -> dict[str, Column]:
    distances = {
        k: F.abs(v - F.col(f"usual_{k}")) for k, v in _log_magnitudes().items()
    }
    fallback_distance = F.coalesce(distances["qty"], distances["price"])
    no_unit_price = distances["unit_price"].isNull()
    features = {
        "unit_price_distance": distances["unit_price"],
        "qty_distance": distances["qty"],
        "price_distance": distances["price"],
        "no_unit_price": no_unit_price,
        "lone_value_distance": F.when(no_unit_price, fallback_distance),
        "qty_ends_in_zero": F.col("qty") % 10 == 0,
    }
    return {
        name: F.least(F.zeroifnull(value.cast("double")), F.lit(_MAX_DISTANCE))
        for name, value in features.items()
    }
