"""Classify columns into the seven fields by content, so new layouts can be mapped automatically.

Each column of each delivery is profiled by its value patterns. Deliveries whose header matches an
agreed layout provide the training labels for a random forest. Headers, positions and feeds are
never used as features.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.functions.text import clean_cell
from feedsieve.operators.staging import Layouts, with_positions
from feedsieve.schema import FEED_LAYOUTS, FIELDS
from feedsieve.session import materialize
from feedsieve.sinks.tables import Warehouse
from feedsieve.sources.tables import read_table

log = logging.getLogger(__name__)

ROLES = ["other", *FIELDS]
HOLDOUT_FEEDS = (4, 7, 10)
MIN_CELLS = 5

_COLUMN_KEYS = ["delivery_id", "feed_no", "cell_no"]
_VALUE_PATTERNS = {
    "date": r"^(?:\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4})",
    "short integer": r"^[+-]?\d{1,5}\z",
    "long integer": r"^[+-]?\d{6,}\z",
    "decimal": r"\d[.,]\d",
    "capitalised word": r"^\W?\p{Lu}\p{Ll}",
    "several words": r"\s\p{L}",
    "upper case": r"^\p{Lu}{2}",
    "letters and digits": r"\p{L}\W?\d",
}


def extract_column_features(raw_df: DataFrame) -> DataFrame:
    """Compute `value_count` and `features` for each source column with enough non-blank cells."""
    truncated_cells = F.slice("cells", F.lit(1), F.size("header"))
    cells = raw_df.select("*", F.posexplode(truncated_cells).alias("cell_no", "cell"))
    value_counts = cells.groupBy(
        *_COLUMN_KEYS, clean_cell(F.col("cell")).alias("text")
    ).count()
    text, count = F.col("text"), F.col("count")
    cell_features = [
        text.rlike(pattern).cast("int") for pattern in _VALUE_PATTERNS.values()
    ]
    cell_features += [F.log(F.length(text)), 1 / count]
    features = F.array(
        *[F.sum(value * count) / F.sum(count) for value in cell_features]
    )
    by_column = value_counts.filter(text != "").groupBy(_COLUMN_KEYS)
    profiles = by_column.agg(
        F.sum(count).alias("value_count"), features.alias("features")
    )
    return profiles.filter(F.col("value_count") >= MIN_CELLS)


def find_field_positions(raw_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Return field `positions` for deliveries with a single header containing all seven fields."""
    headers = raw_df.select("delivery_id", "feed_no", "header").distinct()
    deliveries = headers.groupBy("delivery_id").agg(
        F.min("header").alias("header"),
        (F.min("header") == F.max("header")).alias("single"),
        F.collect_set("feed_no").alias("feeds"),
    )
    single_header_df = deliveries.filter("single").withColumn(
        "feed_no", F.explode("feeds")
    )
    position_cols = [f"{field}_at" for field in FIELDS]
    mapped_df = with_positions(single_header_df, FIELDS, layouts).dropna(
        subset=position_cols
    )
    return mapped_df.select(
        "delivery_id", "feed_no", F.array(*position_cols).alias("positions")
    )


def learn_column_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_feeds: Sequence[int] = HOLDOUT_FEEDS,
    layouts: Layouts = FEED_LAYOUTS,
) -> DataFrame:
    """Predict the field of every delivered column, and log the accuracy on the holdout feeds."""
    raw_df = read_table(spark, data_dir, "raw_feed_rows")
    label = F.array_position("positions", F.col("cell_no")).cast("double")
    profiles = (
        extract_column_features(raw_df)
        .join(find_field_positions(raw_df, layouts), ["delivery_id", "feed_no"], "left")
        .withColumns(
            {"label": label, "is_holdout": F.col("feed_no").isin(list(holdout_feeds))}
        )
    )
    profiles = materialize(profiles, "columns").withColumn(
        "features", array_to_vector("features")
    )
    train_df = profiles.filter(F.isnotnull("label") & ~F.col("is_holdout"))
    if train_df.isEmpty():
        scored_df = profiles.withColumn("prediction", F.lit(0.0))
    else:
        classifier = RandomForestClassifier(numTrees=20, maxDepth=8, seed=1)
        scored_df = classifier.fit(train_df).transform(profiles)

    roles = F.lit(ROLES)
    predictions = scored_df.select(
        *_COLUMN_KEYS,
        "value_count",
        "is_holdout",
        F.get(roles, F.col("prediction").cast("int")).alias("predicted_field"),
        F.get(roles, F.col("label").cast("int")).alias("agreed_field"),
    )
    predictions = (
        Warehouse(spark, output_dir).table("column_roles").replace(predictions)
    )
    is_correct = F.expr("predicted_field = agreed_field").cast("int")
    [accuracy] = predictions.filter("is_holdout").select(F.avg(is_correct)).first()
    log.info("holdout accuracy: %s", accuracy)
    return predictions.drop("agreed_field")
