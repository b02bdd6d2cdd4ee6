"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.session import on_all_cores
from feedsieve.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`, repartitioning a documents table too small to split."""
    df = spark.read.parquet(table_path(data_dir, name))
    return on_all_cores(df, "doc_id") if name == "documents" else df


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def document_key() -> Column:
    """Build the join key between results and documents from `doc_id` and a hash of `text`.

    The key is never null, so rows with a null id, and different texts sharing an id, each keep
    their own result. Keys sort by id, with nulls last.
    """
    is_null_id = F.col("doc_id").isNull().alias("no_id")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def key_documents(documents: DataFrame) -> DataFrame:
    """Add the join `key` and nest the input columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
