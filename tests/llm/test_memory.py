"""Test Python worker memory usage on a partition with many documents. All texts are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from feedsieve.llm.decontamination import find_contamination
from feedsieve.llm.simhash import drop_near_duplicates
from feedsieve.session import create_literal_df
from tests.support.compare import assert_same_rows
from tests.support.memory import measure_worker_memory_growth

WORDS = [f"{number:0499}" for number in range(200)]
TEXT, DOCUMENT_COUNT = " ".join(WORDS), 400


def create_single_partition_docs(spark, count: int) -> DataFrame:
    return (
        spark.range(count, numPartitions=1)
        .toDF("doc_id")
        .withColumn("text", F.lit(TEXT))
    )


def test_fingerprinting_uses_bounded_memory(spark):
    def deduplicate(count: int) -> None:
        assert_same_rows(
            drop_near_duplicates(create_single_partition_docs(spark, count)),
            [(0, TEXT)],
        )

    assert (
        measure_worker_memory_growth(spark, deduplicate, DOCUMENT_COUNT)
        < DOCUMENT_COUNT * len(TEXT) / 2
    )


def test_contamination_search_uses_bounded_memory(spark):
    benchmark_df = create_literal_df(
        spark, [(7, " ".join(WORDS[-3:]))], "item_id bigint, text string"
    )

    def search(count: int) -> None:
        matches_df = find_contamination(
            create_single_partition_docs(spark, count), benchmark_df
        )
        assert_same_rows(
            matches_df, [(doc_id, 200, [197, 198, 199], [7]) for doc_id in range(count)]
        )

    assert (
        measure_worker_memory_growth(spark, search, DOCUMENT_COUNT)
        < DOCUMENT_COUNT * len(TEXT) / 2
    )


def test_pipeline_encoding_uses_bounded_memory(spark, tmp_path):
    def encode(count: int) -> None:
        # Give both runs a few full batches so the encoder's working memory is not counted as growth.
        docs_df = create_single_partition_docs(spark, 20 + count)
        encoded_df = corpus_pipeline.encode_for_training(spark, docs_df, str(tmp_path))
        round_trip_df = encoded_df.select("doc_id", "round_trip")
        assert_same_rows(
            round_trip_df, [(doc_id, True) for doc_id in range(20 + count)]
        )

    assert (
        measure_worker_memory_growth(spark, encode, DOCUMENT_COUNT)
        < DOCUMENT_COUNT * len(TEXT) / 2
    )
