"""Test the corpus pipeline. The credential in the test data is fake."""

from __future__ import annotations

import corpus_pipeline
from feedsieve.llm.pieces import decode_pieces
from feedsieve.session import create_literal_df, materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import assert_same_rows


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    docs_df = documents(spark, rows, ", lang string, source string, n_chars bigint")
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, generate_prose(77, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_prose(n)) for n in range(30)] + [
        (30, generate_prose(30, 20_000))
    ]
    dirty_rows = [
        (40, generate_prose(40).replace(" ", "$$$ ")),
        (41, None),
        (42, generate_prose(1)),
        (43, generate_prose(30, 20_000) + " indeed."),
        (44, f"{generate_prose(44)} {generate_prose(77, 20)}"),
        (45, f"{generate_prose(45)} password: made-up-value"),
        clean_rows[2],
    ]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, clean_rows + dirty_rows)
    )
    assert_same_rows(
        decode_pieces(encoded_df),
        [*clean_rows, (45, f"{generate_prose(45)} [REDACTED]")],
    )


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = [
        materialize(stage(spark, docs_df, corpus_dir), "t")
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    assert [result_df.count() for result_df in results] == [7, 9, 14, 14, 14]
    assert_same_rows(results[3], docs_df)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
