"""Queries that run each operator on a full table in a corpus directory, with production parameters.

For operators that produce arrays or files, the query reports counts and checksums so that runs can
be compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.llm.compression_quality import score_quality
from feedsieve.llm.corpus import read_corpus, resolve_tokenizer_path
from feedsieve.llm.decontamination import find_contamination
from feedsieve.llm.pieces import encode_pieces
from feedsieve.llm.quality_rules import judge_quality
from feedsieve.llm.secret_scan import BASE_RULES, find_secrets
from feedsieve.llm.simhash import find_near_duplicate_groups
from feedsieve.llm.token_files import read_token_files, write_token_files
from feedsieve.llm.toxicity import score_toxicity
from feedsieve.llm.url_filter import classify_urls, find_suspicious_hosts
from feedsieve.paths import HadoopPath
from feedsieve.session import new_scratch_path

DECISION_THRESHOLD = 0.3

URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compression-based quality score per document, holding out 20% of the labels."""
    return _evaluate_classifier(
        spark, data_dir, score_quality, "quality", held_out=_fold(5) == 0
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation if no rule matches."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_urls(pages, spark.sql(URL_RULES), find_suspicious_hosts(pages))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    tables = [read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")]
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        _array_size(F.col("hit_words")).alias("n_hit"),
        _array_size(item_ids).alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels."""
    return _evaluate_classifier(
        spark, data_dir, score_toxicity, "toxic", held_out=_fold(4) == 2
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE-dropout and check the round trip."""
    return encode_pieces(read_corpus(spark, data_dir, "documents"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which documents to keep using the weighted votes of the quality rules."""
    return judge_quality(read_corpus(spark, data_dir, "documents")).rows.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "quality_probability"],
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of 3-word shingles, linking up to Hamming distance 2."""
    documents = read_corpus(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, shingle_words=3, radius=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def addressable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    documents = read_corpus(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_files(documents, path, tokenizer_path, end_id=1, word_by_word=True)
    HadoopPath(spark, path).remove_at_exit()
    return read_token_files(spark, path, zlib.crc32, "ids_crc32 bigint")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", entries)

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _evaluate_classifier(
    spark: SparkSession,
    data_dir: str,
    classify: Callable[[DataFrame, DataFrame], DataFrame],
    label_column: str,
    held_out: Column,
) -> DataFrame:
    train_labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    train_labels = train_labels.select("doc_id", F.col(label_column).alias("label"))
    scored_df = classify(read_corpus(spark, data_dir, "documents"), train_labels)
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted"),
        *scored_df.drop("doc_id", "score").columns,
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")
