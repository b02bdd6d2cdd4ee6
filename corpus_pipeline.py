"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's full output, and the corpus directory. All
stages except the last preserve the input columns. The first stage drops null and empty texts and
the second drops duplicate rows, but every stage accepts such rows, as well as an empty DataFrame,
and handles them as documented by its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsieve.batches import few_files_at_a_time
from feedsieve.llm.corpus import read_corpus
from feedsieve.llm.decontamination import drop_contaminated
from feedsieve.llm.pieces import encode_pieces
from feedsieve.llm.quality_rules import drop_low_quality
from feedsieve.llm.secret_scan import redact_secrets
from feedsieve.llm.simhash import drop_near_duplicates
from feedsieve.session import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rule vote, including null and empty texts."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to the lowest doc_id per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. Other rows are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with merge dropout. Null text yields null ids."""
    # Materialize while the batch limit applies; a later action by the caller would send entire
    # splits to the Python workers at once.
    with few_files_at_a_time(spark):
        return materialize(encode_pieces(docs), "pieces")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_credentials),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), name, outlive_scope=True)
    return docs
