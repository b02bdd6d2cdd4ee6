"""SentencePiece encoding (with seeded BPE-dropout) and decoding. Neither requires a shuffle."""

from __future__ import annotations

import pathlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsieve.llm.corpus import resolve_tokenizer_path
from feedsieve.llm.merge_dropout import Vocabulary
from feedsieve.llm.slabs import map_texts, cache_per_worker

DEFAULT_MODEL = "piece_bpe_32k.model"


def encode_pieces(
    documents: DataFrame,
    model_file: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `documents` (doc_id, text) with a byte-fallback BPE model.

    Each candidate merge is dropped with probability `dropout`, based on a hash of `seed`, doc_id,
    position and piece id. Task retries are therefore deterministic, while a different seed (e.g.
    the epoch) gives a different segmentation. Text is not normalised. Without dropout the ids match
    SentencePiece's, except that a literal U+2581 is byte-encoded so it does not decode as a space.

    Returns one row per input row: doc_id, `piece_ids`, `n_pieces` and `round_trip` (whether the ids
    decode to the original text). Empty text has no pieces; null text has null ids and 0 pieces.
    Duplicate rows get the same pieces, null doc_ids share one dropout key, and empty input returns
    no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    get_vocab = _broadcast_vocabulary(documents.sparkSession, model_file)

    def encode(slab: pa.RecordBatch) -> list:
        texts = slab["text"].fill_null("").to_pylist()
        ids = get_vocab().encode(texts, slab["dropout_key"].to_numpy(), dropout)
        round_trip = [
            text == decoded for text, decoded in zip(texts, get_vocab().decode(ids))
        ]
        piece_ids = pa.ListArray.from_arrays(
            ids.offsets, ids.values, mask=slab["text"].is_null()
        )
        return [piece_ids, ids.value_lengths(), round_trip]

    key = F.xxhash64(F.lit(seed).cast("bigint"), "doc_id").alias("dropout_key")
    schema = "piece_ids array<int>, n_pieces bigint, round_trip boolean"
    return map_texts(documents.select("doc_id", key, "text"), encode, schema).drop(
        "dropout_key"
    )


def decode_pieces(encoded_df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each (doc_id, piece_ids) row to (doc_id, text).

    Null `piece_ids` decode to null text. Control pieces are omitted. Out-of-vocabulary ids and
    invalid UTF-8 become U+FFFD.
    """
    get_vocab = _broadcast_vocabulary(encoded_df.sparkSession, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(get_vocab().decode(batch["piece_ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    schema = StructType([encoded_df.schema["doc_id"]]).add("text", "string")
    return encoded_df.select("doc_id", "piece_ids").mapInArrow(decode, schema)


def _broadcast_vocabulary(
    spark: SparkSession, model_file: str | None
) -> Callable[[], Vocabulary]:
    model_proto = pathlib.Path(
        model_file or resolve_tokenizer_path(DEFAULT_MODEL)
    ).read_bytes()
    return cache_per_worker(spark, Vocabulary, model_proto)
