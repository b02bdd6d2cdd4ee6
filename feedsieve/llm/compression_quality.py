"""A quality classifier based on two zstandard dictionaries.

A text compresses better with a dictionary trained on similar texts. The bytes saved by the good
dictionary relative to the bad one, normalised by text size, are calibrated into a probability. The
calibration also accounts for the compression ratio: a text that is highly compressible with either
dictionary, such as one repeated word, shows no saving.

A dictionary contains fragments of its training texts, which biases their scores. To avoid this
leakage, texts are assigned to folds by hash and compressed with dictionaries trained on the other
folds. Every labelled text can then be used as held-out data for calibration.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsieve.llm.slabs import map_texts, cache_per_worker, text_bytes
from feedsieve.llm.training import (
    SampleBounds,
    calibrated_score,
    clean_labels,
    sample_texts,
)
from feedsieve.session import materialize

_FOLDS = 4
# Added to the text size so that saving a few bytes on a very short text has little effect.
_DAMPING_BYTES = 200
_LARGE_SAVING = 0.1


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    dictionary_bytes: int = 256 << 10,
    level: int = 6,
) -> DataFrame:
    """Score all `documents` (doc_id, text), training on `labels` (doc_id, label; 1 is good).

    Dictionaries of at most `dictionary_bytes` are trained on a sample limited by `bounds`.
    Calibration uses all labelled rows. A document's full text is its only input to the score.

    Returns one row per input row: doc_id, the sizes `text_bytes`, `good_bytes` and `bad_bytes`, the
    normalised `saving` and `score`, the probability of label 1. Null text is treated as empty and
    has zero saving. Duplicate rows get the same score. Null labels are ignored. A class without
    labels gets an empty dictionary, and with no labels at all the score is 0.5. Empty input returns
    no rows.
    """
    labels = clean_labels(labels)
    bad, good = sample_texts(documents, labels, bounds)
    dictionaries = [
        [
            _train_dictionary(texts, fold, dictionary_bytes, level)
            for texts in (good, bad)
        ]
        for fold in range(_FOLDS)
    ]
    compressors = cache_per_worker(
        documents.sparkSession, _build_compressors, dictionaries, level
    )

    def compute_sizes(batch: pa.RecordBatch) -> list:
        rows = [
            (
                len(text),
                *(len(codec.compress(text)) for codec in compressors()[_fold(text)]),
            )
            for text in text_bytes(batch["text"])
        ]
        return list(zip(*rows))

    schema = "text_bytes bigint, good_bytes bigint, bad_bytes bigint"
    sizes = materialize(
        map_texts(documents.select("doc_id", "text"), compute_sizes, schema), "sizes"
    )
    size = F.col("text_bytes") + _DAMPING_BYTES
    saving = (F.col("bad_bytes") - F.col("good_bytes")) / size
    ratio = F.col("bad_bytes") / size
    score = calibrated_score(sizes, labels, F.tanh(saving / _LARGE_SAVING), ratio)
    return sizes.withColumns({"saving": saving, "score": score})


def _fold(text: bytes) -> int:
    return zlib.crc32(text) % _FOLDS


def _train_dictionary(
    texts: Sequence[bytes], held_out_fold: int, size: int, level: int
) -> bytes:
    """Train a dictionary on the other folds, falling back to the raw texts if there are too few."""
    samples = [text for text in texts if text and _fold(text) != held_out_fold]
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:size]


def _build_compressors(
    dictionaries: Sequence[Sequence[bytes]], level: int
) -> list[list]:
    def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content)
        return zstandard.ZstdCompressor(level, dictionary, write_dict_id=False)

    return [[build_compressor(content) for content in pair] for pair in dictionaries]
