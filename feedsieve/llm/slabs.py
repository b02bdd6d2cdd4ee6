"""Vectorised text processing with numpy on slabs: Arrow batch slices of about 512 KiB of text.

A task's working memory scales with the slab size or the longest text, whichever is larger. The task
also holds the source batch, which is small in jobs that run under `few_files_at_a_time`.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Use the same seed as Spark's `xxhash64` so that hashes computed in SQL and Python match.
_HASH_SEED = 42
_SLAB_BYTES = 1 << 19


def iter_slabs(
    batches: Iterable[pa.RecordBatch], size: int = _SLAB_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about `size` bytes of `text` each, preserving row order."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[
            :-1
        ]
        slab_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, end in itertools.pairwise([*slab_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to each slab, replacing `text` with the output columns described by `schema`."""
    passthrough_schema = df.drop("text").schema
    added_schema = StructType.fromDDL(schema)
    names = passthrough_schema.names + added_schema.names
    types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in iter_slabs(batches):
            columns = [
                pa.array(values, dtype) for values, dtype in zip(func(slab), types)
            ]
            yield pa.record_batch(
                slab.drop_columns("text").columns + columns, names=names
            )

    return df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that lazily calls `factory(*args)` once per Python worker and caches it.

    `args` is broadcast, so it must be bounded in size (e.g. a model or a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return `texts` as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert `lengths` to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts in one buffer, each followed by a space.

    Word `i` starts at `joined[starts[i]]`. Text `t` spans word indices `first[t]:first[t + 1]`.
    """

    joined: bytes
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], separators: bytes) -> Words:
        """Split `texts` into words on the ASCII characters in `separators`."""
        translation = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation), np.uint8
        )
        keep_mask = data != ord(" ")
        starts, ends = (
            (np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        first_word_idx = np.searchsorted(
            starts, offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data[keep_mask].tobytes(), offsets(ends - starts + 1), first_word_idx
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        encoded = words.dictionary_encode()
        vocabulary = [
            word[:-1].decode(errors="replace")
            for word in encoded.dictionary.to_pylist()
        ]
        return vocabulary, encoded.indices.to_numpy()

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-separated phrase for each word index range [start, end)."""
        joined = self.joined
        bounds = (self.starts[starts], self.starts[ends] - 1)
        return [
            joined[start:end] for start, end in zip(*map(np.ndarray.tolist, bounds))
        ]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the unsigned XXH64 hash of each phrase from `phrases`."""
        seeds = itertools.repeat(_HASH_SEED)
        hashes = map(xxhash.xxh64_intdigest, self.phrases(starts, ends), seeds)
        return np.fromiter(hashes, np.uint64, len(starts))
