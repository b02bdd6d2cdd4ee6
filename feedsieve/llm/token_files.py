"""Write and read a tokenized corpus stored as directly addressable codes (DACs).

Documents are range-partitioned by doc_id in a single shuffle. Each task tokenizes its partition and
writes uniquely named shards of bounded size. A Parquet manifest, written last, lists only shards
from successful tasks, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import itertools
import os
import pathlib
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsieve.llm.addressable import TokenShard
from feedsieve.llm.slabs import offsets, cache_per_worker, iter_slabs, text_bytes
from feedsieve.operators.skew import SkewedGroups, scan_in_order
from feedsieve.paths import HadoopPath
from feedsieve.session import materialize, get_shuffle_partitions
from feedsieve.sources.folders import resolve_arrow_filesystem

_MANIFEST_SCHEMA = (
    "file string, first_token bigint, n_tokens bigint, n_documents bigint"
)
_REMEMBERED_WORDS = 1 << 20
_LONGEST_REMEMBERED_WORD = 48
_TEXT_BYTES_AT_ONCE = 4 << 20
_WORDS_PER_CALL = 256
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    word_by_word: bool = False,
    shard_tokens: int = 1 << 22,
) -> None:
    """Tokenize `documents` (doc_id, text), append `end_id` to each, and write in doc_id order.

    `folder` must be new and accessible to PyArrow on all executors. A shard is closed at the first
    document boundary at or after `shard_tokens` tokens. With `word_by_word`, each worker caches
    token ids per word. This is several times faster, and is exact if the tokenizer discards
    whitespace and never merges tokens across it.

    Null text is treated as empty and produces only `end_id`. All rows are written, including
    duplicates. Rows with the same id are ordered by text hash, and null ids sort last. Empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    if HadoopPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    url = HadoopPath(spark, folder).url()
    tokenizer_json = pathlib.Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        spark, _CachingWordEncoder if word_by_word else _Encoder, tokenizer_json
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (fs, root) = (
            TaskContext.get().partitionId(),
            resolve_arrow_filesystem(url),
        )
        for index, shard in enumerate(
            _iter_shards(batches, get_encoder, end_id, shard_tokens)
        ):
            name = f"tokens-{partition_id:06}-{index:05}-{uuid.uuid4().hex}.dac"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}") as file:
                shard.write(file)
            sizes = {
                "n_tokens": [shard.starts[-1]],
                "n_documents": [len(shard.starts) - 1],
            }
            yield pa.record_batch(
                {"shard": [partition_id << 32 | index], "file": [name]} | sizes
            )

    df = documents.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "shard bigint, file string, n_tokens bigint, n_documents bigint"
    shards = materialize(
        sorted_df.mapInArrow(write_shards, schema), "shards"
    ).withColumn("all", F.lit(0))
    manifest = scan_in_order(
        shards,
        SkewedGroups.of(shards, "all"),
        ["shard"],
        sum_before={"first_token": F.col("n_tokens")},
    )
    manifest.select(*StructType.fromDDL(_MANIFEST_SCHEMA).names).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's `file`, `n_documents`, `n_tokens` and corpus offset (`first_token`)."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    reduce_fn: Callable[[np.ndarray], object] = np.asarray,
    column_ddl: str = "ids array<bigint>",
) -> DataFrame:
    """Read one row per document: doc_id, `start` (corpus offset), `n_tokens` and `ids`.

    To avoid transferring the token ids to Spark, pass a `reduce_fn` that maps a document's uint32
    ids to a single value, and declare the output column in `column_ddl`.
    """
    schema = StructType.fromDDL(
        f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    )
    url = HadoopPath(spark, folder).url()
    arrow_schema = to_arrow_schema(schema)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            shard = open_shard(f"{url}/{entry['file']}")
            doc_ids = shard.doc_ids.tolist() + [None] * (
                entry["n_documents"] - len(shard.doc_ids)
            )
            bounds = np.flatnonzero(
                np.diff(shard.starts[:-1] // _TOKENS_PER_BATCH, prepend=-1)
            )
            for first, end in itertools.pairwise([*bounds, len(doc_ids)]):
                starts = shard.starts[first : end + 1]
                ids = np.split(
                    shard.between(starts[0], starts[-1]), starts[1:-1] - starts[0]
                )
                span_columns = [entry["first_token"] + starts[:-1], np.diff(starts)]
                columns = [doc_ids[first:end], *span_columns, list(map(reduce_fn, ids))]
                yield pa.record_batch(columns, schema=arrow_schema)

    manifest = read_manifest(spark, folder)
    return manifest.repartition(get_shuffle_partitions(manifest), "file").mapInArrow(
        read_shards, schema
    )


def open_shard(url: str) -> TokenShard:
    """Open a shard for random access. Memory-map local or mounted files and download others."""
    fs, path = resolve_arrow_filesystem(url)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return TokenShard.over(file.read_buffer())


class _Encoder:
    """Encodes each text as uint32 token ids serialized to bytes."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so disable the tokenizer's own threading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text).tobytes() for text in text_bytes(texts)]

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


class _CachingWordEncoder(_Encoder):
    """Caches token ids per word and runs the tokenizer only on cache misses."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        # Uncached words are encoded in batches, one per line, with this token as the delimiter.
        self._tokenizer.add_special_tokens(["\n"])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.values.dictionary_encode()
        ids = pa.array(self._of_words(text_bytes(words.dictionary)), pa.binary())
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _of_words(self, words: Sequence[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for offset in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[offset : offset + _WORDS_PER_CALL]
            ids = self._ids(b"".join(words[index] + b"\n" for index in indices))
            data = ids.tobytes()
            ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
            bounds = itertools.pairwise([-4, *(4 * ends).tolist()])
            for index, (prev_end, end) in zip(indices, bounds, strict=True):
                encoded[index] = data[prev_end + 4 : end]
                if len(words[index]) <= _LONGEST_REMEMBERED_WORD:
                    self._known[words[index]] = encoded[index]
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(self._known) > _REMEMBERED_WORDS:
            self._known.popitem()
        return encoded


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], _Encoder],
    end_id: int,
    shard_tokens: int,
) -> Iterator[TokenShard]:
    end_bytes = np.uint32(end_id).tobytes()
    doc_ids = []
    encoded = []
    n_tokens = 0
    for slab in iter_slabs(batches, _TEXT_BYTES_AT_ONCE):
        for doc_id, ids in zip(
            slab["doc_id"].to_pylist(), get_encoder().encode(slab["text"])
        ):
            doc_ids.append(doc_id)
            encoded.append(ids + end_bytes)
            n_tokens += len(encoded[-1]) // 4
            if n_tokens >= shard_tokens:
                yield _build_shard(doc_ids, encoded)
                doc_ids, encoded, n_tokens = [], [], 0
    if encoded:
        yield _build_shard(doc_ids, encoded)


def _build_shard(doc_ids: Sequence[int | None], encoded: Sequence[bytes]) -> TokenShard:
    non_null_ids = np.array(
        [doc_id for doc_id in doc_ids if doc_id is not None], np.int64
    )
    starts = offsets([len(ids) // 4 for ids in encoded])
    return TokenShard.of(
        non_null_ids, starts, np.frombuffer(b"".join(encoded), np.uint32)
    )
