"""Near-duplicate detection using SimHash (Charikar, 2002) and tiled exact comparison.

Distinct fingerprints are grouped into tiles by popcount. Fingerprints within Hamming distance r
have popcounts at most r apart, so all other tile pairs are pruned. The remaining pairs are compared
exactly, using XOR and popcount in numpy.

Pruning alone would still leave a quadratic number of comparisons, so tiles are built per shard.
When split into r + 1 bit blocks, two fingerprints within distance r match in at least one block,
and hashing that block assigns both to the same shard. No pair is missed. The shard count scales
with the corpus, which at radius 2 keeps the work linear up to a few billion fingerprints. Skewed
shards are split into more tiles, whose pairs are distributed across tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.batches import few_files_at_a_time
from feedsieve.llm.corpus import document_key, key_documents
from feedsieve.llm.slabs import WHITESPACE, Words, map_texts, concat_ranges, text_bytes
from feedsieve.operators.components import connected_components
from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize

_BUCKET_KEYS = ["block", "shard", "ones"]
# The most common popcount covers about 10% of a shard, so tiles rarely overflow at this setting.
_TILES_PER_SHARD = 8


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group `documents` (doc_id, text) into connected components of near-duplicates.

    Two documents are linked if their fingerprints are within Hamming distance `radius`.

    Returns one row per input row: doc_id, `fingerprint` (a signed 64-bit integer) and
    `component_id` (the smallest doc_id in the group). Null or blank text has fingerprint 0 and is
    linked as usual. Duplicate rows get the same result, `component_id` is null only if every id in
    the group is null, and empty input returns no rows.
    """
    return _with_group_representatives(documents, shingle_words, radius).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each `find_near_duplicate_groups` group.

    Documents are joined only to dropped or duplicated keys, so text is shuffled at most once, and
    not at all if those keys can be broadcast. Rows with the same id and text are deduplicated.
    """
    keys = (
        _with_group_representatives(documents, shingle_words, radius)
        .groupBy("key", "leader")
        .count()
    )
    keys = keys.filter("key <> leader OR count > 1").selectExpr(
        "key", "key = leader AS stays"
    )
    keys = materialize(keys, "duplicate-keys")
    keyed_df = key_documents(documents)
    deduped_df = lookup_join(keyed_df, keys.select("key"), ["key"], "left_anti")
    if not (dup_keys := keys.filter("stays").select("key")).isEmpty():
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        rank = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        ranked_df = lookup_join(keyed_df, dup_keys, ["key"], "left_semi").withColumn(
            "copy", rank
        )
        deduped_df = deduped_df.unionByName(ranked_df.filter("copy = 1").drop("copy"))
    return deduped_df.select("row.*")


def with_fingerprints(df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Replace `text` with its SimHash `fingerprint`: the bits set in over half its shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts,
    and text shorter than `shingle_words` words forms a single shingle.
    """

    def compute_fingerprints(slab: pa.RecordBatch) -> list[np.ndarray]:
        words = Words.of(text_bytes(slab["text"]), WHITESPACE)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        row_idx = np.repeat(np.arange(len(slab)), shingle_counts)
        starts = concat_ranges(words.first[:-1], shingle_counts)
        hashes = words.hashes(
            starts, np.minimum(starts + shingle_words, words.first[row_idx + 1])
        )
        byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
        # A per-row histogram of each hash byte yields the counts for eight bits at once.
        histograms = (
            np.bincount(row_idx * 256 + byte, minlength=len(slab) * 256).reshape(
                -1, 256
            )
            for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        )
        bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
        majority = 2 * bit_counts > shingle_counts[:, None]
        return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]

    return map_texts(df, compute_fingerprints, "fingerprint bigint")


def near_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int = 512
) -> DataFrame:
    """Return all unique pairs (`one`, `other`) of fingerprints within Hamming distance `radius`.

    The `fingerprint` column of `distinct_df` must already be deduplicated.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    masks = np.array(
        [2**end - 2**start for start, end in itertools.pairwise(bounds)], np.uint64
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, is_same_tile, *tile_pair in zip(*batch.columns):
                left, right = (
                    tile.values.to_numpy().view(np.uint64) for tile in tile_pair
                )
                match_idx = np.flatnonzero(
                    np.bitwise_count(left[:, None] ^ right) <= radius
                )
                left = left[match_idx // len(right)]
                right = right[match_idx % len(right)]
                block_matches = (left ^ right)[:, None] & masks == 0
                should_emit = block_matches.argmax(axis=1) == block.as_py()
                if is_same_tile.as_py():
                    should_emit &= left < right
                if should_emit.any():
                    columns = [
                        left[should_emit].view(np.int64),
                        right[should_emit].view(np.int64),
                    ]
                    yield pa.record_batch(columns, names=["one", "other"])

    tiles = materialize(
        _build_tiles(distinct_df, masks.view(np.int64).tolist(), tile_size), "tiles"
    )
    return _candidate_tile_pairs(tiles, radius).mapInArrow(
        compare_tiles, "one bigint, other bigint"
    )


def _build_tiles(
    distinct_df: DataFrame, block_masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by block, shard and popcount into tiles of up to roughly `tile_size`."""
    fingerprint = F.col("fingerprint")
    n_shards = math.ceil(distinct_df.count() / (tile_size * _TILES_PER_SHARD)) or 1
    shard_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), n_shards)
        for mask in block_masks
    ]
    bucketed_df = distinct_df.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.posexplode(F.array(*shard_ids)).alias("block", "shard"),
    )
    sizes = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    salt = F.pmod(F.xxhash64(fingerprint), F.coalesce("parts", F.lit(1))).alias("part")
    grouped = lookup_join(
        bucketed_df, sizes.filter("parts > 1"), _BUCKET_KEYS, "left"
    ).groupBy(*_BUCKET_KEYS, salt)
    return grouped.agg(F.collect_list(fingerprint).alias("tile"))


def _candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return pairs of tiles in the same shard whose popcounts differ by at most `radius`."""
    lower_tiles = tiles.select(
        "block",
        "shard",
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
        F.struct("ones", "part").alias("lower"),
        F.col("tile").alias("lower_tile"),
    )
    pairs = lower_tiles.join(
        tiles.withColumn("upper", F.struct("ones", "part")), _BUCKET_KEYS
    )
    partitioned_df = pairs.filter("lower <= upper").repartition(
        "block", "shard", "lower", "upper"
    )
    return partitioned_df.selectExpr(
        "block", "lower = upper AS is_same_tile", "lower_tile", "tile"
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the smallest key in its group as `leader`."""
    keyed_df = documents.select(document_key(), "text")
    with few_files_at_a_time(documents.sparkSession):
        fingerprints = materialize(
            with_fingerprints(keyed_df, shingle_words), "fingerprints"
        )
    # Map-side aggregation collapses any number of duplicate fingerprints before the shuffle.
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("leader"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    edges = materialize(near_fingerprints(distinct_df, radius), "near-fingerprints")
    roots = connected_components(edges).toDF("fingerprint", "root")
    groups = distinct_df.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    groups = materialize(
        groups.withColumn("root", F.coalesce("root", "fingerprint")), "groups"
    )
    min_keys = groups.groupBy("root").agg(F.min("leader").alias("leader"))
    lookup_df = lookup_join(
        groups.select("fingerprint", "root"), min_keys, ["root"]
    ).drop("root")
    joined_df = lookup_join(fingerprints, lookup_df, ["fingerprint"], "left")
    return joined_df.withColumn("leader", F.coalesce("leader", "key"))
