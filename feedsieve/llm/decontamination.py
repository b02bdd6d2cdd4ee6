"""Benchmark decontamination using a prefix-filtered set join (Xiao et al., "PPJoin", 2008).

Each window of a benchmark item is represented as a set of shingles with their offsets. A document
contains the window if enough shingles match at those offsets. If s shingles may be missing, at
least one of any s + 1 must match, so only the s + 1 rarest in the corpus are joined. Length and
positional filters prune the candidates, and the rest are verified by exact comparison.

Texts are scanned once and never shuffled. A size-capped Bloom filter of all benchmark shingles is
used to extract candidate passages, which are deduplicated before the join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsieve.batches import few_files_at_a_time
from feedsieve.llm.corpus import document_key, key_documents, lower_ascii
from feedsieve.llm.slabs import (
    NOT_ALPHANUMERIC,
    Words,
    map_texts,
    concat_ranges,
    text_bytes,
)
from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each shingle sets four bits in one 64-bit cell of the Bloom filter. The filter is capped at 32 MB:
# a larger benchmark only sends more false positive passages to the join.
_BIT_SHIFTS = (40, 46, 52, 58)
_CELLS_PER_SHINGLE, _MAX_CELLS = 4, 1 << 22


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching benchmark text in a document.

    Items are split into sliding windows of `window_words` words; a shorter item is a single window.
    A window matches if at least the fraction `containment` of its shingles match at their offsets,
    so 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit a window, and containment must be in (0, 1]"
            )

    @property
    def slack(self) -> list[int]:
        """The number of missing shingles allowed for windows of 1, 2, ... shingles."""
        sizes = range(1, self.window_words - self.shingle_words + 2)
        return [
            size - max(1, math.ceil(round(size * self.containment, 9)))
            for size in sizes
        ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Find the windows of `benchmark` (item_id, text) in `documents` (doc_id, text).

    Text is split into words on ASCII whitespace, control characters and punctuation, and ASCII
    letters are lowercased. Returns one row per input row: doc_id, `n_words`, `hit_words` (0-based
    positions of the words inside a match) and the sorted matching `item_ids`. Null text in either
    table has no words. Duplicate items count once, and an item with a null id contributes to
    `hit_words` but not `item_ids`. Duplicate documents and those with a null id get the result for
    their own text. An empty benchmark matches nothing, and empty `documents` returns no rows.
    """
    scanned, hits = _scan_for_contamination(documents, benchmark, settings)
    return lookup_join(scanned.drop("passages"), hits, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the rows of `documents` for which `find_contamination` finds no match."""
    _, hits = _scan_for_contamination(documents, benchmark, settings)
    clean = lookup_join(
        key_documents(documents), hits.select("key"), ["key"], "left_anti"
    )
    return clean.select("row.*")


def _scan_for_contamination(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, and the `hit_words` and `item_ids` per contaminated `key`."""
    item_windows = materialize(_item_windows(benchmark, settings), "item-windows")
    window_shingles = _window_shingles(
        item_windows.select("window").distinct(), settings
    )
    with few_files_at_a_time(documents.sparkSession):
        scanned = materialize(_scan(documents, window_shingles, settings), "passages")
    doc_passages = scanned.select("key", F.inline("passages"))
    passages = doc_passages.groupBy("passage").agg(F.count("*").alias("copies"))
    matches = materialize(
        _match_windows(passages, window_shingles, settings), "occurrences"
    )

    matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    words = matches.select("passage_id", F.explode(matched_positions).alias("word"))
    items = matches.join(item_windows, "window").select("passage_id", "item_id")
    passage_hits = words.unionByName(items, allowMissingColumns=True).groupBy(
        "passage_id"
    )
    passage_hits = passage_hits.agg(
        F.collect_set("word").alias("words"), F.collect_set("item_id").alias("item_ids")
    )

    def union_arrays(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    passage_offsets = doc_passages.select("key", "first_word", _passage_id())
    hits = lookup_join(passage_offsets, passage_hits, ["passage_id"]).groupBy("key")
    return scanned, hits.agg(
        union_arrays(F.transform("words", lambda i: i + F.col("first_word"))).alias(
            "hit_words"
        ),
        union_arrays(F.col("item_ids")).alias("item_ids"),
    )


def _item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD), 0)
    items = benchmark.select("item_id", words.alias("words")).filter("size(words) > 0")
    last_start = F.greatest(F.size("words") - settings.window_words + 1, F.lit(1))
    starts = items.select(
        "*", F.explode(F.sequence(F.lit(1), last_start)).alias("start")
    )
    window = F.concat_ws(" ", F.slice("words", F.col("start"), settings.window_words))
    return starts.select("item_id", window.alias("window")).distinct()


def _window_shingles(windows: DataFrame, settings: MatchSettings) -> DataFrame:
    """Explode each window into `width`-word shingles by `offset`, with its `length` and `slack`."""
    sized = windows.withColumn("length", F.size(F.split("window", " ")))
    sized = sized.withColumn("width", F.least("length", F.lit(settings.shingle_words)))
    last_offset = F.col("length") - F.col("width")
    exploded = sized.select(
        "*",
        F.lit(settings.slack)[last_offset].alias("slack"),
        F.explode(F.sequence(F.lit(0), last_offset)).alias("offset"),
    )
    return exploded.withColumn(
        "shingle", _shingle(F.split("window", " "), F.col("offset"))
    )


def _match_windows(
    passages: DataFrame, window_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each window match (passage_id, window, start, length) in the distinct passages."""
    max_offset = settings.window_words - settings.shingle_words
    tokenized = passages.select(
        "*", _passage_id(), F.split("passage.text", " ").alias("words")
    )
    exploded = tokenized.select(
        "passage_id", "copies", "words", F.inline("passage.shingles")
    )
    exploded = exploded.withColumn(
        "context_start", F.greatest(F.col("position") - max_offset, F.lit(0))
    )
    context = F.slice(
        "words", F.col("context_start") + 1, max_offset + settings.window_words
    )
    passage_shingles = exploded.select(
        *["passage_id", "copies", "position", "context_start"],
        _shingle(F.col("words"), F.col("position")).alias("shingle"),
        F.size("words").alias("passage_words"),
        context.alias("context"),
    )
    passage_shingles = materialize(passage_shingles, "passage-shingles")

    frequencies = passage_shingles.groupBy("shingle").agg(
        F.sum("copies").alias("frequency")
    )
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked = lookup_join(window_shingles, frequencies, ["shingle"], "left")
    prefixes = ranked.withColumn("rank", F.row_number().over(by_rarity)).filter(
        "rank <= slack + 1"
    )

    candidates = (
        passage_shingles.join(prefixes.filter("frequency IS NOT NULL"), "shingle")
        .filter("passage_words >= length")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start BETWEEN 0 AND passage_words - length")
    )

    def is_missing(offset: Column) -> Column:
        actual = _shingle(
            F.col("context"), F.col("start") - F.col("context_start") + offset
        )
        return actual != _shingle(F.split("window", " "), offset)

    missing = F.filter(
        F.sequence(F.lit(0), F.col("length") - F.col("width")), is_missing
    )
    verified = candidates.filter(F.size(missing) <= F.col("slack"))
    return verified.select("passage_id", "window", "start", "length")


def _scan(
    documents: DataFrame, window_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each document's `key`, `n_words` and `passages` (spans around candidate shingles)."""
    widths, cells = _build_shingle_filter(window_shingles)
    cells_bc = documents.sparkSession.sparkContext.broadcast(cells)
    margin = max(settings.slack)

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = Words.of(text_bytes(batch["text"]), NOT_ALPHANUMERIC)
        return [
            words.counts,
            _extract_passages(
                words, *_probe_shingle_filter(words, widths, cells_bc.value), margin
            ),
        ]

    passage_type = (
        "struct<text: string, shingles: array<struct<position: int, width: int>>>"
    )
    schema = f"n_words bigint, passages array<struct<first_word: int, passage: {passage_type}>>"
    return map_texts(documents.select(document_key(), "text"), scan_batch, schema)


def _build_shingle_filter(window_shingles: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the distinct widths of the benchmark shingles and the cells of their Bloom filter."""
    hashed = window_shingles.select("width", F.xxhash64("shingle").alias("hash"))
    widths, count = hashed.agg(
        F.collect_set("width"), F.approx_count_distinct("hash")
    ).first()
    size = min(1 << (count * _CELLS_PER_SHINGLE).bit_length(), _MAX_CELLS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
    )
    cell_masks = hashed.groupBy(F.col("hash").bitwiseAND(size - 1)).agg(
        F.bit_or(F.expr(mask))
    )
    indices, values = (column.to_numpy() for column in cell_masks.toArrow().columns)
    cells = np.zeros(size, np.int64)
    cells[indices] = values
    return widths, cells.view(np.uint64)


def _probe_shingle_filter(
    words: Words, widths: list[int], cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and width of each shingle that passes the filter, in text order."""
    passed = np.zeros((words.first[-1], max(widths, default=0) + 1), bool)
    for width in widths:
        starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - width + 1, 0)
        )
        hashes = words.hashes(starts, starts + width)
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> n & 63) for n in _BIT_SHIFTS]
        )
        passed[starts[cells[hashes & (len(cells) - 1)] & masks == masks], width] = True
    return np.nonzero(passed)


def _extract_passages(
    words: Words, starts: np.ndarray, widths: np.ndarray, margin: int
) -> pa.Array:
    """Pad shingles by `margin` words and merge overlapping or adjacent spans within each text."""
    doc_idx = np.searchsorted(words.first, starts, side="right") - 1
    low = np.maximum(starts - margin, words.first[doc_idx])
    high = np.maximum.accumulate(
        np.minimum(starts + widths + margin, words.first[doc_idx + 1])
    )
    is_new_passage = np.ones(len(starts), bool)
    is_new_passage[1:] = (low[1:] > high[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    bounds = np.append(np.flatnonzero(is_new_passage), len(starts))
    first_word = low[is_new_passage]
    end = high[bounds[1:] - 1]
    position = starts - np.repeat(first_word, np.diff(bounds))
    shingles = pa.StructArray.from_arrays([position, widths], ["position", "width"])
    passage = pa.StructArray.from_arrays(
        [
            pa.array(words.phrases(first_word, end), pa.string()),
            pa.ListArray.from_arrays(bounds, shingles),
        ],
        ["text", "shingles"],
    )
    offset_in_doc = first_word - words.first[doc_idx[is_new_passage]]
    entries = pa.StructArray.from_arrays(
        [offset_in_doc, passage], ["first_word", "passage"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_word, words.first), entries)


def _shingle(words: Column, position: Column) -> Column:
    """Join the `width` words starting at `position`. A negative position gives an empty string."""
    return F.concat_ws(
        " ", F.when(position >= 0, F.slice(words, position + 1, F.col("width")))
    )


def _passage_id() -> Column:
    return F.unhex(F.sha2("passage.text", 256)).alias("passage_id")
