"""Byte-pair encoding over a SentencePiece vocabulary, with BPE-dropout (Provilkov et al., 2020).

A priority queue holds every pair of adjacent symbols that forms a piece, ordered by score and then
by position. Each pair is merged unless a seeded hash of its position and piece id drops the merge.

A merge cannot cross two characters that are never adjacent in any piece, so a text splits into
independent segments (roughly words). Each merge step is vectorised over all segments of a slab.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from feedsieve.llm.slabs import offsets, concat_ranges

_SPACE = "▁"
_NO_PIECE, _MERGED_AWAY = -1, -2
_NOT_QUEUED = 1 << 62
# Each merge in a segment costs one vectorised step, so longer segments use their own heap instead.
_LONG_SEGMENT = 64
_MASK = 2**64 - 1


class Vocabulary:
    """Lookup tables for encoding and decoding with a byte-fallback BPE model."""

    def __init__(self, model_proto: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.size = sp.get_piece_size()
        self.unknown = sp.unk_id()
        self.byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (self.byte_ids == self.unknown).any():
            raise ValueError("a lossless encoding needs a model with byte fallback")
        special_checks = (sp.is_unknown, sp.is_control, sp.is_byte, sp.is_unused)
        ids = {
            sp.id_to_piece(piece_id).replace(_SPACE, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }

        self.character_ids = np.full(0x110000, self.unknown)
        bigrams, merges = set(), {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
            bigrams.update(itertools.pairwise(piece))
            merges.update(
                {(piece[:i], piece[i:]): piece_id for i in range(1, len(piece))}
            )
        pairs = {
            ids[left] << 32 | ids[right]: piece_id
            for (left, right), piece_id in (
                dict.fromkeys(bigrams, _NO_PIECE) | merges
            ).items()
            if left in ids and right in ids
        }
        self._pairs = pd.Index(np.fromiter(pairs, np.int64))
        # Both tables end with a sentinel entry (index -1) for pairs that occur in no piece.
        self.merged = np.array([*pairs.values(), _NO_PIECE])
        scores = np.array([sp.get_score(piece_id) for piece_id in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.priority = np.where(
            self.merged == _NO_PIECE, _NOT_QUEUED, ranks[self.merged] << 32
        )

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        id_to_bytes[self.unknown] = "\ufffd".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into `merged` and `priority`, or -1 if it occurs in no piece."""
        return self._pairs.get_indexer(left << 32 | right)

    def find_pair(self, left: int, right: int) -> int:
        return (
            self._pairs.get_loc(key)
            if (key := left << 32 | right) in self._pairs
            else -1
        )

    def encode(
        self, texts: Sequence[str], seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids. Its 64-bit seed determines which merges are dropped."""
        # Add the model's leading space and surround each text with separators that never merge.
        delimited = [f"\0 {text}" if text else "\0" for text in texts] + ["\0"]
        code_points = np.frombuffer("".join(delimited).encode("utf-32-le"), "<u4")
        lengths = np.array([len(text) for text in delimited])
        separator_positions = offsets(lengths)[:-1]
        symbols = self.character_ids[code_points]
        symbols[separator_positions] = _MERGED_AWAY
        position_keys = concat_ranges(np.append(seeds, 0), lengths).view(np.uint64)
        _MergeQueue(self, symbols, position_keys, dropout).process()

        piece_starts = np.flatnonzero(symbols != _MERGED_AWAY)
        ids = symbols[piece_starts]
        oov_chars = code_points[piece_starts[ids == self.unknown]]
        counts = np.ones(len(ids), np.int64)
        counts[ids == self.unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_chars, "right"
        )
        ids = np.repeat(ids, counts)
        oov_bytes = np.frombuffer(
            oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown] = self.byte_ids[oov_bytes]
        row_offsets = offsets(counts)[
            np.searchsorted(piece_starts, separator_positions)
        ]
        return pa.ListArray.from_arrays(row_offsets, ids.astype(np.int32))

    def decode(self, encoded: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Unknown ids and invalid UTF-8 become U+FFFD."""
        ids = encoded.flatten().fill_null(self.unknown).to_numpy()
        pieces = self._spellings.take(
            np.where((ids < 0) | (ids >= self.size), self.unknown, ids)
        )
        bounds = offsets(encoded.value_lengths().fill_null(0).to_numpy())
        utf8 = pc.binary_join(
            pa.ListArray.from_arrays(bounds, pieces, mask=encoded.is_null()), b""
        )
        return [
            None if data is None else data.removeprefix(b" ").decode(errors="replace")
            for data in utf8.to_pylist()
        ]


def is_merge_dropped(position_key, piece_id, dropout: float):
    """Return whether to drop the merge into `piece_id` at `position_key` (text seed + position).

    Accepts Python integers or uint64 arrays. The hash is the SplitMix64 finaliser.
    """
    state = (position_key * 0x9E3779B97F4A7C15 + piece_id * 0xD1B54A32D192ED03) & _MASK
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 & _MASK
    state = (state ^ state >> 27) * 0x94D049BB133111EB & _MASK
    return state >> 32 < round(dropout * 2**32)


class _MergeQueue:
    """Merges `symbols` in place, using a doubly linked list of pieces indexed by start position."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.dropout = dropout
        self.symbols, self.places = symbols, position_keys
        positions = np.arange(len(symbols))
        self.before = positions - 1
        self.after = positions + 1
        self.pair = np.append(vocabulary.find_pairs(symbols[:-1], symbols[1:]), -1)
        self.priority = vocabulary.priority[self.pair] + positions

    def process(self) -> None:
        segments = np.flatnonzero(np.diff(self.pair >= 0)).reshape(-1, 2) + 1
        is_long = segments[:, 1] - segments[:, 0] > _LONG_SEGMENT
        for start, end in segments[is_long].tolist():
            self._process_alone(start, end)
        self._process_together(segments[~is_long])

    def _process_together(self, segments: np.ndarray) -> None:
        while len(segments):
            best = np.minimum.reduceat(self.priority, segments.ravel())[::2]
            active = np.flatnonzero(best < _NOT_QUEUED)
            segments = segments.take(active, axis=0)
            left = best[active] & 0xFFFFFFFF
            piece_ids = self.vocabulary.merged[self.pair[left]]
            dropped = is_merge_dropped(
                self.places[left], piece_ids.view(np.uint64), self.dropout
            )
            self.priority[left[dropped]] = _NOT_QUEUED
            self._merge(left[~dropped], piece_ids[~dropped], self.vocabulary.find_pairs)

    def _process_alone(self, start: int, end: int) -> None:
        heap = sorted(self.priority[start:end].tolist())
        while heap and (best := heapq.heappop(heap)) < _NOT_QUEUED:
            left = best & 0xFFFFFFFF
            if self.priority[left] != best:
                continue
            piece_id = int(self.vocabulary.merged[self.pair[left]])
            if not is_merge_dropped(int(self.places[left]), piece_id, self.dropout):
                self._merge(left, piece_id, self.vocabulary.find_pair)
                for position in (self.before[left], left):
                    heapq.heappush(heap, int(self.priority[position]))

    def _merge(self, left, piece_id, lookup_pair) -> None:
        """Merge the symbols at `left` with their successors and enqueue the new adjacent pairs."""
        right = self.after[left]
        prev_pos = self.before[left]
        next_pos = self.after[right]
        self.symbols[left], self.symbols[right] = piece_id, _MERGED_AWAY
        self.after[left], self.before[next_pos] = next_pos, left
        self.priority[right] = _NOT_QUEUED
        for first, second in ((prev_pos, left), (left, next_pos)):
            self.pair[first] = pair_index = lookup_pair(
                self.symbols[first], self.symbols[second]
            )
            self.priority[first] = self.vocabulary.priority[pair_index] + first
