"""A file format for token ids: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is assigned a code in descending frequency order, and each code is split into 8-bit chunks.
Level 0 stores the lowest chunk of every token, level 1 the next chunk of those that need one, and
so on. A continuation bitmap marks the tokens with more chunks, and the rank of a token's bit is its
index in the next level. A rank directory gives random access without decoding neighbouring tokens.

File layout (little-endian): MAGIC; the number of arrays and the length of each (64-bit); then the
arrays, each padded to a multiple of 8 bytes. The arrays are the document ids, the document start
offsets, the token ids sorted by frequency, and each level's chunks, bitmap and rank directory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

MAGIC = b"TOKDAC01"

_CHUNK_BITS = 8
# The directory stores the rank of every eighth 64-bit word, a 12.5% overhead on the bitmap.
_WORDS_PER_RANK = 8


class Level(NamedTuple):
    """The chunks at one level of the encoding. The last level has no bitmap or rank directory."""

    chunks: np.ndarray
    continues: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, continues: np.ndarray) -> Level:
        bits = np.packbits(
            continues if continues.any() else continues[:0], bitorder="little"
        )
        words = np.pad(bits, (0, -len(bits) % (8 * _WORDS_PER_RANK))).view("<u8")
        counts = (
            np.bitwise_count(words)
            .reshape(-1, _WORDS_PER_RANK)
            .sum(axis=1, dtype=np.int64)
        )
        return cls(chunks, words, np.cumsum(counts) - counts)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        word = indices >> 6
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        ranks = self.ranks[word // _WORDS_PER_RANK] + np.bitwise_count(
            self.continues[word] & mask
        )
        for offset in range(1, _WORDS_PER_RANK):
            in_block = word % _WORDS_PER_RANK >= offset
            ranks += np.bitwise_count(self.continues[word - offset]) * in_block
        return ranks


class TokenShard(NamedTuple):
    """Encoded tokens of consecutive documents. Document `n` spans `starts[n]:starts[n + 1]`.

    Documents with a null id come last, so `doc_ids` may be shorter than the document count.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    alphabet: np.ndarray
    levels: list[Level]

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, starts: np.ndarray, token_ids: np.ndarray
    ) -> TokenShard:
        frequencies = np.bincount(token_ids)
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        code_by_id = np.zeros(len(frequencies), np.uint32)
        code_by_id[alphabet] = np.arange(len(alphabet))
        remaining, levels = code_by_id[token_ids], []
        while len(remaining):
            continues = remaining >= 1 << _CHUNK_BITS
            levels.append(Level.of(remaining.astype(np.uint8), continues))
            remaining = remaining[continues] >> _CHUNK_BITS
        return cls(doc_ids, starts, alphabet, levels)

    @classmethod
    def over(cls, buffer) -> TokenShard:
        """Return a zero-copy view of a file buffer, such as a memory map, without decoding it."""
        if bytes(buffer[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a file of directly addressable token ids")
        count = int(np.frombuffer(buffer, "<i8", 1, 8)[0])
        arrays, offset = [], 16 + 8 * count
        for length, dtype in zip(
            np.frombuffer(buffer, "<i8", count, 16), _array_types()
        ):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes + -arrays[-1].nbytes % 8
        return cls(*arrays[:3], [Level(*arrays[i : i + 3]) for i in range(3, count, 3)])

    def write(self, file: BinaryIO) -> None:
        arrays = [
            self.doc_ids,
            self.starts,
            self.alphabet,
            *itertools.chain(*self.levels),
        ]
        file.write(MAGIC + np.array([len(arrays), *map(len, arrays)], "<i8").tobytes())
        for array, dtype in zip(arrays, _array_types()):
            data = np.asarray(array, dtype).tobytes()
            file.write(data + bytes(-len(data) % 8))

    def at(self, positions) -> np.ndarray:
        """Return the token ids at `positions`, decoding each independently."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self.starts[-1])).any():
            raise IndexError("no token at that position")
        codes = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        for depth, level in enumerate(self.levels):
            codes[pending] |= (
                level.chunks[indices].astype(np.uint32) << depth * _CHUNK_BITS
            )
            if len(level.continues):
                has_next = (
                    level.continues.view(np.uint8)[indices >> 3] >> (indices & 7) & 1
                    == 1
                )
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
        return self.alphabet[codes]

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range [start, end), using one rank query per level."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError("no such range of tokens")
        return self.alphabet[self._numbers(0, start, end)]

    def _numbers(self, depth: int, start: int, end: int) -> np.ndarray:
        if start == end:
            return np.zeros(0, np.uint32)
        level = self.levels[depth]
        codes = level.chunks[start:end].astype(np.uint32)
        if len(level.continues):
            bitmap = level.continues.view(np.uint8)[start >> 3 : (end + 7) >> 3]
            bits = np.unpackbits(bitmap, bitorder="little")[start & 7 :][: end - start]
            pending = np.flatnonzero(bits.view(bool))
            offset = int(level.rank(np.array([start]))[0])
            codes[pending] |= (
                self._numbers(depth + 1, offset, offset + len(pending)) << _CHUNK_BITS
            )
        return codes


def _array_types() -> Iterator[str]:
    return itertools.chain(["<i8", "<i8", "<u4"], itertools.cycle(["u1", "<u8", "<i8"]))
