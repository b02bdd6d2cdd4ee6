"""Test token files for exact round trips, random access, and parity with full-text tokenization."""

from __future__ import annotations

import io
import itertools
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedsieve.llm import queries
from feedsieve.llm.addressable import TokenShard
from feedsieve.llm.corpus import resolve_tokenizer_path
from feedsieve.llm.token_files import (
    open_shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import assert_same_rows


def reference_token_ids(
    tokenizer_name: str, rows: list[tuple], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    texts = [text or "" for _, text in rows]
    return [
        tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def round_trip_shard(ids: np.ndarray) -> tuple[TokenShard, int]:
    buffer = io.BytesIO()
    TokenShard.of(np.array([7]), np.array([0, len(ids)]), ids).write(buffer)
    return TokenShard.over(buffer.getvalue()), buffer.tell()


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_rows):
    rows = sorted(sample_rows)
    encoded = reference_token_ids("word_bpe_49k.json", rows, end_id=1)
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]
    assert_same_rows(queries.addressable_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("distinct", "levels"), [(1, 1), (256, 1), (257, 2), (70_000, 3)]
)
def test_random_access_by_position_and_range(distinct, levels):
    rng = np.random.default_rng(distinct)
    ids = 3 * rng.permutation(
        np.append(np.arange(distinct), rng.zipf(1.3, 5000) % distinct)
    )
    shard, _ = round_trip_shard(ids)
    assert len(shard.levels) == levels
    positions = rng.permutation(len(ids))
    assert (shard.at(positions) == ids[positions]).all()
    for start, end in [
        (0, len(ids)),
        (5, 5),
        *np.sort(rng.integers(0, len(ids), (30, 2))),
    ]:
        assert (shard.between(start, end) == ids[start:end]).all()
    with pytest.raises(IndexError):
        shard.at([len(ids)])


def test_frequent_ids_take_fewer_than_two_bytes():
    ids = 50_000 - np.random.default_rng(0).zipf(1.3, 200_000) % 5000
    assert round_trip_shard(ids)[1] < 1.5 * len(ids)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError):
        TokenShard.over(b"PAR1" + bytes(40))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_across_shards(
    spark, tmp_path, large_scale_plans, name
):
    rows = EDGE_CASE_ROWS + [(-n, generate_prose(n)) for n in range(40)]
    output_dir = tmp_path / "token files"
    options = {"word_by_word": name.startswith("word"), "shard_tokens": 300}
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(name),
        9,
        **options,
    )
    (output_dir / "tokens-000000-00000-of-a-lost-task.dac").write_bytes(b"half written")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = zip(
        [doc_id for doc_id, _ in rows], reference_token_ids(name, rows, end_id=9)
    )
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(r.n_tokens for r in actual[:-1]),
    ]

    all_tokens = [token for row in actual for token in row.ids]
    for entry in read_manifest(spark, str(output_dir)).collect():
        last_index = entry.n_tokens - 1
        assert open_shard(str(output_dir / entry.file)).at([last_index]) == [
            all_tokens[entry.first_token + last_index]
        ]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("word_bpe_49k.json"),
        1,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
