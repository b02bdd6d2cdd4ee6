"""Test BPE-dropout against SentencePiece and a naive reference encoder, and check round trips."""

from __future__ import annotations

import pathlib
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsieve.llm import queries
from feedsieve.llm.corpus import resolve_tokenizer_path
from feedsieve.llm.merge_dropout import Vocabulary, is_merge_dropped
from feedsieve.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces
from feedsieve.session import create_literal_df
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(pathlib.Path(resolve_tokenizer_path(DEFAULT_MODEL)).read_bytes())


def reference_bpe_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode with BPE-dropout, rescanning the whole text for the best candidate at each merge."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"), start=1))
    while True:
        candidates = [
            (-processor.get_score(piece_id), index)
            for index, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right)) != processor.unk_id()
            if not is_merge_dropped((key + position) % 2**64, piece_id, dropout)
        ]
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        best = min(candidates)[1]
        symbols[best : best + 2] = [
            (symbols[best][0], symbols[best][1] + symbols[best + 1][1])
        ]


def test_ids_match_sentencepiece_without_dropout(vocabulary, library, sample_rows):
    texts = [
        text.replace("▁", "")
        for _, text in sample_rows[:300] + EDGE_CASE_ROWS
        if text is not None
    ]
    texts += [" " * 200, "  a  b ", "-" * 500, "international" * 30]
    ids = vocabulary.encode(texts, np.zeros(len(texts), np.int64), dropout=0)
    assert ids.to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_segmented_heap_encoder_matches_reference(vocabulary, library, dropout):
    texts = [generate_prose(seed, 15) for seed in range(8)] + [
        "a" + " " * 90,
        "international" * 9,
    ]
    keys = [random.Random(text).getrandbits(64) - 2**63 for text in texts]
    expected = [
        reference_bpe_encode(library, *pair, dropout) for pair in zip(texts, keys)
    ]
    assert vocabulary.encode(texts, np.array(keys), dropout).to_pylist() == expected


def test_merges_are_dropped_at_configured_rate():
    positions = np.arange(100_000, dtype=np.uint64)
    assert is_merge_dropped(positions, positions % 7, 0.1).mean() == pytest.approx(
        0.1, abs=0.005
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁ab\n"), max_size=5), st.floats(0, 1))
def test_arbitrary_text_round_trips(vocabulary, library, texts, dropout):
    ids = vocabulary.encode(texts, np.arange(len(texts)), dropout)
    assert (
        vocabulary.decode(ids)
        == texts
        == [library.decode(piece_ids) or "" for piece_ids in ids.to_pylist()]
    )


def test_query_output_decodes_with_sentencepiece(
    spark, sample_dir, sample_rows, library
):
    result = queries.dropout_pieces(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["piece_ids"]) for row in result} == dict(
        sample_rows
    )
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in result
    )
    baseline_count = sum(len(library.encode(text)) for _, text in sample_rows)
    assert (
        1.02 * baseline_count
        < sum(row["n_pieces"] for row in result)
        < 1.3 * baseline_count
    )


def test_edge_case_rows_round_trip(spark):
    assert_same_rows(
        decode_pieces(encode_pieces(documents(spark, EDGE_CASE_ROWS))), EDGE_CASE_ROWS
    )


def test_pieces_vary_with_id_and_seed_but_not_with_partitioning(spark):
    def collect_piece_ids(df, seed: int = 0) -> dict:
        return dict(
            encode_pieces(df, seed=seed).select("doc_id", "piece_ids").collect()
        )

    docs_df = documents(spark, [(1, generate_prose(1)), (2, generate_prose(1))])
    baseline = collect_piece_ids(docs_df)
    assert baseline == collect_piece_ids(docs_df.coalesce(1))
    assert baseline[2] != baseline[1] != collect_piece_ids(docs_df, seed=1)[1]


def test_decode_handles_control_and_invalid_ids(spark, library):
    letter_id = library.piece_to_id("▁a")
    partial_utf8_id = library.piece_to_id("<0xE2>")
    ids = [library.bos_id(), letter_id, None, -1, 10**6, partial_utf8_id]
    encoded_df = create_literal_df(
        spark, [(1, ids)], "doc_id bigint, piece_ids array<int>"
    )
    assert_same_rows(decode_pieces(encoded_df), [(1, "a" + "\ufffd" * 4)])


def test_empty_table(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).isEmpty()
