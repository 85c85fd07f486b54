"""Tests that sequence packing includes every token exactly once and limits padding."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from cairnway.llm import packing
from cairnway.llm.packing import pack_documents, packed_pieces
from cairnway.llm.queries import VOCABULARY
from cairnway.llm.tokenizing import DocumentTokenizer
from cairnway.llm.windows import OpenWindows, Piece, merge_leftovers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    create_text_df,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(spark, VOCABULARY, end_id=1)


def _piece(length: int, doc_id: int = 0) -> Piece:
    return Piece(doc_id, length, 0, np.arange(length))


def _get_piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


@pytest.mark.parametrize("tasks_per_merge, n_merges", [(64, 1), (2, 2)])
def test_documents_can_be_reconstructed_from_packed_pieces(
    spark, tokenizer, plain_ids, monkeypatch, tasks_per_merge, n_merges
):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", tasks_per_merge)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, seed * 7 % 90) for seed in range(300)),
        prose(0, 30_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "pieces start token_ids is_open"
    )
    sequences = pack_documents(
        docs, tokenizer, capacity=128, open_windows=6, max_padding=3
    )

    by_document = defaultdict(list)
    by_sequence = defaultdict(bytes)
    pieces = packed_pieces(sequences).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(by_document[piece.doc_id])
        by_document[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert by_document == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.doc_tokens == len(by_document[piece.doc_id])
        assert 4 * piece.offset == len(by_sequence[piece.sequence_id])
        by_sequence[piece.sequence_id] += piece.token_ids

    rows = sequences.collect()
    assert sorted((row.sequence_id, row.token_ids) for row in rows) == sorted(
        by_sequence.items()
    )
    assert max(row.n_tokens for row in rows) == 128
    assert sum(row.n_tokens < 125 for row in rows) <= n_merges


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tokenizer):
    docs = create_text_df(spark, [(None, None), (5, "a"), (5, "a")])
    pieces = packed_pieces(pack_documents(docs, tokenizer)).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 1): 1,
        (5, 2): 2,
    }
    assert len({piece.sequence_id for piece in pieces}) == 1
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_packer_uses_best_fit_and_closes_fullest_window():
    packer = OpenWindows(capacity=10, limit=2, max_padding=9)
    closed = [
        _get_piece_lengths(packer.place(_piece(length)))
        for length in (5, 7, 2, 6, 4, 23)
    ]
    assert closed == [[], [], [], [[7, 2]], [[6, 4]], [[10], [10]]]
    assert _get_piece_lengths(packer.windows) == [[5, 3]]


def test_window_exceeding_max_padding_is_filled_before_closing():
    packer = OpenWindows(capacity=10, limit=1, max_padding=2)
    closed = [_get_piece_lengths(packer.place(_piece(length))) for length in (8, 7, 9)]
    assert closed == [[], [[8]], [[7, 3]]]
    assert packer.windows[0].pieces[0].start == 3


@pytest.mark.parametrize("seed", range(20))
def test_merge_leaves_at_most_one_window_exceeding_max_padding(seed):
    lengths = np.random.default_rng(seed).integers(1 + seed, 50, size=seed + 1).tolist()
    windows = list(
        merge_leftovers(map(_piece, lengths, range(len(lengths))), 50, max_padding=1)
    )
    actual = sorted(
        (p.doc_id, token) for w in windows for p in w.pieces for token in p.ids
    )
    assert actual == [
        (n, token) for n, length in enumerate(lengths) for token in range(length)
    ]
    assert all(0 < sum(sizes) <= 50 for sizes in _get_piece_lengths(windows))
    assert sum(window.room > 1 for window in windows) <= 1
