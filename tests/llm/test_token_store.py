"""Tests for token store round trips and random access to token IDs."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from cairnway.llm.addressable import AddressableIds, optimal_chunk_widths, encode_ids
from cairnway.llm.queries import VOCABULARY
from cairnway.llm.token_store import Segment, write_token_store
from cairnway.llm.tokenizing import DocumentTokenizer
from cairnway.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    create_text_df,
)
from tests.support import assert_same_rows, settings

ORDERED_DOCUMENTS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS, start=-4),
    *[(20, "a copy")] * 40,
    *((n**5, prose(n, n)) for n in range(30, 130)),
    (2**63 - 1, prose(0, 40_000)),
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer.load(spark, VOCABULARY, end_id=2)


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    docs_df = with_conflicting_columns(
        create_text_df(spark, ORDERED_DOCUMENTS[::-1]), "origin content start"
    ).repartition(4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write_token_store(
            docs_df, tokenizer, f"{tmp_path_factory.mktemp('ids')}/a [store]"
        )


@pytest.fixture(scope="module")
def expected(plain_ids):
    return [[*plain_ids(text), 2] for _, text in ORDERED_DOCUMENTS]


@pytest.mark.parametrize("n_ids", [0, 1, 7, 64, 513, 70_001])
@pytest.mark.parametrize("n_bits", [1, 9, 16, 32])
def test_encoded_ids_round_trip_and_support_random_access(n_ids, n_bits):
    rng = np.random.default_rng(n_ids)
    ids = (2 ** (n_bits * rng.random(n_ids) ** 2) - 1).astype(np.uint32)
    ids[-1:] = 2**n_bits - 1
    encoded = AddressableIds(encode_ids(ids))
    positions = rng.permutation(n_ids)
    assert np.array_equal(encoded.all(), ids)
    assert np.array_equal(encoded.at(positions), ids[positions])
    with pytest.raises(IndexError):
        encoded.at([n_ids])


def test_small_ids_are_encoded_compactly():
    ids = np.where(np.arange(80_000) % 100, 13, 50_000).astype(np.uint32)
    assert optimal_chunk_widths(ids) == [4, 12]
    assert 8 * len(encode_ids(ids)) / len(ids) < 5.5


def test_documents_are_stored_in_id_order(store, expected):
    offsets = accumulate(map(len, expected), initial=0)
    rows = [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(ORDERED_DOCUMENTS, offsets, expected)
    ]
    assert_same_rows(store.documents(), rows)
    assert store.manifest().count() > 4


def test_looks_up_tokens_by_corpus_position(spark, store, expected):
    corpus = [token for ids in expected for token in ids]
    valid_positions = {*range(0, len(corpus), 37), len(corpus) - 1}
    positions_df = create_local_df(
        spark,
        [[pos] for pos in [*valid_positions, 0, -1, len(corpus), None]],
        "at long",
    )
    assert_same_rows(
        store.tokens_at(positions_df, "at"),
        [(pos, corpus[pos]) for pos in valid_positions],
    )


def test_reads_memory_mapped_segment(store, expected):
    last_entry = store.manifest().orderBy("start").tail(1)[0]
    segment = Segment(np.memmap(f"{store.path}/segments/{last_entry.file}", mode="r"))
    assert (
        segment.ids.at(segment.offsets[-2] + np.arange(9)).tolist() == expected[-1][:9]
    )


def test_detects_corrupt_segment(spark, tokenizer, tmp_path):
    store = write_token_store(
        documents(spark, ["some text"]), tokenizer, f"{tmp_path}/store"
    )
    segment_path = tmp_path / "store" / "segments" / store.manifest().first().file
    # Flip a bit, then delete the .crc file so the filesystem checksum does not fail first.
    content = bytearray(segment_path.read_bytes())
    content[-20] ^= 1
    segment_path.write_bytes(content)
    segment_path.with_name(f".{segment_path.name}.crc").unlink()
    with pytest.raises(PythonException, match="damaged"):
        store.documents().collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tokenizer, tmp_path
):
    store = write_token_store(documents(spark, []), tokenizer, f"{tmp_path}/store")
    assert (
        store.documents().isEmpty() and store.tokens_at(spark.range(3), "id").isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), tokenizer, store.path)
