"""Tests that tokenizing with a fragment cache produces the same IDs as encoding whole texts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cairnway.llm import tokenizing
from cairnway.llm.batches import hashes_of, split_text_batches
from cairnway.llm.queries import VOCABULARY
from cairnway.llm.tokenizing import FragmentEncoder, WholeTextEncoder, text_encoder
from tests.llm.support import EDGE_CASE_TEXTS, prose

_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000aé1.'<🚧",
    "  ",
    "'s",
    "<|endoftext|>",
    " the",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)
BYTE_LEVEL_VOCABULARY = Path(os.environ["TOKENIZER_DIR"], VOCABULARY).read_text()


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_fragment_encoder_matches_reference_tokenizer(plain_ids, texts):
    assert isinstance(text_encoder(BYTE_LEVEL_VOCABULARY), FragmentEncoder)
    assert _encode_texts(text_encoder(BYTE_LEVEL_VOCABULARY), texts) == list(
        map(plain_ids, texts)
    )


def test_full_cache_and_hash_collisions_do_not_change_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    monkeypatch.setattr(tokenizing, "hashes_of", lambda values: hashes_of(values) % 50)
    encoder = FragmentEncoder(Tokenizer.from_str(BYTE_LEVEL_VOCABULARY))
    for seed in range(3):
        texts = [prose(seed, 200), *EDGE_CASE_TEXTS[1:]]
        assert _encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_special_tokens_can_be_encoded_as_plain_text(plain_ids):
    reference = Tokenizer.from_str(BYTE_LEVEL_VOCABULARY)
    texts = ["a <|endoftext|> b<|endoftext|>", "c"]
    reference.encode_special_tokens = True
    actual = _encode_texts(
        text_encoder(BYTE_LEVEL_VOCABULARY, specials_as_text=True), texts
    )
    assert actual == [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert reference.token_to_id("<|endoftext|>") in set(plain_ids(texts[0])) - set(
        actual[0]
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoder():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder = text_encoder(tokenizer_json)
    texts = [prose(1, 50), "", "Two  WORDS"]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert isinstance(encoder, WholeTextEncoder)
    assert _encode_texts(encoder, texts) == [encoding.ids for encoding in expected]


def test_splits_batches_on_row_boundaries_without_dropping_rows():
    texts = ["", "a" * 500, *["bcd"] * 100, ""]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_text_batches([batch[:0], batch], 100)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[1:])) <= 100 for chunk in chunks)
