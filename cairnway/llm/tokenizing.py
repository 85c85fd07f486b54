"""Tokenize documents with a ``tokenizers`` vocabulary file, caching repeated words.

A byte-level BPE tokenizer never merges across certain boundaries, such as the space before a word.
Texts are split at those boundaries, the library encodes each distinct fragment once, and array
operations reassemble the ids. The output is identical to the library's and several times faster to
compute. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from cairnway.llm.batches import (
    MEBIBYTE,
    to_binary_array,
    flatten_bytes,
    hashes_of,
    lengths_to_offsets,
    split_text_batches,
)
from cairnway.llm.texts import is_white_space
from cairnway.session import ship_package

TOKEN_ID_DTYPE = np.dtype("<u4")
# Arrow batch size to request from Spark. Batches over twice this size are split.
TEXT_BYTES_PER_BATCH = 2 * MEBIBYTE
REMEMBERED_BYTES = 36 * MEBIBYTE

_FRAGMENTS_PER_CALL = 512
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_STARTS = b"\xc2\xe1\xe2\xe3"


class TokenizedBatch(NamedTuple):
    """A batch of documents with their concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class DocumentTokenizer:
    """Tokenizes ``doc_id, text`` rows on executors, appending ``end_id`` to each document."""

    definition: Broadcast
    end_id: int
    specials_as_text: bool

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> DocumentTokenizer:
        """Load the tokenizer file ``name`` from ``folder`` or ``$TOKENIZER_DIR``.

        The definition is broadcast, so executors do not need a copy of the file.

        A special token in the text, such as ``<|endoftext|>``, is encoded as its special id. With
        ``specials_as_text`` it is encoded as plain text, so documents cannot inject an end token.
        """
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must fit an unsigned 32-bit integer")
        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ship_package(spark)
        return cls(
            spark.sparkContext.broadcast(tokenizer.to_str()), end_id, specials_as_text
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
        """Tokenize the documents in ``batches`` in order, a few megabytes of text at a time."""
        encoder = None
        for batch in split_text_batches(batches, 2 * TEXT_BYTES_PER_BATCH):
            encoder = encoder or text_encoder(
                self.definition.value, self.specials_as_text
            )
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            pa.default_memory_pool().release_unused()
            yield TokenizedBatch(batch["doc_id"], np.diff(offsets) + 1, terminated_ids)


class WholeTextEncoder:
    """Passes each text to the tokenizer without splitting it."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, ids)))


class FragmentEncoder:
    """Splits texts into fragments and encodes only those that are not cached."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._starts_word = np.arange(256) > 0x20
        ambiguous_bytes = [
            *_WIDE_SPACE_STARTS,
            *(token.content.encode()[0] for token in added_tokens.values()),
        ]
        self._starts_word[ambiguous_bytes] = False
        self._memory = _FragmentCache()

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether splitting before the last whitespace ahead of a word preserves the ids."""
        model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and not any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._memory.recall(fragments.dictionary, self._encode_fragments)
        ids = ids.take(fragments.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(text_offsets)],
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)`` marking boundaries no token can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_offsets = np.flatnonzero(is_white_space(data[:-1]))
        is_boundary[whitespace_offsets] = self._starts_word[
            data[whitespace_offsets + 1]
        ]
        return is_boundary

    def _encode_fragments(self, fragments: pa.Array) -> pa.LargeListArray:
        """Concatenate fragments at safe boundaries, encode them, and split the ids by byte length."""
        data, offsets = flatten_bytes(fragments)
        is_chunk_boundary = ~self._safe_cuts(data)[offsets]
        is_chunk_boundary[::_FRAGMENTS_PER_CALL] = True
        is_chunk_boundary[:-1] |= np.diff(offsets) == 1
        id_chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        for text in (
            to_binary_array(data, offsets[is_chunk_boundary])
            .cast(pa.large_string())
            .to_pylist()
        ):
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        ids = np.concatenate(id_chunks)
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return pa.LargeListArray.from_arrays(token_offsets, ids)


class _FragmentCache:
    """Bounded token id cache with no eviction. Fragments are matched by hash, then by bytes."""

    def __init__(self) -> None:
        self._fragments = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.large_list(pa.uint32()))
        self._sorted_keys = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def recall(
        self, fragments: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the distinct ``fragments``, calling ``encode`` on cache misses."""
        keys = hashes_of(fragments)
        order = np.argsort(keys)
        keys = keys[order]
        fragments = fragments.take(order)
        slots = self._sorted_keys.searchsorted(keys)
        cache_indices = self._places[slots]
        is_miss = np.array(pc.not_equal(self._fragments.take(cache_indices), fragments))
        new_ids = encode(new_fragments := fragments.filter(is_miss))
        ids = pa.concat_arrays([self._ids.take(cache_indices[~is_miss]), new_ids])
        if (
            self._fragments.nbytes + self._ids.nbytes + new_ids.nbytes
            < REMEMBERED_BYTES
        ):
            new_indices = np.arange(len(new_fragments)) + len(self._ids)
            self._sorted_keys = np.insert(
                self._sorted_keys, slots[is_miss], keys[is_miss]
            )
            self._places = np.insert(self._places, slots[is_miss], new_indices)
            self._fragments = pa.concat_arrays([self._fragments, new_fragments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.r_[order[~is_miss], order[is_miss]]))


@lru_cache(maxsize=1)
def text_encoder(
    definition: str, specials_as_text: bool = False
) -> FragmentEncoder | WholeTextEncoder:
    """Return the fastest exact encoder for a tokenizer's JSON, cached per worker across tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    return (FragmentEncoder if FragmentEncoder.suits(tokenizer) else WholeTextEncoder)(
        tokenizer
    )
