"""Encode texts as language-model tokens and bigrams, each keyed by a 64-bit hash."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cairnway.llm.batches import MEBIBYTE, hashes_of
from cairnway.llm.texts import split_words

KEY_DTYPE = np.dtype("<u8")
TEXT_BYTES_PER_BLOCK = 8 * MEBIBYTE

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pair_keys(context_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    """Combine context and word keys into one hash key per bigram."""
    return context_keys * _ODD_MULTIPLIER + word_keys


class TokenBlock(NamedTuple):
    """Concatenated texts, encoded as ``tokens`` that index the sorted word keys in ``lexicon``."""

    lexicon: np.ndarray
    tokens: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBlock:
        """Tokenize each non-null text into words, followed by an end-of-text token."""
        vocab, word_ids, n_words = split_words(texts)
        keys = hashes_of(pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)]))
        lexicon, lexicon_indexes = np.unique(keys, return_inverse=True)
        terminated_ids = np.insert(word_ids, np.cumsum(n_words), len(vocab))
        return cls(
            lexicon, lexicon_indexes.astype(np.int32)[terminated_ids], n_words + 1
        )

    def contexts(self) -> np.ndarray:
        """Return each token's predecessor. The first token of a text gets the end-of-text token."""
        return np.roll(self.tokens, 1)

    def pair_keys(self) -> np.ndarray:
        """Return the (context, token) bigram key for each token."""
        return pair_keys(self.lexicon[self.contexts()], self.lexicon[self.tokens])

    def counted_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context key, word key and count of each distinct bigram."""
        bigrams = self.contexts().astype(np.int64) << 32 | self.tokens
        bigrams, counts = np.unique(bigrams, return_counts=True)
        return self.lexicon[bigrams >> 32], self.lexicon[bigrams & 0xFFFFFFFF], counts
