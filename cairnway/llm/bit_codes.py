"""Binary quantisation of randomly rotated vectors, with error bounds (RaBitQ; Gao and Long, 2024).

Each vector is encoded as the signs of its rotated residual from a centroid. The inner product of a
query with those signs, times a stored scale factor, is an unbiased estimate of its inner product
with the residual. A second scalar stores the standard deviation of the error for a unit query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

QUERY_BITS = 4


@lru_cache(maxsize=4)
def random_rotation(n_dimensions: int, least_bits: int, seed: int) -> np.ndarray:
    """Return a random angle-preserving matrix whose output dimension is a multiple of 64.

    The output has at least ``least_bits`` dimensions, since more bits give tighter error bounds.
    """
    n_bits = -(-max(n_dimensions, least_bits) // 64) * 64
    gaussian = np.random.default_rng(seed).standard_normal((n_bits, n_dimensions))
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class BitCodes:
    """Packed sign bits for a set of vectors, with per-vector scale factors and error deviations."""

    centre: np.ndarray
    words: np.ndarray
    scale: np.ndarray
    deviation: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, rotation: np.ndarray) -> BitCodes:
        """Quantise the rows of ``vectors`` relative to their centroid."""
        centroid = vectors.mean(axis=0)
        n_bits = rotation.shape[1]
        residuals = (vectors - centroid) @ rotation
        squared_norms = np.square(residuals).sum(axis=1)
        l1_norms = np.abs(residuals).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        deviation = np.sqrt(
            np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1)
        )
        return cls(
            centroid,
            np.ascontiguousarray(_pack_bits(residuals > 0).T),
            scale,
            deviation,
        )

    def estimate(
        self, queries: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated query-vector inner products and their standard deviations.

        Each row of ``queries`` must be a unit vector. Queries are quantised to ``QUERY_BITS`` bits,
        so the per-pair work reduces to popcounts.
        """
        rotated = queries @ rotation
        low = rotated.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), 1e-12) / (
            2**QUERY_BITS - 1
        )
        quantised = np.rint((rotated - low) / step).astype(np.uint8)

        bit_products = np.zeros((len(queries), len(self.scale)), np.int32)
        for plane in reversed(range(QUERY_BITS)):
            bit_products <<= 1
            for query_word, code_word in zip(
                _pack_bits(quantised >> plane & 1).T, self.words
            ):
                bit_products += np.bitwise_count(query_word[:, None] & code_word)
        sign_sums = (
            2 * np.bitwise_count(self.words).sum(axis=0, dtype=np.int32)
            - rotated.shape[1]
        )
        quantised_sums = quantised.sum(axis=1, keepdims=True, dtype=np.int32)
        sign_products = step * (2 * bit_products - quantised_sums) + low * sign_sums

        squared_error = np.square(rotated - low - step * quantised).sum(
            axis=1, keepdims=True
        )
        deviation = np.sqrt(self.deviation**2 + squared_error * self.scale**2)
        return (queries @ self.centre)[:, None] + self.scale * sign_products, deviation


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
