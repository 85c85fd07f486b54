"""Cosine similarity range search within or between shards, with beam width tuned for recall."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cairnway.llm.hnsw import QUERIES_PER_BATCH, HnswGraph


@dataclass(frozen=True)
class GraphSettings:
    """HNSW build parameters and the recall target for searches.

    Attributes:
        shard_size: Approximate number of distinct vectors per graph.
        degree: Number of neighbours a new vertex connects to in each layer.
        beam: Beam width for construction, and the initial beam width for search.
        audit_size: Number of real queries, and of synthetic probes, checked against brute force.
        least_recall: Minimum mean recall required of the audited queries.
        seed: Random seed for layer assignment and audit sampling.
    """

    shard_size: int = 8192
    degree: int = 16
    beam: int = 48
    audit_size: int = 256
    least_recall: float = 0.995
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_size, self.degree - 1, self.beam, self.audit_size) < 1:
            raise ValueError("sizes must be positive, and the degree at least 2")
        if not 0 <= self.least_recall <= 1:
            raise ValueError("least_recall must be from 0 to 1")


class AuditedSearch:
    """Search a graph for vectors whose cosine similarity to a unit query meets ``threshold``."""

    def __init__(
        self,
        graph: HnswGraph,
        unit_vectors: np.ndarray,
        threshold: float,
        settings: GraphSettings,
    ):
        self._graph, self._units = graph, unit_vectors
        self._threshold = threshold
        self._settings = settings
        self._least_cosines = graph.least_cosines(threshold)

    def links(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, vector indices and a match mask verified in float64."""
        beam_width = self.audited_beam(queries)
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = queries[start : start + QUERIES_PER_BATCH]
            candidates = self._graph.candidates(batch, self._least_cosines, beam_width)
            rows = np.flatnonzero(candidates.any(axis=1))
            columns = np.flatnonzero(candidates.any(axis=0))
            verified = batch[rows] @ self._units[columns].T >= self._threshold
            yield start + rows, columns, candidates[rows].take(
                columns, axis=1
            ) & verified

    def audited_beam(self, queries: np.ndarray) -> int:
        """Double the beam width until recall on a sample, against brute force, meets the target.

        Most queries have no matches and say nothing about recall, so the sample is supplemented
        with synthetic probes: shard vectors rotated to just within the similarity threshold.
        """
        settings = self._settings
        rng = np.random.default_rng(self._settings.seed)
        sampled_queries = queries[rng.permutation(len(queries))[: settings.audit_size]]
        beam_width = settings.beam
        for batch in (self._probes(rng), sampled_queries):
            expected = batch @ self._units.T >= self._threshold
            has_matches = expected.any(axis=1)
            batch = batch[has_matches]
            expected = expected[has_matches]
            while len(batch) and beam_width < len(self._units):
                hits = (
                    self._graph.candidates(batch, self._least_cosines, beam_width)
                    & expected
                )
                if (
                    np.mean(hits.sum(axis=1) / expected.sum(axis=1))
                    >= settings.least_recall
                ):
                    break
                beam_width *= 2
        return beam_width

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        samples = self._units[
            rng.permutation(len(self._units))[: self._settings.audit_size]
        ]
        orthogonal = rng.standard_normal(samples.shape)
        orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.999 * np.arccos(self._threshold)
        return np.cos(angle) * samples + np.sin(angle) * orthogonal
