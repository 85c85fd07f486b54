"""A hierarchical navigable small-world (HNSW) graph over one shard (Malkov and Yashunin, 2018).

Searches are vectorized across queries, and vectors are inserted in batches of increasing size.
A near-duplicate of a vertex (a *guest*) is mapped to that vertex (its *host*) instead of being
linked into the graph. Otherwise a cluster of near-duplicates would saturate any beam that reaches
it and keep the search from exploring the rest of the graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cairnway.llm.vectors import inner_products, rank_within_groups

QUERIES_PER_BATCH = 256

_NO_VERTEX = -1
_DESCENT_BEAM_WIDTH = 2
# Graph traversal uses float32; this covers the rounding error in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-5

Beam = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class HnswGraph:
    """A layered graph of unit vectors. Vector 0 is the entry point and belongs to every layer.

    Attributes:
        vectors: The unit vectors, as float32.
        edges: Adjacency lists for each layer, bottom layer first, padded with -1.
        hosts: The representative vertex of each vector: itself, unless it is a near-duplicate.
    """

    vectors: np.ndarray
    edges: np.ndarray
    hosts: np.ndarray

    @classmethod
    def build(
        cls,
        unit_vectors: np.ndarray,
        degree: int,
        beam: int,
        guest_cosine: float,
        seed: int,
    ) -> HnswGraph:
        """Build the graph, linking each vector to up to ``degree`` earlier ones per layer."""
        levels = (
            np.random.default_rng(seed).geometric(1 - 1 / degree, len(unit_vectors)) - 1
        )
        levels[0] = levels.max()
        edges = np.full(
            (levels[0] + 1, len(unit_vectors), 2 * degree), _NO_VERTEX, np.int32
        )
        graph = cls(
            unit_vectors.astype(np.float32), edges, np.arange(len(unit_vectors))
        )
        start = 1
        while start < len(unit_vectors):
            stop = min(start + min(start, QUERIES_PER_BATCH), len(unit_vectors))
            graph._insert(
                np.arange(start, stop), levels[start:stop], beam, guest_cosine
            )
            start = stop
        return graph

    def least_cosines(self, threshold: float) -> np.ndarray:
        """Return the minimum query similarity at which each vertex becomes a candidate.

        Below this bound, neither the vertex nor its near-duplicates can reach ``threshold``.
        """
        host_cosines = np.einsum("nd,nd->n", self.vectors, self.vectors[self.hosts])
        min_host_cosines = np.ones(len(self.hosts))
        np.minimum.at(min_host_cosines, self.hosts, host_cosines - _ROUNDING_TOLERANCE)
        angle = np.arccos(threshold) + np.arccos(min_host_cosines.clip(-1, 1))
        return np.cos(np.minimum(angle, np.pi)) - _ROUNDING_TOLERANCE

    def candidates(
        self, queries: np.ndarray, min_cosines: np.ndarray, beam: int
    ) -> np.ndarray:
        """Return a boolean mask of candidate vectors (columns) for each unit query (rows).

        A vector is a candidate if the search finds its representative vertex and that vertex meets
        ``min_cosines``. A query whose entire beam qualifies is retried with a wider beam. A beam as
        wide as the graph falls back to an exact brute-force search.
        """
        queries = queries.astype(np.float32)
        if beam >= len(self.vectors):
            return (queries @ self.vectors.T >= min_cosines)[:, self.hosts]
        nearest = self._entry(queries)
        for layer in reversed(range(len(self.edges))):
            nearest = self._search_layer(
                queries, nearest, layer, _DESCENT_BEAM_WIDTH if layer else beam
            )
        vertices, cosines = nearest
        is_match = cosines >= min_cosines[vertices]
        is_candidate = np.zeros((len(queries), len(self.vectors)), bool)
        is_candidate[np.nonzero(is_match)[0], vertices[is_match]] = True
        is_candidate = is_candidate[:, self.hosts]
        if (saturated := is_match.all(axis=1)).any():
            is_candidate[saturated] |= self.candidates(
                queries[saturated], min_cosines, 4 * beam
            )
        return is_candidate

    def _entry(self, queries: np.ndarray) -> Beam:
        return np.zeros((len(queries), 1), np.int32), queries @ self.vectors[:1].T

    def _search_layer(
        self, queries: np.ndarray, entry: Beam, layer: int, width: int
    ) -> Beam:
        """Return the ``width`` nearest vertices found by best-first search, nearest first."""
        padding = ((0, 0), (0, max(width - entry[0].shape[1], 0)))
        vertices = np.pad(entry[0][:, :width], padding, constant_values=_NO_VERTEX)
        cosines = np.pad(entry[1][:, :width], padding, constant_values=-np.inf)
        frontier = vertices != _NO_VERTEX
        # Index -1 maps to an extra sentinel column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, _NO_VERTEX] = True
        np.put_along_axis(visited, vertices, True, axis=1)

        while len(active := np.flatnonzero(frontier.any(axis=1))):
            best = frontier[active].argmax(axis=1)
            frontier[active, best] = False
            neighbours = self.edges[layer, vertices[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbour_cosines = (self.vectors[neighbours] @ queries[active, :, None])[
                :, :, 0
            ]
            merged = np.hstack(
                [cosines[active], np.where(unvisited, neighbour_cosines, -np.inf)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(-merged, axis=1)[:, :width],
            )
            cosines[active] = merged[top_k]
            vertices[active] = np.hstack([vertices[active], neighbours])[top_k]
            frontier[active] = np.hstack([frontier[active], unvisited])[top_k]
        return np.where(cosines > -np.inf, vertices, _NO_VERTEX), cosines

    def _insert(
        self, batch: np.ndarray, levels: np.ndarray, beam: int, guest_cosine: float
    ) -> None:
        queries = self.vectors[batch]
        beams, nearest = {}, self._entry(queries)
        for layer in reversed(range(len(self.edges))):
            in_layer = levels >= layer
            entry = nearest[0][in_layer], nearest[1][in_layer]
            beams[layer] = batch[in_layer], self._search_layer(
                queries[in_layer], entry, layer, beam
            )
            if layer:
                nearest = self._search_layer(
                    queries, nearest, layer, _DESCENT_BEAM_WIDTH
                )

        self._seat_guests(*beams[0], guest_cosine)
        for layer, (new_ids, (vertices, cosines)) in beams.items():
            if (is_vertex := self.hosts[new_ids] == new_ids).any():
                self._link(
                    layer, new_ids[is_vertex], (vertices[is_vertex], cosines[is_vertex])
                )

    def _seat_guests(
        self, batch: np.ndarray, nearest: Beam, guest_cosine: float
    ) -> None:
        """Map each near-duplicate in the batch to an existing vertex or one from the same batch."""
        vertices, cosines = nearest
        matches_existing = cosines[:, 0] >= guest_cosine
        self.hosts[batch[matches_existing]] = vertices[matches_existing, 0]
        unmatched = batch[~matches_existing]
        is_similar = np.triu(
            self.vectors[unmatched] @ self.vectors[unmatched].T >= guest_cosine, 1
        )
        for i in np.flatnonzero(is_similar.any(axis=1)):
            if self.hosts[unmatched[i]] == unmatched[i]:
                self.hosts[unmatched[is_similar[i]]] = unmatched[i]

    def _link(self, layer: int, new_ids: np.ndarray, nearest: Beam) -> None:
        """Link new vertices bidirectionally to their best neighbours in the beam and the batch."""
        batch_cosines = self.vectors[new_ids] @ self.vectors[new_ids].T
        batch_cosines[np.triu_indices(len(new_ids))] = -np.inf
        cosines = np.hstack([nearest[1], batch_cosines])
        top_k = (
            np.arange(len(new_ids))[:, None],
            np.argsort(-cosines, axis=1)[:, : nearest[0].shape[1]],
        )
        vertices = np.hstack(
            [nearest[0], np.broadcast_to(new_ids, batch_cosines.shape)]
        )[top_k]
        selected = self._diverse((vertices, cosines[top_k]))
        sources = new_ids[np.nonzero(selected)[0]]
        targets = vertices[selected]
        self._add_edges(
            self.edges[layer], np.r_[sources, targets], np.r_[targets, sources]
        )

    def _diverse(self, candidates: Beam) -> np.ndarray:
        """Return a mask of the neighbours selected by the HNSW diversity heuristic.

        Candidates are taken nearest first, skipping any that is closer to an already selected
        neighbour than to the new vertex.
        """
        vertices, cosines = candidates
        points = self.vectors[vertices]
        occludes = points @ points.transpose(0, 2, 1) > cosines[:, None, :]
        selected = cosines > -np.inf
        for rank in range(vertices.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, [rank]] & occludes[:, rank, rank + 1 :]
            )
        return selected & (selected.cumsum(axis=1) <= self.edges.shape[2] // 2)

    def _add_edges(
        self, edges: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add edges to a layer. Vertices over the maximum degree keep their nearest neighbours."""
        affected = np.unique(sources)
        row, slot = np.nonzero(edges[affected] != _NO_VERTEX)
        sources = np.r_[sources, affected[row]]
        targets = np.r_[targets, edges[affected[row], slot]]
        cosines = inner_products(self.vectors, sources, self.vectors, targets)
        order = np.lexsort([-cosines, sources])
        slots = rank_within_groups(sources[order])
        in_bounds = slots < edges.shape[1]
        edges[sources[order[in_bounds]], slots[in_bounds]] = targets[order[in_bounds]]
