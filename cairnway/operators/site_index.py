"""Task-local index for nearest-neighbour joins: ranks a bounded set of sites per batch of rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cairnway.functions.coordinates import Position
from cairnway.functions.metrics import Metric
from cairnway.functions.sphere import to_cartesian, chord_upper_bound
from cairnway.operators.kdtree import KdTree, index_within_group

_MAX_MATCHES = 1_000_000

ArrowColumn = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class ValidAt:
    """Restricts matches to sites with ``start <= time < end``. A null bound is unbounded.

    ``time`` is a column of the left table; ``start`` and ``end`` are columns of the right one.
    """

    time: str
    start: str
    end: str


@dataclass(frozen=True)
class SearchParams:
    """Nearest-neighbour search parameters. See ``nearest_join`` for field descriptions."""

    site_id: str
    site_at: Position
    k: int
    metric: Metric
    max_distance_m: float
    resolution_m: float
    valid_at: ValidAt | None

    @property
    def period(self) -> list[str]:
        """The validity period columns, or an empty list if ``valid_at`` is not set."""
        return [self.valid_at.start, self.valid_at.end] if self.valid_at else []

    def reach(self, distance_m: float) -> float:
        """Return an upper bound on the chord length to any site within ``distance_m``."""
        return chord_upper_bound(distance_m / self.metric.least_ratio)

    def widen(self, chords: np.ndarray) -> np.ndarray:
        """Expand each chord length to cover every site that could outrank one at that distance."""
        max_distortion = self.metric.greatest_ratio / self.metric.least_ratio
        return chords * max_distortion + self.reach(self.resolution_m)


class Matches(NamedTuple):
    """Matched (row, site) index pairs and their distances, ordered by row and then by rank."""

    row: np.ndarray
    site: np.ndarray
    distance_m: np.ndarray

    def take(self, indexer: np.ndarray) -> Matches:
        """Select matches by boolean mask or index array."""
        return Matches(*(field[indexer] for field in self))

    @staticmethod
    def concat(parts: list[Matches]) -> Matches:
        """Concatenate ``parts`` in order."""
        empty = Matches(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        return Matches(*map(np.concatenate, zip(empty, *parts)))


def to_lat_lon_array(lat: ArrowColumn, lon: ArrowColumn) -> np.ndarray:
    """Convert two Arrow columns to a ``(2, n)`` float64 array, with NaN for null."""
    return np.array(
        [
            column.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for column in (lat, lon)
        ]
    )


def to_unit_vectors(lat_lon: np.ndarray) -> np.ndarray:
    """Convert the output of :func:`to_lat_lon_array` to unit vectors, one per row."""
    return np.column_stack(to_cartesian(np, *lat_lon))


class SiteIndex:
    """In-memory spatial index over a bounded table of sites with valid coordinates."""

    def __init__(self, sites: pa.Table, params: SearchParams):
        self.search = params
        sites = sites.sort_by(params.site_id)
        lat, lon = to_lat_lon_array(*(sites[name] for name in params.site_at))
        lon = np.select([abs(lat) == 90, lon == -180], [0, 180], lon)
        # Among sites with the same position and validity period, only the first k can match.
        dedup_keys = sites.select(params.period).to_pandas().assign(_lat=lat, _lon=lon)
        eligible = (
            dedup_keys.groupby(list(dedup_keys), dropna=False).cumcount().to_numpy()
            < params.k
        )
        self._sites = sites.filter(eligible).combine_chunks()
        self.lat_lon = np.array([lat[eligible], lon[eligible]])
        self.tree = KdTree(to_unit_vectors(self.lat_lon)) if len(sites) else None

    def nearest_sites(
        self, lat: ArrowColumn, lon: ArrowColumn, time: ArrowColumn | None = None
    ) -> pa.ListArray:
        """Return each row's nearest sites in order, as structs of site columns and distance."""
        matches = self.matches(to_lat_lon_array(lat, lon), time)
        columns = [
            column.combine_chunks() for column in self._sites.take(matches.site).columns
        ]
        sites = pa.StructArray.from_arrays(
            [*columns, pa.array(matches.distance_m)],
            [*self._sites.column_names, "distance_m"],
        )
        offsets = np.searchsorted(matches.row, np.arange(len(lat) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sites)

    def matches(self, lat_lon: np.ndarray, time: ArrowColumn | None) -> Matches:
        """Find the ``k`` nearest sites for each row. Rows with NaN coordinates have no matches."""
        if self.tree is None:
            return Matches.concat([])
        rows = np.flatnonzero(~np.isnan(lat_lon).any(axis=0))
        k = self.search.k
        if self.search.valid_at is None:
            return self._best(lat_lon, rows, k)
        matches = Matches.concat(list(self._best_valid(lat_lon, time, rows, k)))
        return matches.take(np.argsort(matches.row, kind="stable"))

    def _best_valid(
        self,
        lat_lon: np.ndarray,
        time: ArrowColumn,
        rows: np.ndarray,
        n_candidates: int,
    ) -> Iterator[Matches]:
        """Yield valid matches, retrying with more candidates for rows that have fewer than k."""
        k = self.search.k
        batch_size = max(_MAX_MATCHES // n_candidates, 1)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            candidates = self._best(lat_lon, batch, n_candidates)
            valid = candidates.take(self._is_valid(candidates, time))
            n_found, n_valid = (
                np.bincount(m.row, minlength=len(time)) for m in (candidates, valid)
            )
            done = (n_valid >= k) | (n_found < n_candidates)
            yield valid.take(done[valid.row] & (index_within_group(valid.row) < k))
            yield from self._best_valid(
                lat_lon, time, batch[~done[batch]], 4 * n_candidates
            )

    def _best(self, lat_lon: np.ndarray, rows: np.ndarray, k: int) -> Matches:
        params, parts = self.search, []
        points = to_unit_vectors(lat_lon[:, rows])
        max_chord = params.reach(params.max_distance_m)
        for point_idx, site_idx in self.tree.candidates(
            points, k, max_chord, params.widen
        ):
            distance_m = params.metric.arrays(
                *lat_lon[:, rows[point_idx]], *self.lat_lon[:, site_idx]
            )
            matches = Matches(rows[point_idx], site_idx, distance_m).take(
                distance_m <= params.max_distance_m
            )
            if params.resolution_m:
                steps = np.floor(matches.distance_m / params.resolution_m + 0.5)
                matches = matches._replace(distance_m=steps * params.resolution_m)
            matches = matches.take(
                np.lexsort((matches.site, matches.distance_m, matches.row))
            )
            parts.append(matches.take(index_within_group(matches.row) < k))
        return Matches.concat(parts)

    def _is_valid(self, matches: Matches, time: ArrowColumn) -> np.ndarray:
        period = self.search.valid_at
        query_time = time.take(matches.row)
        start, end = (
            self._sites[name].take(matches.site) for name in (period.start, period.end)
        )
        has_started = pc.or_kleene(start.is_null(), pc.less_equal(start, query_time))
        not_expired = pc.or_kleene(end.is_null(), pc.less(query_time, end))
        return (
            pc.and_(has_started, not_expired)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
