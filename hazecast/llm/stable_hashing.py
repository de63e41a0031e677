"""p-stable LSH with query-directed multi-probing, for maximum inner product search.

Vectors are scaled into the unit ball and augmented with one component to lie on the unit sphere,
and queries are normalized, so maximizing the inner product minimizes Euclidean distance. Each table
hashes a point to the slots ``floor((a . x + b) / width)`` of several Gaussian projections ``a``
(Datar et al., 2004). A query also probes buckets that are one slot away in some projections,
nearest slot boundaries first (Lv et al., 2007).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_QUERIES_PER_BATCH = 64


@dataclass(frozen=True)
class StableHasher:
    """LSH with ``tables`` hash tables, for vectors of size ``dimension`` and norm <= ``max_norm``."""

    dimension: int
    max_norm: float
    width: float
    tables: int
    hashes: int
    probes: int
    seed: int

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys are distinct across tables."""
        scaled = vectors / self.max_norm
        extra_component = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        projections, offsets, multipliers = self._parameters()
        points = np.column_stack([scaled, extra_component])
        keys = [
            _bucket_key(
                points @ projections[table] / self.width + offsets[table],
                multipliers[table],
            )
            for table in range(self.tables)
        ]
        return np.column_stack(keys)

    def probe_keys(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's bucket keys to probe, one row per table, lowest cost first.

        A perturbation's cost is the sum of squared distances to the slot boundaries it crosses.
        Twice as many perturbations as needed are shortlisted by their expected cost.
        """
        projections, offsets, multipliers = self._parameters()
        perturbations = perturbation_sets(self.hashes, 2 * self.probes)
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            points = batch / np.linalg.norm(batch, axis=1, keepdims=True)
            projected = (
                np.einsum("qd,tdh->qth", points, projections[:, :-1]) / self.width
                + offsets
            )
            boundary_distances = np.concatenate(
                [projected % 1, 1 - projected % 1], axis=2
            )
            boundary_order = np.argsort(boundary_distances, axis=2)
            costs = (
                np.take_along_axis(boundary_distances, boundary_order, 2) ** 2
                @ perturbations.T
            )
            boundary_deltas = np.concatenate([-multipliers, multipliers], axis=1)[None]
            key_deltas = (
                np.take_along_axis(boundary_deltas, boundary_order, 2) @ perturbations.T
            )
            probe_order = np.argsort(costs, axis=2)[:, :, : self.probes]
            yield from _bucket_key(projected, multipliers)[
                :, :, None
            ] + np.take_along_axis(key_deltas, probe_order, 2)

    def candidates(self, keys: np.ndarray, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each query, the distinct row indices of ``keys`` in its probed buckets."""
        order = np.argsort(keys, axis=None)
        sorted_keys = keys.ravel()[order]
        buckets, starts, sizes = np.unique(
            sorted_keys, return_index=True, return_counts=True
        )
        row_idx = order // self.tables
        for probes in self.probe_keys(queries):
            probes = np.sort(probes, axis=None)
            bucket_idx = np.minimum(np.searchsorted(buckets, probes), len(buckets) - 1)
            hits = bucket_idx[buckets[bucket_idx] == probes]
            offsets = np.repeat(
                starts[hits] + sizes[hits] - np.cumsum(sizes[hits]), sizes[hits]
            )
            is_candidate = np.zeros(len(keys), bool)
            is_candidate[row_idx[np.arange(len(offsets)) + offsets]] = True
            yield np.flatnonzero(is_candidate)

    def _parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate the projections, offsets and random multipliers that combine slots into a key."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        projections = rng.standard_normal(
            (self.tables, self.dimension + 1, self.hashes)
        )
        return projections, rng.random(shape), rng.integers(1, 2**63, shape)


def _bucket_key(projected: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    # Adding a large constant to the slot indices keeps keys distinct across tables.
    return ((np.floor(projected).astype(np.int64) + 1_000_003) * multipliers).sum(
        axis=-1
    )


def perturbation_sets(num_hashes: int, num_sets: int) -> np.ndarray:
    """Return the ``num_sets`` perturbation sets with the lowest expected cost, the empty set first.

    Each is a 0/1 row over a query's ``2 * num_hashes`` slot boundaries, nearest first. Boundaries
    ``j`` and ``2 * num_hashes - 1 - j`` belong to the same projection, so no set contains both.
    """
    num_boundaries = 2 * num_hashes
    costs = [((j + 1) / (num_boundaries + 1)) ** 2 for j in range(num_boundaries)]
    sets, heap = [()], [(costs[0], (0,))]
    while heap and len(sets) < num_sets:
        total_cost, boundaries = heapq.heappop(heap)
        if not any(num_boundaries - 1 - j in boundaries for j in boundaries):
            sets.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < num_boundaries:
            shifted_cost = total_cost - costs[boundaries[-1]] + costs[next_boundary]
            heapq.heappush(heap, (shifted_cost, (*boundaries[:-1], next_boundary)))
            heapq.heappush(
                heap, (total_cost + costs[next_boundary], (*boundaries, next_boundary))
            )
    return np.array(
        [[j in boundaries for j in range(num_boundaries)] for boundaries in sets],
        np.int64,
    )
