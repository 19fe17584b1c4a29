"""Multi-probe LSH using 2-stable projections (Datar et al., 2004) and the probe sequence of Lv et al. (2007).

These hashes approximate Euclidean distance. For maximum inner product search, rows are scaled into the unit ball and
projected onto the unit sphere by adding a coordinate; the nearest neighbours of a unit-norm query are then the rows
with the largest inner product. Rows with a norm far below the maximum would all map close to the pole, so rows are
partitioned into *norm bands*, each with its own scale and hash tables.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

# Each table shuffles another copy of every row, so use few tables and many probes.
TABLES = 4
MAX_PROBES = 512
# Parameter grid for tuning. Widths are multiples of the typical distance to a true neighbour.
HASH_COUNTS = (1, 4, 6, 8, 10, 12, 16, 20, 24)
SLOT_WIDTHS = (2.0, 4.0)
# Approximate cost of shuffling and looking up one probe, relative to scoring one candidate.
PROBE_COST = 8
# Bands with at most this many rows are cheaper to score exhaustively than to probe.
SMALL_BAND_ROWS = 64
# Start a new band once the current one would exceed BAND_GROWTH times the row count of all higher-norm bands,
# and the norm has dropped by a factor of BAND_RATIO.
BAND_GROWTH, BAND_RATIO = 16, 1.1


@dataclass(frozen=True)
class HashFamily:
    """LSH tables that quantise random projections into slots. A bucket key is a weighted sum of slot indices."""

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    table_keys: np.ndarray
    # One row per probe: a mask of the slot boundaries it crosses, ordered by distance from the query.
    steps: np.ndarray
    # Fraction of the ground-truth neighbours found by these probes.
    measured_recall: float = 1.0

    @classmethod
    def draw(
        cls,
        dimension: int,
        radius: float,
        hashes: int,
        width: float,
        tables: int = TABLES,
    ) -> HashFamily:
        """Generate hash tables for vectors with norm at most `radius`. The result is deterministic."""
        rng = np.random.default_rng(0)
        return cls(
            radius=radius,
            directions=rng.standard_normal((dimension + 1, tables * hashes)) / width,
            shifts=rng.random((tables, hashes)),
            weights=rng.integers(-(1 << 63), 1 << 63, (tables, hashes)),
            table_keys=rng.integers(-(1 << 63), 1 << 63, tables),
            steps=build_probe_sequence(hashes, MAX_PROBES),
        )

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row in each table."""
        return self._keys(self._project(project_rows_to_sphere(vectors, self.radius)))

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most likely first."""
        projections = self._project(project_queries_to_sphere(queries))
        slot_offsets = projections - np.floor(projections)
        boundary_order = np.concatenate(
            [slot_offsets, 1 - slot_offsets], axis=2
        ).argsort(axis=2)
        deltas = np.concatenate([-self.weights, self.weights], axis=1)[None]
        return (
            self._keys(projections)[:, :, None]
            + np.take_along_axis(deltas, boundary_order, axis=2) @ self.steps.T
        )

    def _project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self.directions).reshape(
            -1, *self.shifts.shape
        ) + self.shifts

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.weights).sum(
            axis=2
        ) + self.table_keys


@dataclass(frozen=True)
class BandedIndex:
    """An LSH index with one hash family per band, in descending norm order. Each query probes every band."""

    families: Sequence[HashFamily]
    measured_recall: float

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row in each table of its band."""
        bands = _assign_bands(vectors, [family.radius for family in self.families])
        keys = np.empty((len(vectors), TABLES), np.int64)
        for band, family in enumerate(self.families):
            keys[bands == band] = family.bucket_keys(vectors[bands == band]) + band
        return keys

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, ordered by band and then most likely first."""
        probes = (
            family.probe_keys(queries).transpose(0, 2, 1) + band
            for band, family in enumerate(self.families)
        )
        return np.hstack([keys.reshape(len(queries), -1) for keys in probes])


def _assign_bands(vectors: np.ndarray, radii: Sequence[float]) -> np.ndarray:
    """Return each row's band index. The tolerance covers rounding differences caused by summation order."""
    return (
        np.linalg.norm(vectors, axis=1)[:, None] <= np.multiply(radii[1:], 1 + 1e-9)
    ).sum(axis=1)


def compute_norm_bands(histogram: Iterable[tuple[float, int]]) -> dict[float, int]:
    """Map each band's radius to its row count, given the maximum norm and row count of each histogram bin.

    Band sizes grow geometrically, which keeps the number of bands small and limits the rows whose scale is distorted
    by high-norm outliers to a multiple of the outlier count.
    """
    bands = {}
    radius = np.inf
    cumulative_count = 0
    limit = 0
    for norm, count in sorted(histogram, reverse=True):
        if cumulative_count + count > limit and norm * BAND_RATIO <= radius:
            radius = norm
            limit = max(BAND_GROWTH * cumulative_count, SMALL_BAND_ROWS)
        bands[radius] = bands.get(radius, 0) + count
        cumulative_count += count
    return bands


def project_rows_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale rows by `1 / radius` and append a coordinate that puts them on the unit sphere."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def project_queries_to_sphere(queries: np.ndarray) -> np.ndarray:
    """Normalise queries and append a zero coordinate, which puts them on the same unit sphere as the rows."""
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def build_probe_sequence(hashes: int, count: int) -> np.ndarray:
    """Return the `count` perturbation sets with the lowest expected sum of squared distances, empty set first.

    A perturbation set holds the slot boundaries that a probe crosses. A query has two boundaries per hash. When ranked
    by distance, boundaries j and 2 * hashes - 1 - j belong to the same slot, so no probe crosses both.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.append(near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]).tolist()

    probes, heap = [()], [(costs[0], (0,))]
    while heap and len(probes) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            probes.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            for successor in (*boundaries[:-1], next_boundary), (
                *boundaries,
                next_boundary,
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    return np.array(
        [
            [boundary in boundaries for boundary in range(len(costs))]
            for boundaries in probes
        ],
        np.int64,
    )


def tune_hash_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    row_count: int,
    radius: float,
    recall: float,
) -> HashFamily:
    """Return the lowest-cost hash family that reaches the target `recall` on the ground-truth pairs.

    Row i of `neighbours` is a true neighbour of query i. `sample` is a random sample of rows, used to estimate the
    number of candidates among all `row_count` rows. Falls back to a single bucket if there are few rows or no
    parameter combination reaches the target recall.
    """
    single_bucket = HashFamily.draw(queries.shape[1], radius, 1, np.inf)
    single_bucket = replace(single_bucket, steps=single_bucket.steps[:1])
    if row_count <= SMALL_BAND_ROWS:
        return single_bucket
    distances = np.linalg.norm(
        project_queries_to_sphere(queries) - project_rows_to_sphere(neighbours, radius),
        axis=1,
    )
    typical_distance = max(float(np.quantile(distances, 0.9)), 1e-3)
    queries, query_indices = np.unique(queries, axis=0, return_inverse=True)

    def evaluate_params(hashes: int, width: float) -> tuple[float, HashFamily]:
        family = HashFamily.draw(
            queries.shape[1], radius, hashes, width * typical_distance
        )
        probes = family.probe_keys(queries)
        neighbour_keys = family.bucket_keys(neighbours)
        hits = np.zeros((len(neighbours), len(family.steps)), bool)
        for table in range(neighbour_keys.shape[1]):
            hits |= probes[query_indices, table] == neighbour_keys[:, table, None]
        recall_curve = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        probe_count = min(recall_curve.searchsorted(recall) + 1, len(recall_curve))

        keys = np.sort(family.bucket_keys(sample), axis=None)
        probed_keys = probes[:, :, :probe_count]
        candidate_count = (
            (
                keys.searchsorted(probed_keys, "right") - keys.searchsorted(probed_keys)
            ).sum()
            * row_count
            / len(sample)
        )
        cost = candidate_count + PROBE_COST * probed_keys.size
        return cost, replace(
            family,
            steps=family.steps[:probe_count],
            measured_recall=float(recall_curve[probe_count - 1]),
        )

    trials = (
        evaluate_params(hashes, width)
        for hashes in HASH_COUNTS
        for width in SLOT_WIDTHS
    )
    feasible_trials = (trial for trial in trials if trial[1].measured_recall >= recall)
    return min(
        feasible_trials, key=lambda trial: trial[0], default=(row_count, single_bucket)
    )[1]


def tune_bands(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    bands: dict[float, int],
    recall: float,
) -> BandedIndex:
    """Run `tune_hash_family` on each band from `compute_norm_bands`, targeting an overall `recall`.

    Half of the allowed misses are split equally across bands, so a band with few true neighbours is cheap to search.
    """
    pair_bands, sample_bands = (
        _assign_bands(vectors, list(bands)) for vectors in (neighbours, sample)
    )
    families, overall_recall = [], 0.0
    for band, (radius, row_count) in enumerate(bands.items()):
        pair_fraction = np.mean(pair_bands == band)
        target_recall = (
            1 - (1 - recall) * (1 + 1 / (pair_fraction * len(bands))) / 2
            if pair_fraction
            else 0
        )
        pair_mask = pair_bands == band if pair_fraction else slice(None)
        band_sample = (
            sample[sample_bands == band]
            if band in sample_bands
            else neighbours[pair_mask]
        )
        families.append(
            tune_hash_family(
                queries[pair_mask],
                neighbours[pair_mask],
                band_sample,
                row_count,
                radius,
                target_recall,
            )
        )
        overall_recall += pair_fraction * families[-1].measured_recall
    return BandedIndex(families, float(overall_recall))
