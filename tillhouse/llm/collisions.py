"""Find similar unit vectors by counting collisions on sorted random projections.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Under a Gaussian projection,
the difference between two vectors is normally distributed with a standard deviation equal to their
distance. The number of projections on which one falls within a window centred on the other is
therefore binomial, so the collision threshold can be derived from the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds a pair at ``min_cosine`` with probability at least ``recall``.

    More similar pairs have higher recall. A window's half-width is ``window_radii`` times the
    distance of a pair at ``min_cosine``. The false negative budget is split evenly between the
    collision threshold and the cell partitioning that distributes a large label across tasks.
    """

    min_cosine: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    window_radii: float = 1.5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        p_collision = math.erf(self.window_radii / math.sqrt(2))
        trials = self.projections
        pmf = (
            math.comb(trials, n) * p_collision**n * (1 - p_collision) ** (trials - n)
            for n in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def layouts(self, n_planes: int) -> int:
        """Return how many partitionings by ``n_planes`` hyperplanes the target recall requires."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_same_cell))
            if n_planes
            else 1
        )

    def cells(self, vectors: np.ndarray, n_planes: int) -> np.ndarray:
        """Return each vector's cell ID in each layout, encoded as one sign bit per hyperplane."""
        rng = np.random.default_rng([self.seed, 1])
        planes = rng.standard_normal(
            (self.layouts(n_planes), vectors.shape[1], n_planes)
        )
        return np.stack(
            [
                (vectors @ normals > 0) @ (1 << np.arange(n_planes))
                for normals in planes
            ],
            axis=1,
        )

    def candidates(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a query-by-target mask of the pairs that meet the collision threshold."""
        rng = np.random.default_rng([self.seed, 2])
        axes = rng.standard_normal((self.projections, queries.shape[1]))
        half_width = self.window_radii * math.sqrt(2 - 2 * self.min_cosine)
        rank_dtype = np.min_scalar_type(2 * len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        for centres, values in zip(axes @ queries.T, axes @ targets.T):
            order = np.argsort(values)
            ranks = np.argsort(order).astype(rank_dtype)
            start = np.searchsorted(values[order], centres - half_width, "left").astype(
                rank_dtype
            )
            end = np.searchsorted(values[order], centres + half_width, "right").astype(
                rank_dtype
            )
            # Unsigned subtraction wraps for ranks below start, so one comparison tests both bounds.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts >= self.min_collisions


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in float64, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
