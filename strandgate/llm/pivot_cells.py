"""Voronoi cells around pivots, with pruning bounds for finding all neighbours within a radius.

Each pivot's cell has two zones. The core lies within half the search radius, so any two points in
it are neighbours by the triangle inequality. The shell is the rest of the cell.
"""

from dataclasses import dataclass

import numpy as np

# Added to every bound; well above the rounding error of a distance.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cells:
    """Pivot cells, where zone ``2 * n`` is the shell of pivot n and zone ``2 * n + 1`` its core."""

    pivots: np.ndarray
    radius: float

    @classmethod
    def around(cls, sample: np.ndarray, max_pivots: int, radius: float) -> "Cells":
        """Greedily select up to ``max_pivots`` pivots from a sample, more than ``radius`` apart."""
        pivots = np.empty((max_pivots, sample.shape[1]))
        count = 0
        for point in sample:
            if (
                count < max_pivots
                and (np.linalg.norm(pivots[:count] - point, axis=1) > radius).all()
            ):
                pivots[count], count = point, count + 1
        return cls(pivots[:count], radius)

    def zones_of(
        self, points: np.ndarray, core_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's zone and pivot distance. Cores hold only ``core_eligible`` points."""
        sq_dists = self._squares(points)
        distance = np.sqrt(sq_dists.min(axis=1))
        is_core = core_eligible & (distance <= self.radius / 2 - _TOLERANCE)
        return 2 * sq_dists.argmin(axis=1) + is_core, distance

    def may_meet(
        self, points: np.ndarray, zones: np.ndarray, extents: np.ndarray
    ) -> np.ndarray:
        """Return a point-by-zone mask, false where the zone cannot contain a neighbour.

        A zone is pruned if the point is further than the radius from either the hyperplane that
        bisects the two pivots or the zone's bounding ball, whose radius is given by ``extents``.
        """
        sq_dists, cell = self._squares(points), zones // 2
        margin = sq_dists - sq_dists[np.arange(len(points)), cell, None]
        near_boundary = (
            margin
            <= 2 * self.radius * np.sqrt(self._squares(self.pivots[cell])) + _TOLERANCE
        )
        ball_distance = np.sqrt(sq_dists).repeat(2, axis=1) - extents
        return near_boundary.repeat(2, axis=1) & (
            ball_distance <= self.radius + _TOLERANCE
        )

    def _squares(self, points: np.ndarray) -> np.ndarray:
        sq_norm_sums = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)
        return np.maximum(sq_norm_sums - 2 * points @ self.pivots.T, 0)
