"""A cover tree for exact searches by inner product within score windows."""

from __future__ import annotations

import heapq

import numpy as np


def norms(points: np.ndarray) -> np.ndarray:
    return np.sqrt((points * points).sum(axis=1))


def augment(points: np.ndarray, norm: float) -> np.ndarray:
    """Add a coordinate that brings every point to length ``norm``.

    Among points of equal length, a larger inner product with a query (whose
    added coordinate is 0) means a smaller distance.
    """
    rest = np.sqrt(np.maximum(norm * norm - (points * points).sum(axis=1), 0.0))
    return np.column_stack([points, rest])


def spread_centres(points: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``number`` points, each the farthest from those before it, and every point's nearest one.

    The centres lie at least as far apart as the distance at which they cover
    all points.
    """
    chosen, nearest = [0], np.zeros(len(points), dtype=np.int64)
    far = norms(points - points[0])
    while len(chosen) < number and far.max() > 0:
        chosen.append(int(far.argmax()))
        own = norms(points - points[chosen[-1]])
        nearest[own < far] = len(chosen) - 1
        far = np.minimum(far, own)
    return np.array(chosen), nearest


class CoverTree:
    """Nested groups of points, each with a centre and the radius that covers it.

    A node is split between at most ``fanout`` spread centres until it holds
    ``leaf`` points or only equal ones.
    """

    def __init__(self, points: np.ndarray, norm: float, leaf: int = 1024, fanout: int = 16) -> None:
        augmented = augment(points, norm)
        self.norm, self.order = norm, np.arange(len(points))
        centres, spans, children = [augmented[0]], [(0, len(points))], [(0, 0)]
        radii = [norms(augmented - augmented[0]).max()]
        node = 0
        while node < len(spans):
            start, end = spans[node]
            if end - start > leaf and radii[node] > 0:
                own = self.order[start:end]
                chosen, nearest = spread_centres(augmented[own], fanout)
                by_centre = np.argsort(nearest, kind="stable")
                self.order[start:end] = own[by_centre]
                children[node] = (len(spans), len(spans) + len(chosen))
                for number, size in enumerate(np.bincount(nearest)):
                    members = augmented[self.order[start : start + size]]
                    centres.append(augmented[own[chosen[number]]])
                    radii.append(norms(members - centres[-1]).max())
                    spans.append((start, start + size))
                    children.append((0, 0))
                    start += size
            node += 1
        self.points = points[self.order]
        self.centres, self.radii, self.spans, self.children = np.array(centres), np.array(radii), spans, children

    def bounds(self, query: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that the points of each node can have."""
        return product_bounds(query, self.norm, self.centres[first:last], self.radii[first:last])

    def search(
        self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
        floor: np.ndarray, k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``, the ``k`` best allowed points as ``(ids, scores)``.

        ``allowed`` and ``ids`` are in the order of ``self.order``.  Equal
        scores go to the smaller id.  Points that score below ``floor`` are
        known not to be among the best.  Nodes are visited by their highest
        possible score; one that cannot add to any window is left out.
        """
        least = np.maximum(low, floor)
        found = [(ids[:0], np.zeros(0)) for _ in low]
        heap = [(-np.inf, 0, -np.inf)]
        while heap:
            upper, node, lower = heapq.heappop(heap)
            if not ((-upper >= least) & (lower <= high)).any():
                continue
            first, last = self.children[node]
            if last:
                lowest, highest = self.bounds(query, first, last)
                useful = (highest[:, None] >= least) & (lowest[:, None] <= high)
                for child in np.flatnonzero(useful.any(axis=1)):
                    heapq.heappush(heap, (-highest[child], first + int(child), lowest[child]))
                continue
            start, end = self.spans[node]
            scores = self.points[start:end] @ query
            near = np.flatnonzero(allowed[start:end] & (scores >= least.min()) & (scores <= high.max()))
            if not len(near):
                continue
            scores, names = scores[near], ids[start:end][near]
            for window in range(len(low)):
                inside = (scores >= least[window]) & (scores <= high[window])
                if inside.any():
                    both = np.concatenate([found[window][0], names[inside]]), np.concatenate([found[window][1], scores[inside]])
                    best = np.lexsort((both[0], -both[1]))[:k]
                    found[window] = both[0][best], both[1][best]
                    if len(best) == k:
                        least[window] = max(least[window], found[window][1][-1])
        return found


def product_bounds(query: np.ndarray, norm: float, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner product of ``query`` with points of length ``norm`` within ``radii`` of ``centres``."""
    total = query @ query + norm * norm
    away = np.sqrt(np.maximum(total - 2 * (centres[:, :-1] @ query), 0.0))
    slack = 1e-9 * total
    return (total - (away + radii) ** 2) / 2 - slack, (total - np.maximum(away - radii, 0.0) ** 2) / 2 + slack
