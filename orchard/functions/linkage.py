"""Weighted centroid-linkage merging of cluster summaries.

A summary is a weight (point count), a coordinate sum and an id (its smallest
point id).  Merging two summaries adds weights and sums, so the merged
centroid is exactly the mean of all member points.  This is the sequential
core of agglomerative clustering; callers reduce points to summaries on Spark
and run this in one task per group.

The pair to merge next has the least squared centroid distance, compared after
rounding to 9 places, with ties to the smallest (smaller id, larger id).  For
one cluster that means: nearest by rounded distance, ties to the smaller id.
Each cluster looks up its nearest neighbour when it forms, and again only when
its turn comes and that neighbour has changed.  The next pair is always among
these: whichever of the two formed later has seen the other.  Centroids are
kept in boxes of nearby ones, so a lookup compares few of them.
"""

from __future__ import annotations

import heapq
import math

import numpy as np

DIGITS = 9
_LEAST_BOX = 32


class _Boxes:
    """Centroids in boxes of nearby ones, each with the bounds of what it ever held."""

    def __init__(self, ids: np.ndarray, centroids: np.ndarray, clusters: np.ndarray):
        size = max(_LEAST_BOX, math.isqrt(len(clusters)))
        pending, parts = [clusters], []
        while pending:
            part = pending.pop()
            if len(part) <= size:
                parts.append(part)
                continue
            inside = centroids[part]
            axis = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
            halves = np.argpartition(inside[:, axis], len(part) // 2)
            pending += [part[halves[:len(part) // 2]], part[halves[len(part) // 2:]]]
        self.clusters = parts
        self.ids = [ids[part] for part in parts]
        self.points = [np.ascontiguousarray(centroids[part].T) for part in parts]
        self.low = np.stack([x.min(axis=1) for x in self.points], axis=1)
        self.high = np.stack([x.max(axis=1) for x in self.points], axis=1)
        self.place = {c: (i, j) for i, part in enumerate(parts) for j, c in enumerate(part.tolist())}

    def remove(self, cluster: int) -> None:
        box, at = self.place.pop(cluster)
        self.points[box][:, at] = np.inf

    def move(self, cluster: int, centroid: np.ndarray) -> None:
        box, at = self.place[cluster]
        self.points[box][:, at] = centroid
        self.low[:, box] = np.minimum(self.low[:, box], centroid)
        self.high[:, box] = np.maximum(self.high[:, box], centroid)

    def nearest(self, cluster: int) -> tuple[float, int]:
        """Rounded squared distance and number of the nearest other cluster, ties to the smallest id; -1 if there is none."""
        own, at = self.place[cluster]
        x = self.points[own][:, at].copy()
        gap = np.maximum(np.maximum(self.low - x[:, None], x[:, None] - self.high), 0.0)
        apart = np.einsum("ij,ij->j", gap, gap)
        best, best_id, found = np.inf, 0, -1
        # What rounds to the same distance lies within this of it.
        reach = lambda d: d * (1 + 1e-12) + 2 * 10.0 ** -DIGITS

        def look(box: int) -> None:
            nonlocal best, best_id, found
            total = 0.0
            for column, v in zip(self.points[box], x.tolist()):
                delta = column - v
                total = total + delta * delta
            if box == own:
                total[at] = np.inf
            least = total.min()
            if least > reach(best) or not least < np.inf:
                return
            close = np.flatnonzero(total <= reach(least))
            for d, name, i in zip(np.round(total[close], DIGITS).tolist(), self.ids[box][close].tolist(), close.tolist()):
                if found < 0 or (d, name) < (best, best_id):
                    best, best_id, found = d, name, int(self.clusters[box][i])

        look(own)
        near = np.flatnonzero(apart <= reach(best))
        for box in near[np.argsort(apart[near])].tolist():
            if box != own and apart[box] <= reach(best):
                look(box)
        return best, found


def centroid_linkage(
    ids: np.ndarray, weights: np.ndarray, sums: np.ndarray, k: int, history: bool = False
) -> tuple[np.ndarray, list[tuple[int, int, float, int]]]:
    """Merge summaries until ``max(k, 1)`` clusters remain.

    Returns the final cluster id of every input summary and, when asked, the
    merges in order as ``(left_id, right_id, sq_dist, merged_size)``.
    """
    n = len(ids)
    ids = np.asarray(ids, dtype=np.int64).copy()
    w = np.asarray(weights, dtype=np.float64).copy()
    s = np.asarray(sums, dtype=np.float64).reshape(n, -1).copy()
    c = s / w[:, None] if n else s
    target = max(int(k), 1)
    merges: list[tuple[int, int, float, int]] = []
    if n <= target:
        return ids, merges

    boxes = _Boxes(ids, c, np.arange(n))
    # How often a cluster has changed, -1 once it is merged into another.
    version = [0] * n
    name = ids.tolist()
    queue: list[tuple] = []

    def ask(x: int) -> None:
        distance, y = boxes.nearest(x)
        if y >= 0:
            heapq.heappush(queue, (distance, min(name[x], name[y]), max(name[x], name[y]), x, version[x], y, version[y]))

    for x in range(n):
        ask(x)
    joined, remaining, built = [], n, n
    while remaining > target and queue:
        best, _, _, x, x_version, y, y_version = heapq.heappop(queue)
        if version[x] != x_version:
            continue
        if version[y] != y_version:
            ask(x)
            continue
        a, b = (x, y) if name[x] < name[y] else (y, x)
        w[a] += w[b]
        s[a] += s[b]
        c[a] = s[a] / w[a]
        version[a] += 1
        version[b] = -1
        joined.append((a, b))
        remaining -= 1
        if history:
            merges.append((name[a], name[b], float(best), int(round(w[a]))))
        boxes.remove(b)
        boxes.move(a, c[a])
        if remaining * 2 < built:
            boxes, built = _Boxes(ids, c, np.array(sorted(boxes.place))), remaining
        ask(a)

    roots = np.arange(n)
    for a, b in reversed(joined):
        roots[b] = roots[a]
    return ids[roots], merges
