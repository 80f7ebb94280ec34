"""Merging gives the nearest pair every time without comparing all clusters."""

import numpy as np

from orchard.functions import linkage


def _all_pairs(ids, weights, sums, k):
    """The merges found by comparing every pair before each of them."""
    held = {int(i): (w, s) for i, w, s in zip(ids, weights, sums)}
    merges = []
    while len(held) > k:
        centre = {i: s / w for i, (w, s) in held.items()}
        names = sorted(held)
        d, a, b = min((float(np.round(((centre[i] - centre[j]) ** 2).sum(), 9)), i, j) for n, i in enumerate(names) for j in names[n + 1:])
        held[a] = (held[a][0] + held[b][0], held[a][1] + held.pop(b)[1])
        merges.append((a, b, d, int(held[a][0])))
    return merges


def test_merges_equal_those_of_all_pairs():
    draw = np.random.default_rng(2)
    for digits in (0, 1, 3):
        # Few digits give many equal distances.
        x = np.round(draw.normal(0, 1, (70, 2)), digits)
        ids, weights = draw.permutation(200)[:70], draw.integers(1, 4, 70).astype(float)
        sums = x * weights[:, None]
        assert linkage.centroid_linkage(ids, weights, sums, 3, True)[1] == _all_pairs(ids, weights, sums, 3)


def test_merging_compares_few_centroids(monkeypatch):
    """9,000 vectors have 40 million pairs, and comparing a new cluster with all others takes as many again."""
    compared, rounded = [], np.round
    monkeypatch.setattr(np, "round", lambda x, *digits: compared.append(np.size(x)) or rounded(x, *digits))
    x = np.random.default_rng(4).normal(0, 1, (9_000, 3))
    labels, _ = linkage.centroid_linkage(np.arange(9_000), np.ones(9_000), x, 5)
    assert len(set(labels.tolist())) == 5
    assert sum(compared) < 4_000_000
