"""Clustering many groups side by side."""

import random

import pytest

from orchard.operators import cluster as cl
from orchard.plans.cluster import species_varieties_job

SCHEMA = "point_id bigint, features array<double>, label string"


def _spread(rows, clusters):
    """Squared distances of all points to their cluster's mean."""
    members = {}
    for point_id, features, _ in rows:
        members.setdefault(clusters[point_id], []).append(features)
    total = 0.0
    for points in members.values():
        mean = [sum(x) / len(points) for x in zip(*points)]
        total += sum((a - b) ** 2 for p in points for a, b in zip(p, mean))
    return total


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sizes = {"few": 2, "Few": 40, "many": 900}
    out, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            centre = rng.choice([(0, 0), (5, 1), (2, 6)])
            out.append((i, [round(c + rng.gauss(0, 0.7), 2) for c in centre], label))
            i += 1
    return out + [(i + 1, out[0][1], "few"), (i + 2, out[50][1], "many"), (i + 3, [1.0, 1.0], None)]


def test_groups_are_clustered_on_their_own(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    exact = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate_summarized(table, 3, by=["label"]).collect()}
    rough = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate_summarized(table, 3, max_summaries=100, by=["label"]).collect()}
    for label, k in (("few", 2), ("Few", 3), ("many", 3)):
        own = [r for r in rows if r[2] == label]
        alone = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate_summarized(table.where(f"label = '{label}'"), 3).collect()}
        assert {r[0]: exact[r[0]] for r in own} == alone and len(set(alone.values())) == k
        assert len({rough[r[0]] for r in own}) == k
        assert _spread(own, rough) <= _spread(own, alone) + 0.05 * _spread(own, dict.fromkeys(alone, 0))
    assert len(exact) == len(rough) == len(rows) - 1


def test_varieties_are_described(spark, scratch, sf0001):
    from orchard.plans.cluster import points

    assigned = species_varieties_job(points(spark, sf0001), 2, f"{scratch}/varieties")
    described = spark.read.parquet(f"{scratch}/varieties")
    assert {(r["label"], r["cluster_id"]) for r in described.collect()} == {(r["label"], r["cluster_id"]) for r in assigned.collect()}
    assert described.groupBy().sum("n_points").first()[0] == assigned.count()
    with pytest.raises(ValueError):
        species_varieties_job(points(spark, sf0001), 0, f"{scratch}/varieties")


def test_cluster_counts_match_separate_runs(spark, rows):
    table = spark.createDataFrame([r for r in rows if r[2]], SCHEMA)
    labels = {r[0]: r[2] for r in rows if r[2]}
    got = {r["k"]: r for r in cl.compare_cluster_counts(table, 4).collect()}
    assert sorted(got) == [1, 2, 3, 4] and got[1]["variance_ratio"] is None
    for k, row in got.items():
        clusters = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate_summarized(table, k).collect()}
        assert row["spread"] == pytest.approx(_spread([r for r in rows if r[2]], clusters))
        groups = {}
        for p, c in clusters.items():
            groups.setdefault(c, []).append(labels[p])
        assert row["n_wrong"] == sum(len(g) - max(g.count(x) for x in set(g)) for g in groups.values())
    assert [k for k, r in got.items() if r["chosen"]] == [max((2, 3, 4), key=lambda k: got[k]["variance_ratio"])]


def test_cluster_counts_of_few_points(spark):
    table = spark.createDataFrame([(1, [0.0], "a"), (2, [0.0], "b"), (3, [4.0], "a")], SCHEMA)
    got = sorted(tuple(r) for r in cl.compare_cluster_counts(table, 5).collect())
    assert [r[:3] for r in got] == [(1, pytest.approx(32 / 3), 1), (2, 0.0, 1)] and got[0][4]
    assert not cl.compare_cluster_counts(table.where("point_id < 0"), 5).collect()
