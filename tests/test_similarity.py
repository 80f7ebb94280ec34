"""Movie similarities are summed where the ratings meet, not from shuffled pairs."""

import random

import pytest
from pyspark.sql import functions as F

from orchard.functions import corating as co
from orchard.operators import similarity as sim


def _shuffled_rows(spark, run) -> int:
    """Rows that the tasks of ``run`` wrote for shuffles."""
    df = run()
    df.collect()
    found, todo = 0, [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        metric = node.metrics().get("shuffleRecordsWritten")
        found += metric.get().value() if metric.isDefined() else 0
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


@pytest.mark.parametrize("measure", [sim.item_similarity, sim.cosine_similarity])
def test_pairs_of_busy_viewers_are_not_shuffled(spark, measure):
    rows = [(u, m, float((u * m) % 5)) for u in range(20) for m in range(150)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    assert _shuffled_rows(spark, lambda: measure(train)) < 20 * 150 * 149 / 4


def test_viewers_are_packed_for_block_pairs(spark, monkeypatch):
    """200 viewers who rated in 30 blocks each would be 93,000 rows for the 465 block pairs."""
    monkeypatch.setattr(sim, "BLOCK_MOVIES", 1)
    rows = [(u, m, float((u * m) % 5)) for u in range(200) for m in range(30)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    assert _shuffled_rows(spark, lambda: sim.item_neighbors(train, train.where("user_id = 3"), 5, 0.1)) < 40_000


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_any_block_size_gives_the_same_similarities(spark, monkeypatch, block):
    draw = random.Random(3)
    rated = {(u, m): draw.choice([1.0, 2.5, 4.0]) for u in range(60) for m in range(25) if draw.random() < (0.9 if u < 5 else 0.1)}
    train = spark.createDataFrame([(*k, r) for k, r in rated.items()], "user_id bigint, movie_id bigint, rating double")
    monkeypatch.setattr(sim, "BLOCK_MOVIES", block)
    want = {}
    for i in range(25):
        for j in range(i + 1, 25):
            both = [(rated[u, i], rated[u, j]) for u in range(60) if (u, i) in rated and (u, j) in rated]
            if both:
                x, y = ([p[s] - sum(q[s] for q in both) / len(both) for p in both] for s in (0, 1))
                equal = min(len({p[s] for p in both}) for s in (0, 1)) == 1
                norm = (sum(v * v for v in x) * sum(v * v for v in y)) ** 0.5
                want[i, j] = (len(both), 0.0 if equal else sum(a * b for a, b in zip(x, y)) / norm)
    got = {(r["movie_id"], r["neighbor_id"]): (r["n_common"], r["similarity"]) for r in sim.item_similarity(train).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and got[k][1] == pytest.approx(s, abs=1e-8) for k, (n, s) in want.items())


def test_no_similarity_is_a_negative_zero(spark):
    """These ratings are uncorrelated, but their sum of products falls just below 0."""
    x, y = (0.1, 0.2, 0.3), (0.7, 0.1, 0.7)
    rows = [(u, m, r) for m, ratings in ((1, x), (2, y)) for u, r in enumerate(ratings)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    assert [str(r["similarity"]) for r in sim.item_similarity(train).collect()] == ["0.0"]


def test_similar_movies_come_from_one_run_over_the_similarities(spark):
    train = spark.createDataFrame([(u, m, float((u * m) % 5)) for u in range(9) for m in range(6)], "user_id bigint, movie_id bigint, rating double")
    plan = sim.similar_movies_top_k(sim.cosine_similarity(train), 2, 0.1)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # Packing viewers and summing their ratings.


def test_only_questions_carry_viewers(spark):
    """Sums need no viewers' names, so these aren't shuffled with every rating."""
    rows = [(u, m, 3.0) for u in range(4) for m in range(3)]
    train = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    packed = sim._block_rows(train, F.lit(0.0), train.where("user_id = 3")).where(F.col("_kind") != co.MOVIES)
    named = {(r["_kind"] == co.RATINGS, len(r["users"]) > 0) for r in packed.select("_kind", "users").collect()}
    assert named == {(True, False), (False, True)}
