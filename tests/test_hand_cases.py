"""Small hand-worked cases with answers computed on paper."""

import math

import pytest
from pyspark.sql import functions as F

from orchard.operators import baskets as bk
from orchard.operators import cluster as cl
from orchard.operators import evaluate as ev
from orchard.operators import itemsets as its
from orchard.operators import ratings as rt
from orchard.operators import recommend as rc
from orchard.operators import similarity as sim
from orchard.sources import landed
from files import read_text_file


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint")


def _sets(df):
    return {(tuple(r["itemset"]), r["support"]) for r in df.collect()}


# --- baskets and itemsets -------------------------------------------------------

BASKET_ROWS = [(1, 9), (1, 9), (1, 20), (1, 100), (2, 9), (2, 20), (2, 100), (3, 7), (3, 9), (3, 20),
               (4, 9), (4, 20), (5, 7), (5, 9), (5, 20), (6, 7), (6, 9)]


@pytest.fixture()
def segment_baskets(spark):
    users = spark.createDataFrame(
        [(1, "M"), (2, "M"), (3, "M"), (4, "F"), (5, "F"), (7, " M ")], "user_id bigint, gender string"
    )
    pairs = bk.interactions(_pairs(spark, BASKET_ROWS))
    return pairs, users


def test_male_viewer_baskets_at_support_two(spark, segment_baskets):
    pairs, users = segment_baskets
    baskets = bk.baskets_by_user(bk.segment_interactions(pairs, users, "M"))
    found = _sets(its.frequent_itemsets(baskets, 2))
    assert found == {((9,), 3), ((20,), 3), ((100,), 2), ((9, 20), 3), ((9, 100), 2), ((20, 100), 2), ((9, 20, 100), 2)}
    lines = [r["line"] for r in its.itemsets_by_size(its.frequent_itemsets(baskets, 2)).orderBy("size").collect()]
    assert lines == ["(9),(20),(100)", "(9,20),(9,100),(20,100)", "(9,20,100)"]


def test_female_movie_baskets_transposed(spark, segment_baskets):
    pairs, users = segment_baskets
    baskets = bk.baskets_by_item(bk.segment_interactions(pairs, users, "F"))
    assert _sets(its.frequent_itemsets(baskets, 2)) == {((4,), 2), ((5,), 3), ((4, 5), 2)}


def test_nothing_frequent_gives_no_rows_and_empty_file(spark, segment_baskets, scratch):
    pairs, users = segment_baskets
    baskets = bk.baskets_by_user(bk.segment_interactions(pairs, users, "M"))
    assert its.frequent_itemsets(baskets, 4).count() == 0
    lines = its.write_itemsets(its.frequent_itemsets(baskets, 4), f"{scratch}/case1_4.txt")
    assert lines.count() == 0
    assert read_text_file(spark, f"{scratch}/case1_4.txt") == []


def test_exact_support_threshold_is_inclusive(spark):
    rows = [(b, 1000 + (b % 3)) for b in range(100)] + [(b, 7) for b in range(7)]
    baskets = bk.baskets_by_user(_pairs(spark, rows))
    found = dict(((tuple(r["itemset"]), r["support"]) for r in its.frequent_itemsets(baskets, 7).collect()))
    assert found[(7,)] == 7


def test_miners_agree_on_segments_and_chunks(spark, segment_baskets):
    pairs, _ = segment_baskets
    baskets = bk.baskets_by_user(pairs)
    reference = _sets(its.frequent_itemsets(baskets, 2))
    assert _sets(its.levelwise_itemsets(baskets, 2)) == reference
    for chunks in (1, 2, 3, 7):
        assert _sets(its.son_itemsets(baskets, 2, chunks)) == reference
    with pytest.raises(ValueError):
        its.son_itemsets(baskets, 2, 0)
    with pytest.raises(ValueError):
        its.frequent_itemsets(baskets, 0)


def test_extend_unites_any_two_sets_without_subset_test(spark):
    level = spark.createDataFrame([([1, 2],), ([2, 3],), ([5, 6],)], "itemset array<bigint>")
    got = {tuple(r["itemset"]) for r in its.extend_itemsets(level, 2).collect()}
    assert got == {(1, 2, 3)}


# --- ratings and item-based prediction --------------------------------------------

def _train(spark):
    rows = [(1, 1, 5.0), (1, 2, 4.0), (1, 3, 2.0), (2, 1, 4.0), (2, 2, 3.0), (2, 3, 3.0),
            (3, 1, 3.0), (3, 2, 2.0), (3, 3, 4.0), (4, 2, 2.0), (4, 3, 1.0)]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_clean_ratings_dedupes_copies_and_averages_rerates(spark):
    # Made-up rating events: a re-sent copy, a re-rating, a null and a zero rating.
    ts = "timestamp '2020-01-01 00:00:00'"
    events = spark.sql(
        f"""SELECT * FROM VALUES
        (1L, 1L, 4.0D, {ts}, {ts}), (1L, 1L, 4.0D, {ts}, {ts}), (1L, 1L, 2.0D, {ts}, {ts} + interval 1 day),
        (2L, 1L, CAST(NULL AS DOUBLE), {ts}, {ts}), (3L, 1L, 0.0D, CAST(NULL AS TIMESTAMP), {ts})
        AS t(user_id, movie_id, rating, rated_at, loaded_at)"""
    )
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["n_events"]) for r in rt.clean_ratings(events).collect()}
    assert got == {(1, 1): (3.0, 2), (3, 1): (0.0, 1)}


def test_item_cf_worked_example(spark):
    train = _train(spark)
    queries = _pairs(spark, [(4, 1), (99, 1), (4, 99), (99, 99), (4, 1)])
    base = {(r["user_id"], r["movie_id"]): r["prediction"] for r in rc.predict_baseline(train, queries).collect()}
    assert base[(4, 1)] == pytest.approx(2.5)
    assert base[(99, 1)] == pytest.approx(4.0)
    assert base[(4, 99)] == pytest.approx(1.5)
    assert base[(99, 99)] == pytest.approx(3.0)
    cf = {(r["user_id"], r["movie_id"]): (r["prediction"], r["n_neighbors"]) for r in rc.predict_item_cf(train, queries).collect()}
    assert len(cf) == 4
    assert cf[(4, 1)] == (pytest.approx(3.25), 1)
    assert cf[(99, 1)] == (pytest.approx(4.0), 0)
    assert cf[(4, 99)] == (pytest.approx(1.5), 0)


def test_pearson_similarity_uses_co_rater_means(spark):
    got = {(r["movie_id"], r["neighbor_id"]): r["similarity"] for r in sim.item_similarity(_train(spark)).collect()}
    assert got[(1, 2)] == pytest.approx(1.0)
    assert got[(1, 3)] == pytest.approx(-1.0)
    assert all(-1.0 <= v <= 1.0 for v in got.values())


def test_constant_ratings_give_zero_similarity(spark):
    train = spark.createDataFrame(
        [(1, 1, 10 / 3), (2, 1, 10 / 3), (3, 1, 10 / 3), (1, 2, 1.0), (2, 2, 2.0), (3, 2, 5.0)],
        "user_id bigint, movie_id bigint, rating double",
    )
    row = sim.item_similarity(train).collect()[0]
    assert (row["n_common"], row["similarity"]) == (3, 0.0)


def test_clamp_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 1, 7.0), (1, 2, -1.0), (1, 3, None), (1, 4, 2.5)], "user_id bigint, movie_id bigint, prediction double")
    got = {r["movie_id"]: r["prediction"] for r in rc.clamp_predictions(df).collect()}
    assert got == {1: 5.0, 2: 0.0, 3: None, 4: 2.5}


# --- evaluation -----------------------------------------------------------------

def test_error_histogram_and_metrics(spark):
    errors = spark.createDataFrame([(e,) for e in (0.0, 0.5, 1.0, -2.5, 4.0, -6.0)], "error double")
    hist = [r["n"] for r in ev.error_histogram(errors).orderBy("bucket").collect()]
    assert hist == [2, 1, 1, 0, 2]
    m = ev.error_metrics(errors).first()
    assert m["n"] == 6
    assert m["mse"] == pytest.approx(9.916667, abs=1e-6)
    assert m["rmse"] == pytest.approx(3.149074, abs=1e-6)


def test_error_metrics_of_nothing(spark):
    m = ev.error_metrics(spark.createDataFrame([], "error double")).first()
    assert (m["n"], m["mse"], m["rmse"]) == (0, None, None)
    assert [r["n"] for r in ev.error_histogram(spark.createDataFrame([], "error double")).collect()] == [0] * 5


# --- clustering -----------------------------------------------------------------

def _points(spark, coords, labels):
    rows = [(i, [float(x) for x in c], lab) for i, (c, lab) in enumerate(zip(coords, labels))]
    return spark.createDataFrame(rows, "point_id bigint, features array<double>, label string")


def test_centroid_is_true_mean_and_report(spark, scratch):
    pts = _points(spark, [(10, 0, 0, 0), (11, 0, 0, 0), (13, 0, 0, 0), (20, 0, 0, 0), (21.5, 0, 0, 0)], "aabbb")
    assign = {r["point_id"]: r["cluster_id"] for r in cl.agglomerate(pts, 2).collect()}
    assert assign == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3}
    members = cl.cluster_members(pts, cl.agglomerate(pts, 2))
    labels = cl.cluster_labels(members)
    assert cl.misassigned_count(labels).first().asDict() == {"n_points": 5, "n_wrong": 1}
    lines = [r["line"] for r in cl.cluster_report_lines(members, labels).orderBy("line_no").collect()]
    assert lines[0] == "Cluster: a"
    assert lines[1:4] == ["[10.0, 0.0, 0.0, 0.0, a]", "[11.0, 0.0, 0.0, 0.0, a]", "[13.0, 0.0, 0.0, 0.0, b]"]
    assert lines[-1] == "Number of points wrongly assigned:1"


def test_same_majority_label_clusters_both_listed(spark):
    pts = _points(spark, [(10, 0, 0, 0), (11, 0, 0, 0), (13, 0, 0, 0), (20, 0, 0, 0), (21.5, 0, 0, 0)], "aaaaa")
    members = cl.cluster_members(pts, cl.agglomerate(pts, 2))
    lines = [r["line"] for r in cl.cluster_report_lines(members, cl.cluster_labels(members)).collect()]
    assert sum(1 for line in lines if line == "Cluster: a") == 2


def test_identical_points_merge_first_and_k_above_n(spark):
    pts = _points(spark, [(1, 1), (5, 5), (1, 1), (9, 9), (1, 1)], "xxxxx")
    assert {r["cluster_id"] for r in cl.agglomerate(pts, 10).collect()} == {0, 1, 2, 3, 4}
    best = cl.closest_pair(pts).first()
    assert (best["left_id"], best["right_id"], best["sq_dist"]) == (0, 2, 0.0)


def test_close_points_and_an_outlier_give_k_clusters(spark):
    pts = _points(spark, [(i * 1e-9, 0.0) for i in range(50)] + [(1e6, 0.0)], "a" * 51)
    for most in (5, 20, 2000):
        got = cl.agglomerate_summarized(pts, 5, max_summaries=most).collect()
        assert len({r["cluster_id"] for r in got}) == 5
        assert [r["cluster_id"] for r in got if r["point_id"] == 50] == [50]


# --- landed files ---------------------------------------------------------------

def test_landed_readers_on_dirty_lines(spark):
    # Made-up upload lines: headers that recur, padding, a carriage return, junk and overflow.
    rows = [
        ("ratings.csv", 1, "userId,movieId,rating,timestamp"), ("ratings.csv", 2, " 7 ,42, 3.5 ,1\r"),
        ("ratings.csv", 3, "7,43,,1"), ("ratings.csv", 4, "userId,movieId"), ("ratings.csv", 5, "8,44,nan,1"),
        ("ratings.csv", 6, "99999999999999999999,1,2.0"), ("ratings.csv", 7, "+9,45,1e0,x,y"),
        ("ratings.dat", 1, "7::42::4::100"), ("ratings.dat", 2, "7::x::4"), ("ratings.dat", 3, "NULL"),
        ("users.dat", 1, "7:: F ::25"), ("users.dat", 2, "8::::25"), ("users.dat", 3, "#comment"),
        ("testing.csv", 1, "7,42"), ("testing.csv", 2, "userId"), ("testing.csv", 3, "7"),
        ("specimens.data", 5, "1.0,2.0,3.0,4.0,  alba\t"), ("specimens.data", 2, "1.0,2.0,3.0,inf,alba"),
        ("specimens.data", 9, "5,6,7,8,Rubra ,extra"), ("other.txt", 1, "7,42"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert [tuple(r) for r in landed.read_ratings(lines).orderBy("line_no").collect()] == [(2, 7, 42, 3.5), (7, 9, 45, 1.0)]
    assert [tuple(r) for r in landed.read_interactions(lines).collect()] == [(1, 7, 42)]
    assert sorted(tuple(r) for r in landed.read_users(lines).collect()) == [(1, 7, "F"), (2, 8, None)]
    assert [tuple(r) for r in landed.read_pairs(lines).collect()] == [(1, 7, 42)]
    points = [tuple(r) for r in landed.read_points(lines).orderBy("point_id").collect()]
    assert points == [(0, 5, [1.0, 2.0, 3.0, 4.0], "alba"), (1, 9, [5.0, 6.0, 7.0, 8.0], "Rubra")]
    summary = {r["file_name"]: tuple(r)[1:] for r in landed.ingest_summary(lines).collect()}
    assert summary["ratings.csv"] == (7, 2, 2, 3)
    assert summary["other.txt"] == (1, 0, 0, 1)
    quarantined = {(r["file_name"], r["line_no"]) for r in landed.quarantine_landed_lines(lines).collect()}
    assert ("ratings.csv", 3) in quarantined and ("other.txt", 1) in quarantined
    assert sum(v[0] for v in summary.values()) == lines.count()


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"))
    from orchard.operators.indexing import with_row_index

    rows = with_row_index(df, ["k"], "i").orderBy("i").collect()
    assert [r["i"] for r in rows] == list(range(5000))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)
    assert math.isfinite(len(rows))


def test_lines_from_text_files(spark, scratch):
    import os

    folder = os.path.join(scratch, "upload")
    os.makedirs(folder)
    # Made-up upload with a header, a junk line and a padded rating.
    with open(os.path.join(folder, "ratings.csv"), "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n7,42,3.5,1\nNULL\n 8 ,43,4.0,2\n")
    lines = landed.lines_from_text(spark, folder)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()][:2] == [
        ("ratings.csv", 1, "userId,movieId,rating,timestamp"), ("ratings.csv", 2, "7,42,3.5,1")]
    assert [tuple(r) for r in landed.read_ratings(lines).orderBy("line_no").collect()] == [(2, 7, 42, 3.5), (4, 8, 43, 4.0)]


def test_centroids_of_given_clusters(spark):
    pts = _points(spark, [(0, 0), (2, 0), (10, 10), (0, 2)], "aaab")
    assign = spark.createDataFrame([(0, 0), (1, 0), (3, 0), (2, 2)], "point_id bigint, cluster_id bigint")
    got = {r["cluster_id"]: (r["size"], list(r["centroid"])) for r in cl.merge_clusters(pts, assign).collect()}
    assert got == {0: (3, [pytest.approx(2 / 3), pytest.approx(2 / 3)]), 2: (1, [10.0, 10.0])}


def test_lines_from_text_keep_order_across_splits(spark, scratch):
    import os

    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "ratings.dat"), "w") as fh:
        for i in range(20000):
            fh.write(f"{i}::{i % 97}::3::0\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(32 * 1024))
    try:
        lines = landed.lines_from_text(spark, folder)
        rows = landed.read_interactions(lines).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [(r["line_no"], r["user_id"]) for r in rows] == [(i + 1, i) for i in range(20000)]
