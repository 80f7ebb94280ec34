"""Streaming jobs restart from their checkpoint without loss or double counting."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import _norm
from orchard.operators import ratings as rt
from orchard.sources.tables import MOVIE_RATINGS, read_table
from orchard.streaming import jobs


def _events(spark, rows):
    return spark.createDataFrame(rows, MOVIE_RATINGS)


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def test_restart_keeps_tables_exact(spark, scratch):
    t0 = dt.datetime(2021, 3, 1, 12, 0, 0)
    later = t0 + dt.timedelta(days=3)
    # Made-up rating events; the second upload re-sends two rows of the first and re-rates a key.
    first = [
        (1, 10, 4.0, t0, t0), (1, 11, 3.0, t0, t0), (2, 10, None, t0, t0),
        (3, 12, 5.0, None, t0), (4, 10, 1.0, t0 - dt.timedelta(days=5), t0),
    ]
    second = [
        (1, 10, 4.0, t0, t0), (3, 12, 5.0, None, t0),
        (1, 10, 2.0, later, later), (5, 11, 0.0, later, later), (2, 10, 3.5, later, later),
    ]
    landing = f"{scratch}/landing"
    stream = lambda: spark.readStream.schema(MOVIE_RATINGS).option("maxFilesPerTrigger", 1).parquet(landing)

    _events(spark, first).coalesce(1).write.parquet(landing)
    for run in range(2):
        jobs._run(jobs.keep_clean_ratings(stream(), f"{scratch}/clean", f"{scratch}/ck_r"))
        jobs._run(jobs.keep_viewer_baskets(stream(), f"{scratch}/baskets", f"{scratch}/ck_b"))
        jobs._run(jobs.keep_late_rows(stream(), f"{scratch}/late", f"{scratch}/ck_l"))
        if run == 0:
            _events(spark, second).coalesce(1).write.mode("append").parquet(landing)

    everything = _events(spark, first + second)
    clean = jobs.read_keyed_log(spark, f"{scratch}/clean", ["user_id", "movie_id"])
    cols = ["user_id", "movie_id", "rating", "n_events"]
    assert _rows(clean, cols) == _rows(rt.clean_ratings(everything), cols)

    stats = _rows(jobs.movie_rating_stats(spark, f"{scratch}/clean"), ["movie_id", "n_viewers", "mean_rating"])
    expected = rt.clean_ratings(everything).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_viewers"), F.avg("rating").alias("mean_rating")
    )
    assert [s[:2] for s in stats] == [e[:2] for e in _rows(expected, ["movie_id", "n_viewers", "mean_rating"])]

    baskets = {r["basket_id"]: list(r["items"]) for r in jobs.read_keyed_log(spark, f"{scratch}/baskets", ["basket_id"]).collect()}
    assert baskets == {1: [10, 11], 2: [10], 3: [12], 4: [10], 5: [11]}

    late = _rows(spark.read.parquet(f"{scratch}/late"), ["user_id", "reason", "delay_seconds"])
    assert late == [(3, "no_event_time", None), (4, "late", 5 * 86400)]


def test_an_old_file_after_newer_ones_counts_in_full(spark, scratch):
    t0 = dt.datetime(2021, 3, 1, 12, 0, 0)
    day = dt.timedelta(days=1)
    # Made-up rating events: three newer files, then one from before them all.
    files = [[(1, i, 4.0, t0 + i * 20 * day, t0 + i * 20 * day), (2, i, 2.0, None, t0 + i * 20 * day)] for i in (2, 3, 4)]
    files.append([(3, 1, 5.0, t0, t0), (4, 1, 1.0, t0 - 3 * day, t0), (5, 1, 1.0, t0 + 40 * day, t0 + 40 * day)])
    landing = f"{scratch}/landing"
    stream = lambda: spark.readStream.schema(MOVIE_RATINGS).parquet(landing)
    for rows in files:
        _events(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs._run(jobs.keep_daily_ratings(stream(), f"{scratch}/daily", f"{scratch}/ck_d"))
    at = lambda n: (t0 + n * day).date()
    days = [(at(0), 1, 5.0), (at(40), 2, 2.5), (at(60), 1, 4.0), (at(80), 1, 4.0)]
    assert _rows(jobs.daily_ratings(spark, f"{scratch}/daily"), ["day", "n_rows", "mean_rating"]) == days
    # The last day is still open.
    assert _rows(jobs.closed_days(spark, f"{scratch}/daily"), ["day", "n_rows", "mean_rating"]) == days[:3]
    late = _rows(spark.read.parquet(f"{scratch}/daily/late"), ["user_id", "reason"])
    assert late == [(2, "no_event_time")] * 3 + [(4, "late")]


def test_days_close_at_the_same_time_in_every_time_zone(spark, scratch):
    t0 = dt.datetime(2021, 3, 1, 12, 0, 0)
    # Made-up events; the second is loaded exactly a day after the end of the first one's day.
    events = _events(spark, [(1, 1, 4.0, t0, t0), (2, 1, 4.0, t0 + dt.timedelta(days=1.5), t0 + dt.timedelta(days=1.5))])
    events.coalesce(1).write.parquet(f"{scratch}/landing")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        stream = spark.readStream.schema(MOVIE_RATINGS).parquet(f"{scratch}/landing")
        jobs._run(jobs.keep_daily_ratings(stream, f"{scratch}/daily", f"{scratch}/ck"))
        assert [r["day"] for r in jobs.closed_days(spark, f"{scratch}/daily").collect()] == [t0.date()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_replayed_batch_changes_nothing(spark, scratch):
    t0 = dt.datetime(2021, 3, 1, 12, 0, 0)
    # Made-up events in two batches, and a crash before the second one is committed.
    for i in range(2):
        rows = [(u, 1, float(u), t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=i, hours=u * 20)) for u in range(4)]
        _events(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(MOVIE_RATINGS).parquet(f"{scratch}/landing")
        jobs._run(jobs.keep_daily_ratings(stream, f"{scratch}/daily", f"{scratch}/ck"))
    tables = lambda: [_rows(t, t.columns) for t in (jobs.daily_ratings(spark, f"{scratch}/daily"), spark.read.parquet(f"{scratch}/daily/late").drop("batch_id"))]
    before = tables()
    for name in ("1", ".1.crc"):
        os.remove(f"{scratch}/ck/commits/{name}")
    jobs._run(jobs.keep_daily_ratings(stream, f"{scratch}/daily", f"{scratch}/ck"))
    assert tables() == before and [r[1] for r in before[0]] == [2, 2]


def test_estimated_supports_keep_their_bounds_over_a_restart(spark, scratch, sf001):
    ratings = read_table(spark, sf001, "movie_ratings")
    # The second upload repeats viewers of the first.
    for part in (ratings.where("user_id % 3 < 2"), ratings.where("user_id % 3 > 0")):
        part.coalesce(2).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(MOVIE_RATINGS).parquet(f"{scratch}/landing")
        jobs._run(jobs.keep_estimated_support(stream, f"{scratch}/support", f"{scratch}/ck"))
    true = {r[0]: r[1] for r in ratings.groupBy("movie_id").agg(F.count_distinct("user_id")).collect()}
    slack = 0.001 * ratings.select("user_id").distinct().count()
    got = {r["item"]: r["est_support"] for r in jobs.estimated_frequent_movies(spark, f"{scratch}/support", 40).collect()}
    assert got and {m for m, n in true.items() if n >= 40} <= set(got)
    assert all(true[m] >= 40 - slack and abs(true[m] - n) <= slack for m, n in got.items())


def test_each_week_is_listed_when_it_closes(spark, scratch):
    monday = dt.datetime(2021, 3, 1)
    # Made-up events: (viewer, movie, day).  Each upload ends with a row that closes the weeks before it.
    uploads = [[(1, 10, 0), (2, 10, 1), (1, 11, 2), (1, 10, 3), (9, 99, 8)], [(1, 10, 9), (2, 11, 9), (3, 11, 10), (9, 99, 22)]]
    for rows in uploads:
        events = [(u, m, 4.0, monday + dt.timedelta(days=d), monday + dt.timedelta(days=d)) for u, m, d in rows]
        _events(spark, events).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(MOVIE_RATINGS).parquet(f"{scratch}/landing")
        jobs._run(jobs.keep_trending_movies(stream, f"{scratch}/weeks", f"{scratch}/ck"))
    columns = ["week_start", "movie_id", "n_viewers", "rise", "rank"]
    first, second, last = (monday.date() + dt.timedelta(days=d) for d in (0, 7, 21))
    closed = [(first, 10, 2, 2, 1), (first, 11, 1, 1, 2), (second, 11, 2, 1, 1), (second, 99, 1, 1, 2)]
    assert _rows(spark.read.parquet(f"{scratch}/weeks/closed"), columns) == closed
    assert _rows(jobs.trending_movies(spark, f"{scratch}/weeks"), columns) == [*closed, (last, 99, 1, 1, 1)]


def test_state_is_kept_on_disk_unless_the_session_chooses_a_store(spark, scratch):
    t0 = dt.datetime(2021, 3, 1, 12, 0, 0)
    key = "spark.sql.streaming.stateStore.providerClass"
    memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    _events(spark, [(1, 10, 4.0, t0, t0)]).coalesce(1).write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(MOVIE_RATINGS).parquet(f"{scratch}/landing")

    def stored(name):
        """The kinds of files in which a run saves its state."""
        jobs._run(jobs.keep_clean_ratings(stream, f"{scratch}/{name}", f"{scratch}/ck_{name}"))
        files = [f for _, _, names in os.walk(f"{scratch}/ck_{name}/state/0") for f in names if not f.startswith((".", "_"))]
        return {f.rsplit(".", 1)[-1] for f in files} & {"zip", "delta"}

    assert spark.conf.get(key, None) is None
    assert stored("disk") == {"zip"}
    assert spark.conf.get(key, None) is None
    try:
        spark.conf.set(key, memory)
        assert stored("memory") == {"delta"}
        assert spark.conf.get(key) == memory
    finally:
        spark.conf.unset(key)


def test_numbers_of_a_keyed_log_are_read_without_sorting(spark, scratch):
    row = "user_id bigint, movie_id bigint, rating double, n_events bigint"
    # Made-up upserts: the second batch changes one key, to a null rating.
    for batch, rows in enumerate([[(1, 10, 4.0, 1), (1, 11, 3.0, 1)], [(1, 10, None, 2)]]):
        jobs._write_batch(spark.createDataFrame(rows, row), f"{scratch}/log", batch)
    current = jobs.read_keyed_log(spark, f"{scratch}/log", ["user_id", "movie_id"])
    assert sorted(map(tuple, current.collect()), key=lambda r: r[1]) == [(1, 10, None, 2), (1, 11, 3.0, 1)]
    assert "Sort" not in current._jdf.queryExecution().executedPlan().toString()
