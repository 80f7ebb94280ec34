"""Structured Streaming jobs that keep the rating tables current.

Every job reads a stream of rating events (``movie_ratings`` rows), keeps its
state in the query's checkpoint, and writes through ``foreachBatch`` or a file
sink, so a stopped job restarts from saved progress without loss or double
counting:

* keyed tables are logs of per-batch upserts under ``<table>/batch_id=N``;
  a replayed batch overwrites its own partition, and the current table is the
  latest row per key (:func:`read_keyed_log`);
* additive tables are logs of per-batch changes, written the same way;
* append-only outputs use the exactly-once parquet file sink.

Every job has one state store.  Re-sent identical rows are recognised by it: as
equal members of a key's set, or by stream de-duplication on all columns.  State
grows with the stream, so it is kept on the executors' disks unless the session
names another state store provider.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.operators.ratings import KEYS
from orchard.plans.itemsets import support_for
from orchard.session import job_folder
from orchard.sources import tables
from orchard.sources.replay import replay_files

EVENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
DAY_MICROS = 86_400_000_000
ON_TIME_MICROS = DAY_MICROS
# A stored table is replayed in about this many batches, from files of about this many rows.
REPLAY_BATCHES = 4
REPLAY_FILE_ROWS = 1_000_000
# Base-2 logarithm of the buckets in a movie's distinct-viewer sketch: at most one megabyte a movie.
SUPPORT_SKETCH_BITS = 21
_STATE_STORE = "spark.sql.streaming.stateStore"
# State on disk, with a limit on its caches.  Counting the stored rows would need a lookup for every write.
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started meanwhile keep their state on disk; what the session has set itself stays as it is."""
    added = {k: v for k, v in _STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _start(
    frame, checkpoint: str, mode: str, sink=None, path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Start a query; ``trigger`` takes ``DataStreamWriter.trigger`` arguments (default: all available input)."""
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with _state_on_disk(frame.sparkSession):
        if sink is not None:
            return writer.foreachBatch(sink).start()
        return writer.format("parquet").start(path)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_keyed_log(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current keyed table: for each key, its row from the latest batch."""
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    # A key has one row in a batch, so its values come from the same row.  Unlike a struct of them, numbers need no sort.
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


# ---------------------------------------------------------------------------
# Per-key ratings and per-movie statistics
# ---------------------------------------------------------------------------


def keep_clean_ratings(events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain one averaged rating per key as a keyed table.

    The state holds each key's distinct rating rows, so re-sent copies change nothing, whenever they come.
    """
    rows = F.collect_set(F.struct("rating", "rated_at", "loaded_at"))
    per_key = events.filter(F.col("rating").isNotNull()).groupBy(*KEYS).agg(rows.alias("_rows"))
    total = F.aggregate("_rows", F.lit(0.0), lambda acc, r: acc + r["rating"])
    rated = per_key.select(*KEYS, (total / F.size("_rows")).alias("rating"), F.size("_rows").cast("bigint").alias("n_events"))
    return _start(rated, checkpoint, "update", lambda b, i: _write_batch(b, table, i), trigger=trigger)


def movie_rating_stats(spark: SparkSession, clean_table: str) -> DataFrame:
    """Current per-movie key count and mean of key averages, from the table of clean ratings."""
    return read_keyed_log(spark, clean_table, KEYS).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_viewers"), F.avg("rating").alias("mean_rating")
    )


# ---------------------------------------------------------------------------
# Baskets and movie support
# ---------------------------------------------------------------------------


def keep_viewer_baskets(events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain each viewer's ascending set of rated movies as a keyed table."""
    baskets = events.groupBy(F.col("user_id").alias("basket_id")).agg(
        F.array_sort(F.collect_set("movie_id")).alias("items")
    )
    return _start(baskets, checkpoint, "update", lambda b, i: _write_batch(b, table, i), trigger=trigger)


def keep_movie_support(events: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain each movie's number of distinct viewers as a keyed table."""
    support = (
        events.select(*KEYS)
        .dropDuplicates(KEYS)
        .groupBy(F.col("movie_id").alias("item"))
        .agg(F.count(F.lit(1)).alias("support"))
    )
    return _start(support, checkpoint, "update", lambda b, i: _write_batch(b, table, i), trigger=trigger)


def keep_estimated_support(
    events: DataFrame, table: str, checkpoint: str, bits: int = SUPPORT_SKETCH_BITS, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain an estimate of each movie's distinct viewers as a keyed table, in bounded memory per movie.

    The state holds one mergeable sketch per movie, whose size doesn't depend on how many viewers it has seen; repeated
    ratings leave it as it is.  The row without an item estimates all distinct viewers.
    """
    seen = events.filter(F.col("movie_id").isNotNull()).select(F.explode(F.array("movie_id", F.lit(None))).alias("item"), "user_id")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double")
    support = seen.groupBy("item").agg(estimate.alias("est_support"))
    return _start(support, checkpoint, "update", lambda b, i: _write_batch(b, table, i), trigger=trigger)


def estimated_frequent_movies(spark: SparkSession, table: str, min_support: int, error: float = 0.001) -> DataFrame:
    """Movies whose estimated support reaches ``min_support``, less half the allowed error.

    ``error`` is a share of all distinct viewers.  While estimates are within half of it, every movie that reaches the
    support is reported and none that misses it by more than the error.
    """
    if not isinstance(min_support, int) or min_support < 1:
        raise ValueError(f"min_support must be an integer >= 1, got {min_support!r}")
    current = read_keyed_log(spark, table, ["item"])
    viewers = current.where("item is null").select("est_support").first()
    slack = error / 2 * (viewers["est_support"] if viewers else 0)
    return current.where(F.col("item").isNotNull() & (F.col("est_support") >= min_support - slack))


# ---------------------------------------------------------------------------
# Daily counts by rating time, and the late-row side output
# ---------------------------------------------------------------------------


def _delay_micros() -> Column:
    return F.unix_micros("loaded_at") - F.unix_micros("rated_at")


def on_time(events: DataFrame) -> DataFrame:
    """Rows with a rating time that arrived at most a day after it."""
    return events.filter(F.col("rated_at").isNotNull() & (_delay_micros() <= ON_TIME_MICROS))


def late_rows(events: DataFrame) -> DataFrame:
    """Rows that arrived more than a day late or carry no rating time, with the reason."""
    late = events.filter(F.col("rated_at").isNull() | (_delay_micros() > ON_TIME_MICROS))
    return late.select(
        *EVENT_COLUMNS,
        F.when(F.col("rated_at").isNull(), "no_event_time").otherwise("late").alias("reason"),
        F.floor(_delay_micros() / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def _day_end(day: Column) -> Column:
    """When nothing can change a UTC day any more, if rows arrive in load order, in microseconds since 1970."""
    return F.unix_date(day).cast("long") * DAY_MICROS + DAY_MICROS + ON_TIME_MICROS


def _summed_days(changes: DataFrame) -> DataFrame:
    days = changes.groupBy("day").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_rated").alias("n_rated"), F.sum("rating_sum").alias("_sum"))
    return days.select("day", "n_rows", "n_rated", F.try_divide("_sum", "n_rated").alias("mean_rating"))


def _clock(spark: SparkSession, folder: str, batch_id: int) -> tuple[int, int]:
    """The latest load time seen before a batch and with it, in microseconds since 1970."""
    clocks = spark.read.parquet(f"{folder}/clock").where(F.col("batch_id") <= batch_id)
    latest = clocks.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("now"))), F.max("now")).first()
    before, now = (t if t is not None else -(1 << 63) for t in latest)
    return before, now


def keep_daily_ratings(events: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the daily counts of on-time rows, and send all other rows to a side output.

    One stream writes four tables below ``folder``:

    * ``changes``: what each batch adds to each day;
    * ``late``: the rows that arrived more than a day late or carry no rating time (:func:`late_rows`);
    * ``clock``: the latest load time of each batch;
    * ``closed``: each day once it can no longer change, which is when rows loaded a day after its end have been seen.

    Rows count by their own times, so a file may arrive long after newer ones.  A closed day that it changes is written
    to ``closed`` again, and :func:`closed_days` returns the latest row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        _write_batch(late_rows(batch), f"{folder}/late", batch_id)
        added = on_time(batch).groupBy(_utc_day(F.col("rated_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.sum("rating").alias("rating_sum")
        )
        _write_batch(added, f"{folder}/changes", batch_id)
        _write_batch(batch.agg(F.max(F.unix_micros("loaded_at")).alias("now")), f"{folder}/clock", batch_id)
        batch.unpersist()

        before, now = _clock(spark, folder, batch_id)
        changes = spark.read.parquet(f"{folder}/changes").where(F.col("batch_id") <= batch_id)
        touched = F.max(F.col("batch_id") == batch_id).over(Window.partitionBy("day"))
        end = _day_end(F.col("day"))
        closing = changes.withColumn("_touched", touched).where((end <= now) & ((end > before) | F.col("_touched")))
        _write_batch(_summed_days(closing), f"{folder}/closed", batch_id)

    return _start(events.dropDuplicates(EVENT_COLUMNS), checkpoint, "append", write, trigger=trigger)


def daily_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current counts of all days, open ones included."""
    return _summed_days(spark.read.parquet(f"{folder}/changes"))


def closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of the days that can no longer change."""
    return read_keyed_log(spark, f"{folder}/closed", ["day"])


def _week(ts: Column) -> Column:
    """The Monday of the UTC week."""
    return F.trunc(_utc_day(ts), "week")


def _trending(changes: DataFrame, n: int) -> DataFrame:
    """Per week, the ``n`` movies whose viewers rose most since the week before."""
    weeks = changes.groupBy("week_start", "movie_id").agg(F.sum("n_viewers").alias("n_viewers"))
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), "movie_id", F.col("n_viewers").alias("_before"))
    risen = weeks.join(before, ["week_start", "movie_id"], "left").withColumn("rise", F.col("n_viewers") - F.coalesce("_before", F.lit(0)))
    order = Window.partitionBy("week_start").orderBy(F.desc("rise"), "movie_id")
    ranked = risen.where("rise > 0").withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select("week_start", "movie_id", "n_viewers", "rise", "rank")


def keep_trending_movies(events: DataFrame, folder: str, checkpoint: str, n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the weekly number of distinct on-time viewers per movie, and list the risers of each week when it closes.

    Below ``folder``, ``changes`` holds what each batch adds, ``clock`` the latest load time of each batch and ``closed`` a
    week's list, written once rows loaded a day after its end have been seen.  The state holds one small row for each
    week, movie and viewer.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        added = batch.groupBy("week_start", "movie_id").agg(F.count(F.lit(1)).alias("n_viewers"))
        _write_batch(added, f"{folder}/changes", batch_id)
        _write_batch(batch.agg(F.max(F.unix_micros("loaded_at")).alias("now")), f"{folder}/clock", batch_id)
        batch.unpersist()
        before, now = _clock(spark, folder, batch_id)
        changes = spark.read.parquet(f"{folder}/changes").where(F.col("batch_id") <= batch_id)
        end = _day_end(F.date_add("week_start", 6))
        # The week before a closing one closed earlier, but its counts are needed for the rise.
        needed = changes.where((_day_end(F.date_add("week_start", 13)) > before) & (end <= now))
        _write_batch(_trending(needed, n).where((end > before) & (end <= now)), f"{folder}/closed", batch_id)

    viewed = on_time(events).select(_week(F.col("rated_at")).alias("week_start"), *KEYS, "loaded_at")
    return _start(viewed.dropDuplicates(["week_start", *KEYS]), checkpoint, "append", write, trigger=trigger)


def trending_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The current lists of all weeks, open ones included."""
    return _trending(spark.read.parquet(f"{folder}/changes"), n)


def late_rows_by_window(events: DataFrame) -> DataFrame:
    """Late rows per UTC load day and the shortest window that would have admitted them: ``load_day, window_days, n_rows``.

    Windows are 2, 4, 8, ... days.  Rows equal in all columns count once, and rows without a rating time have no delay.
    """
    late = late_rows(events.select(*EVENT_COLUMNS).distinct()).where("reason = 'late'")
    # Whole days that cover the delay, at least 2; the next power of two has as many zeros as one less has binary digits.
    days = F.expr(f"(unix_micros(loaded_at) - unix_micros(rated_at) + {DAY_MICROS - 1}) div {DAY_MICROS}")
    window = F.expr("shiftleft(1L, length(bin(_days - 1)))")
    return late.select(_utc_day(F.col("loaded_at")).alias("load_day"), days.alias("_days")).groupBy(
        "load_day", window.alias("window_days")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def keep_late_rows(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every distinct late or untimed row to a parquet table, in whatever order files arrive."""
    late = late_rows(events).dropDuplicates(EVENT_COLUMNS)
    return _start(late, checkpoint, "append", path=path, trigger=trigger)


# ---------------------------------------------------------------------------
# Runs over a stored table replayed in load order
# ---------------------------------------------------------------------------


def _replayed_events(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    events = tables.movie_ratings(spark, data_dir)
    files = max(REPLAY_BATCHES, -(-events.count() // REPLAY_FILE_ROWS))
    source = replay_files(events, f"{folder}/landing", "loaded_at", files)
    return spark.readStream.schema(tables.MOVIE_RATINGS).option("maxFilesPerTrigger", -(-files // REPLAY_BATCHES)).parquet(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _clean_ratings_table(spark: SparkSession, data_dir: str) -> str:
    folder = job_folder(spark, "rating-stream")
    _run(keep_clean_ratings(_replayed_events(spark, data_dir, folder), f"{folder}/clean", f"{folder}/checkpoint"))
    return f"{folder}/clean"


def run_streaming_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keyed_log(spark, _clean_ratings_table(spark, data_dir), KEYS).select(*KEYS, "rating", "n_events")


def run_streaming_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(spark, _clean_ratings_table(spark, data_dir))


def run_streaming_viewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "basket-stream")
    events = _replayed_events(spark, data_dir, folder)
    _run(keep_viewer_baskets(events, f"{folder}/baskets", f"{folder}/checkpoint"))
    return read_keyed_log(spark, f"{folder}/baskets", ["basket_id"])


def _support(spark: SparkSession, data_dir: str) -> int:
    """2% of all viewers, at least 2."""
    return support_for(tables.movie_ratings(spark, data_dir).select("user_id").distinct().count())


def run_streaming_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose distinct viewers reach 2% of all viewers (at least 2)."""
    folder = job_folder(spark, "support-stream")
    _run(keep_movie_support(_replayed_events(spark, data_dir, folder), f"{folder}/support", f"{folder}/checkpoint"))
    supports = read_keyed_log(spark, f"{folder}/support", ["item"])
    return supports.filter(F.col("support") >= _support(spark, data_dir))


def run_approx_frequent_movies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`run_streaming_frequent_movies`, from estimates in bounded memory per movie."""
    folder = job_folder(spark, "estimate-stream")
    _run(keep_estimated_support(_replayed_events(spark, data_dir, folder), f"{folder}/support", f"{folder}/checkpoint"))
    return estimated_frequent_movies(spark, f"{folder}/support", _support(spark, data_dir))


def run_streaming_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "daily-stream")
    _run(keep_daily_ratings(_replayed_events(spark, data_dir, folder), folder, f"{folder}/checkpoint"))
    return daily_ratings(spark, folder)


def run_streaming_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "trending-stream")
    _run(keep_trending_movies(_replayed_events(spark, data_dir, folder), folder, f"{folder}/checkpoint"))
    return trending_movies(spark, folder)


def run_late_rows_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows_by_window(tables.movie_ratings(spark, data_dir))


def run_streaming_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "late-stream")
    events = _replayed_events(spark, data_dir, folder)
    _run(keep_late_rows(events, f"{folder}/late", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/late")
