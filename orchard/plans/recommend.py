"""Recommender jobs over the stored tables ``movie_ratings`` and ``rating_queries``.

Shared inputs, in the words used throughout:

* R - :func:`clean_ratings`: one averaged rating per (viewer, movie) key.
* Q - the distinct queried (viewer, movie) pairs.
* T - training ratings, R minus every queried key.
* truth - the R ratings of queried keys.

Each ``run_*`` function takes a session and a data folder and returns the
job's result DataFrame; the end-to-end jobs also write their report files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import evaluate as ev
from orchard.operators import ratings as rt
from orchard.operators import recommend as rc
from orchard.operators import similarity as sim
from orchard.operators.reports import prediction_lines, write_predictions
from orchard.sources.text_sink import write_text_file
from orchard.session import job_folder
from orchard.sources import landed, tables

NEIGHBORS_K = 10
SIMILARITY_THRESHOLD = 0.85


@dataclass
class RatingData:
    """T, truth and predictions, lazily built and cached, from R and a table of queried pairs."""

    cleaned: DataFrame
    queried: DataFrame

    @cached_property
    def ratings(self) -> DataFrame:
        return self.cleaned.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def queries(self) -> DataFrame:
        return rt.distinct_pairs(self.queried).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def train(self) -> DataFrame:
        return rt.holdout_train(self.ratings, self.queries).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def truth(self) -> DataFrame:
        return rt.holdout_truth(self.ratings, self.queries).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def baseline(self) -> rc.Baseline:
        return rc.fit_baseline(self.train)

    @cached_property
    def neighbors(self) -> DataFrame:
        return sim.item_neighbors(self.train, self.queries, NEIGHBORS_K, SIMILARITY_THRESHOLD)

    @cached_property
    def item_cf(self) -> DataFrame:
        return rc.predict_item_cf(
            self.train,
            self.queries,
            NEIGHBORS_K,
            SIMILARITY_THRESHOLD,
            baseline=self.baseline,
            neighbors=self.neighbors,
        ).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def item_cf_errors(self) -> DataFrame:
        return ev.prediction_errors(self.truth, self.item_cf)


def stored_ratings(spark: SparkSession, data_dir: str) -> RatingData:
    """The rating data of a folder's tables."""
    return RatingData(rt.clean_ratings(tables.movie_ratings(spark, data_dir)), tables.rating_queries(spark, data_dir))


def uploaded_ratings(lines: DataFrame) -> RatingData:
    """The rating data of uploaded lines: every valid line of a key counts in its mean rating."""
    rated = landed.read_ratings(lines).groupBy(*rt.KEYS).agg(F.avg("rating").alias("rating"))
    return RatingData(rated, landed.read_pairs(lines))


def run_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).ratings


def run_holdout_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).train


def run_holdout_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).truth


def run_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.distinct_ids(tables.movie_ratings(spark, data_dir), tables.rating_queries(spark, data_dir))


def run_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.global_mean(stored_ratings(spark, data_dir).train)


def run_user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).baseline.user_bias


def run_item_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).baseline.item_bias


def run_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.item_vectors(stored_ratings(spark, data_dir).train)


def run_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_histories(stored_ratings(spark, data_dir).train)


def run_center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.center_ratings(stored_ratings(spark, data_dir).train)


def run_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.cosine_similarity(stored_ratings(spark, data_dir).train)


def run_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.item_similarity(stored_ratings(spark, data_dir).train)


def run_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).neighbors


def run_similar_movies_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stored_ratings(spark, data_dir).train
    return sim.similar_movies_top_k(sim.item_similarity(train), NEIGHBORS_K, SIMILARITY_THRESHOLD)


def run_predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    d = stored_ratings(spark, data_dir)
    return d.baseline.predict(d.queries).select(*rt.KEYS, "prediction")


def run_clamp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.clamp_predictions(run_predict_baseline(spark, data_dir))


def run_predict_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).item_cf


def run_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_ratings(spark, data_dir).item_cf_errors


def run_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_histogram(stored_ratings(spark, data_dir).item_cf_errors)


def run_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_metrics(stored_ratings(spark, data_dir).item_cf_errors)


@dataclass
class PredictionReport:
    """What a prediction job produces: predictions, the CSV file and error summaries."""

    predictions: DataFrame
    histogram: DataFrame
    metrics: DataFrame
    path: str

    def lines(self) -> DataFrame:
        """The written file's lines, numbered from 0 (the header)."""
        return prediction_lines(self.predictions)


def write_error_report(histogram: DataFrame, metrics: DataFrame, path: str) -> None:
    """Write the error buckets as ``<label>: <n>`` lines, then n, MSE and RMSE, as one file."""
    buckets = histogram.select(
        F.col("bucket").alias("_order"), F.concat_ws(": ", "label", F.col("n").cast("string")).alias("line")
    )
    summary = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit(10).alias("_order"), F.concat(F.lit("n: "), F.col("n").cast("string")).alias("line")),
                F.struct(F.lit(11).alias("_order"), F.concat(F.lit("mse: "), F.coalesce(F.col("mse").cast("string"), F.lit("null"))).alias("line")),
                F.struct(F.lit(12).alias("_order"), F.concat(F.lit("rmse: "), F.coalesce(F.col("rmse").cast("string"), F.lit("null"))).alias("line")),
            )
        ).alias("r")
    ).select("r._order", "r.line")
    write_text_file(buckets.unionByName(summary), path, "_order")


def _prediction_report(predictions: DataFrame, errors: DataFrame, out_dir: str) -> PredictionReport:
    """Write ``results.txt`` and ``errors.txt`` of a job's predictions."""
    path = f"{out_dir.rstrip('/')}/results.txt"
    write_predictions(predictions, path)
    histogram, metrics = ev.error_histogram(errors), ev.error_metrics(errors)
    write_error_report(histogram, metrics, f"{out_dir.rstrip('/')}/errors.txt")
    return PredictionReport(predictions, histogram, metrics, path)


def item_cf_prediction_job(data: RatingData, out_dir: str) -> PredictionReport:
    """Predict every queried pair by item-CF, write ``results.txt`` and ``errors.txt``."""
    return _prediction_report(data.item_cf.select(*rt.KEYS, "prediction"), data.item_cf_errors, out_dir)


def run_item_cf_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_cf_prediction_job(stored_ratings(spark, data_dir), job_folder(spark, "item-cf")).predictions


def run_write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_cf_prediction_job(stored_ratings(spark, data_dir), job_folder(spark, "item-cf")).lines()


def run_recommender_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of the mean, baseline and item-CF predictors on the same scored pairs."""
    d = stored_ratings(spark, data_dir)
    mu = F.lit(d.baseline.mu).cast("double")
    truth = d.truth
    base = d.baseline.predict(d.queries).select(*rt.KEYS, F.col("prediction").alias("_base"))
    cf = d.item_cf.select(*rt.KEYS, F.col("prediction").alias("_cf"))
    scored = truth.join(base, rt.KEYS).join(cf, rt.KEYS)
    long = scored.select(
        F.explode(
            F.array(
                F.struct(F.lit("mean").alias("model"), (F.col("rating") - mu).alias("error")),
                F.struct(F.lit("baseline").alias("model"), (F.col("rating") - F.col("_base")).alias("error")),
                F.struct(F.lit("item_cf").alias("model"), (F.col("rating") - F.col("_cf")).alias("error")),
            )
        ).alias("e")
    ).select("e.model", "e.error")
    models = spark.createDataFrame([("mean",), ("baseline",), ("item_cf",)], "model string")
    per_model = ev.grouped_error_metrics(long, "model")
    # Three fixed model names: a bounded side for the join.
    return F.broadcast(models).join(per_model, "model", "left").select(
        "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mse", "rmse"
    )


def run_segment_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-CF error per stored viewer gender; no profile or null gender form one group."""
    d = stored_ratings(spark, data_dir)
    genders = tables.viewers(spark, data_dir).select("user_id", "gender")
    tagged = d.item_cf_errors.join(genders, "user_id", "left")
    return ev.grouped_error_metrics(tagged, "gender")


def run_cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queried pairs by whether their viewer and movie occur in training."""
    d = stored_ratings(spark, data_dir)
    users = d.train.select("user_id").distinct().withColumn("_us", F.lit(True))
    movies = d.train.select("movie_id").distinct().withColumn("_ms", F.lit(True))
    has_truth = d.truth.select(*rt.KEYS).withColumn("_t", F.lit(1))
    tagged = (
        d.queries.join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
        .join(has_truth, rt.KEYS, "left")
    )
    us, ms = F.col("_us").isNotNull(), F.col("_ms").isNotNull()
    coverage = (
        F.when(us & ms, "both_seen")
        .when(ms, "unseen_user")
        .when(us, "unseen_movie")
        .otherwise("both_unseen")
    )
    counts = tagged.groupBy(coverage.alias("coverage")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum(F.coalesce("_t", F.lit(0))).alias("n_with_truth")
    )
    classes = spark.createDataFrame(
        [("both_seen",), ("unseen_user",), ("unseen_movie",), ("both_unseen",)], "coverage string"
    )
    # Four fixed class names: a bounded side for the join.
    return F.broadcast(classes).join(counts, "coverage", "left").select(
        "coverage",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce("n_with_truth", F.lit(0)).cast("bigint").alias("n_with_truth"),
    )


def run_item_cf_in_sample_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-CF trained on all of R, queried keys included, scored on the queried truth."""
    d = stored_ratings(spark, data_dir)
    predictions = rc.predict_item_cf(d.ratings, d.queries, NEIGHBORS_K, SIMILARITY_THRESHOLD)
    return ev.error_metrics(ev.prediction_errors(d.truth, predictions))


def run_item_cf_neighbor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of queried pairs with at least one neighbour, by the viewer's history length.

    History lengths are bucketed by powers of two (bucket b holds viewers with
    2^(b-1) < h <= 2^b training ratings; 0 holds viewers with none), which
    shows how k and the threshold serve light and heavy viewers.
    """
    d = stored_ratings(spark, data_dir)
    history = d.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    bucket = F.when(F.col("_h").isNull(), 0).otherwise(
        F.ceil(F.log2(F.col("_h").cast("double"))).cast("int") + 1
    )
    tagged = d.item_cf.join(history, "user_id", "left").withColumn("history_bucket", bucket)
    return tagged.groupBy("history_bucket").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(F.when(F.col("n_neighbors") > 0, 1).otherwise(0)).cast("bigint").alias("n_with_neighbors"),
    ).withColumn("share", F.col("n_with_neighbors") / F.col("n_pairs"))


# ---------------------------------------------------------------------------
# ALS
# ---------------------------------------------------------------------------


def run_als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.als_fit(stored_ratings(spark, data_dir).train).factors()


def run_als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    d = stored_ratings(spark, data_dir)
    return rc.als_predict(rc.als_fit(d.train), d.queries)


def als_prediction_job(data: RatingData, out_dir: str) -> PredictionReport:
    """Fit ALS on T, predict the queried pairs, write ``results.txt`` and ``errors.txt``.

    Pairs with an unseen viewer or movie have no prediction, so an empty T gives none.
    """
    if data.train.isEmpty():
        predictions = data.queries.where(F.lit(False)).withColumn("prediction", F.lit(None).cast("double"))
    else:
        predictions = rc.als_predict(rc.als_fit(data.train), data.queries).persist(StorageLevel.MEMORY_AND_DISK)
    return _prediction_report(predictions, ev.prediction_errors(data.truth, predictions), out_dir)


def run_als_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_prediction_job(stored_ratings(spark, data_dir), job_folder(spark, "als")).predictions


def run_als_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE and RMSE of the ALS predictions over the queried pairs that have truth."""
    return als_prediction_job(stored_ratings(spark, data_dir), job_folder(spark, "als")).metrics


def run_als_top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    d = stored_ratings(spark, data_dir)
    return rc.als_top_n(rc.als_fit(d.train), d.train, 10)


# ---------------------------------------------------------------------------
# Jobs over uploaded files
# ---------------------------------------------------------------------------


def _with_truth(data: RatingData, report: PredictionReport) -> DataFrame:
    """A job's predictions beside the known rating of each pair, null if it has none."""
    return report.predictions.join(data.truth, rt.KEYS, "left").select(*rt.KEYS, "rating", "prediction")


def run_uploaded_item_cf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-CF job over the uploaded ``ratings.csv`` and ``testing.csv``."""
    data = uploaded_ratings(tables.landed_lines(spark, data_dir))
    return _with_truth(data, item_cf_prediction_job(data, job_folder(spark, "uploaded-item-cf")))


def run_uploaded_als_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ALS job over the uploaded ``ratings.csv`` and ``testing.csv``."""
    data = uploaded_ratings(tables.landed_lines(spark, data_dir))
    return _with_truth(data, als_prediction_job(data, job_folder(spark, "uploaded-als")))
