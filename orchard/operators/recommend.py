"""Rating predictors: baseline, item-based collaborative filtering and ALS.

Model, with ``T`` the training ratings::

    baseline(u, i) = mu + b_u + b_i                (an unknown offset is 0)
    N(u, i)        = the k movies j != i rated by u with the highest sim(i, j) > threshold
    item_cf(u, i)  = clamp(baseline(u, i)
                           + sum_N sim(i, j) * (r(u, j) - baseline(u, j)) / sum_N sim(i, j), 0, 5)

Everything is joins and aggregates over the long (key, rating) form; only the
scalar training mean is brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.indexing import with_row_index
from orchard.operators.ratings import KEYS, distinct_pairs, item_bias, mean_rating, user_bias
from orchard.operators.similarity import item_neighbors
from orchard.session import checkpoint_root

RATING_LOW = 0.0
RATING_HIGH = 5.0


def clamp(value: Column, low: float = RATING_LOW, high: float = RATING_HIGH) -> Column:
    """Clip a column into ``[low, high]``; a null stays null."""
    return (
        F.when(value > F.lit(high), F.lit(high))
        .when(value < F.lit(low), F.lit(low))
        .otherwise(value)
    )


def clamp_predictions(
    predictions: DataFrame, low: float = RATING_LOW, high: float = RATING_HIGH
) -> DataFrame:
    """Clip the ``prediction`` column into the rating range."""
    return predictions.withColumn("prediction", clamp(F.col("prediction"), low, high))


@dataclass
class Baseline:
    """The fitted baseline: the training mean and both offset tables."""

    mu: float | None
    user_bias: DataFrame
    item_bias: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``mu + b_u + b_i`` for each pair, an unseen viewer or movie contributing 0."""
        mu = F.lit(self.mu).cast("double")
        ub = self.user_bias.select("user_id", F.col("bias").alias("_bu"))
        ib = self.item_bias.select("movie_id", F.col("bias").alias("_bi"))
        return (
            pairs.join(ub, "user_id", "left")
            .join(ib, "movie_id", "left")
            .select(
                *pairs.columns,
                (mu + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))).alias(
                    "prediction"
                ),
            )
        )


def fit_baseline(train: DataFrame) -> Baseline:
    mu = mean_rating(train)
    return Baseline(mu, user_bias(train, mu), item_bias(train, mu))


def predict_baseline(train: DataFrame, queries: DataFrame) -> DataFrame:
    """Unclamped baseline prediction for each distinct queried pair."""
    pairs = distinct_pairs(queries)
    return fit_baseline(train).predict(pairs).select(*KEYS, "prediction")


def _with_residuals(neighbors: DataFrame, train: DataFrame, baseline: Baseline) -> DataFrame:
    """Neighbours with ``_residual``, by how much the viewer's rating of the neighbour differs from its baseline."""
    mu = F.lit(baseline.mu).cast("double")
    ub = baseline.user_bias.select("user_id", F.col("bias").alias("_bu"))
    nb = baseline.item_bias.select(F.col("movie_id").alias("neighbor_id"), F.col("bias").alias("_bj"))
    rated = train.select("user_id", F.col("movie_id").alias("neighbor_id"), F.col("rating").alias("_r"))
    residual = F.col("_r") - (mu + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bj", F.lit(0.0)))
    return (
        neighbors.join(rated, ["user_id", "neighbor_id"])
        .join(ub, "user_id", "left")
        .join(nb, "neighbor_id", "left")
        .select(*neighbors.columns, residual.alias("_residual"))
    )


def item_cf_errors_by_setting(train: DataFrame, truth: DataFrame, ks: Sequence[int], thresholds: Sequence[float]) -> DataFrame:
    """Errors of :func:`predict_item_cf` on ``truth`` for every neighbour count and similarity threshold.

    Similarities are computed and neighbours ranked once, for the largest count and the lowest threshold: every other
    setting's neighbours are the first of that ranking.  One row per setting: ``k, threshold, n`` (the truth keys),
    ``n_with_neighbors, mse, rmse``; the errors are null if nothing can be predicted.
    """
    baseline = fit_baseline(train)
    ranked = _with_residuals(item_neighbors(train, truth, max(ks), min(thresholds)), train, baseline)
    settings = [(k, t) for k in sorted(set(ks)) for t in sorted(set(thresholds))]
    sums = []
    for i, (k, t) in enumerate(settings):
        used = (F.col("rank") <= k) & (F.col("similarity") > t)
        sums += [F.sum(F.when(used, F.col("similarity") * F.col("_residual"))).alias(f"_num{i}"), F.sum(F.when(used, F.col("similarity"))).alias(f"_den{i}")]
    based = baseline.predict(truth.select(*KEYS, "rating")).join(ranked.groupBy(*KEYS).agg(*sums), KEYS, "left")

    def outcome(i: int, k: int, t: float) -> Column:
        predicted = clamp(F.col("prediction") + F.coalesce(F.try_divide(F.col(f"_num{i}"), F.col(f"_den{i}")), F.lit(0.0)))
        return F.struct(
            F.lit(k).alias("k"), F.lit(float(t)).alias("threshold"), F.count(F.lit(1)).alias("n"), F.count(f"_den{i}").alias("n_with_neighbors"),
            F.avg((F.col("rating") - predicted) ** 2).alias("mse"),
        )

    one_row = based.agg(F.array(*[outcome(i, k, t) for i, (k, t) in enumerate(settings)]).alias("_settings"))
    return one_row.select(F.explode("_settings").alias("s")).select("s.*", F.sqrt("s.mse").alias("rmse"))


def predict_item_cf(
    train: DataFrame,
    queries: DataFrame,
    k: int = 10,
    threshold: float = 0.85,
    baseline: Baseline | None = None,
    neighbors: DataFrame | None = None,
) -> DataFrame:
    """Item-based prediction with its neighbour count for each distinct queried pair.

    The baseline plus the similarity-weighted mean residual of the neighbour
    movies, clamped to the rating range; without neighbours, the baseline.
    """
    pairs = distinct_pairs(queries)
    baseline = baseline or fit_baseline(train)
    neighbors = neighbors if neighbors is not None else item_neighbors(train, pairs, k, threshold)
    weighted = (
        _with_residuals(neighbors, train, baseline)
        .groupBy(*KEYS)
        .agg(
            F.sum(F.col("similarity") * F.col("_residual")).alias("_num"),
            F.sum("similarity").alias("_den"),
            F.count(F.lit(1)).alias("_nn"),
        )
    )
    base = baseline.predict(pairs).withColumnRenamed("prediction", "_base")
    raw = F.col("_base") + F.coalesce(F.try_divide(F.col("_num"), F.col("_den")), F.lit(0.0))
    return base.join(weighted, KEYS, "left").select(
        *KEYS,
        clamp(raw).alias("prediction"),
        F.coalesce("_nn", F.lit(0)).cast("int").alias("n_neighbors"),
    )


# ---------------------------------------------------------------------------
# Matrix factorisation (ALS)
# ---------------------------------------------------------------------------

ALS_SEED = 42


@dataclass
class FactorModel:
    """A fitted ALS model with the maps between table ids and its dense int ids."""

    model: ALSModel
    users: DataFrame  # user_id, _u
    movies: DataFrame  # movie_id, _m

    def factors(self) -> DataFrame:
        """One row per viewer and movie: side, original id, features."""
        u = self.model.userFactors.join(
            self.users.select(F.col("_u").alias("id_"), "user_id"), F.col("id") == F.col("id_")
        ).select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
        m = self.model.itemFactors.join(
            self.movies.select(F.col("_m").alias("id_"), "movie_id"), F.col("id") == F.col("id_")
        ).select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features")
        return u.unionByName(m)

    def score(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` whose viewer and movie both have factors, with the inner product as ``prediction``."""
        dense = pairs.join(self.users, "user_id").join(self.movies, "movie_id")
        scored = self.model.transform(dense)
        return scored.filter(~F.isnan("prediction")).select(
            *pairs.columns, F.col("prediction").cast("double").alias("prediction")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Inner products for the keys of ``pairs`` whose viewer and movie both have factors."""
        return self.score(pairs.select(*KEYS))


def _int_ids(values: DataFrame, column: str, alias: str) -> DataFrame:
    """Map ids to the int range that ALS needs: dense ranks in id order."""
    return with_row_index(values.select(column).distinct(), [column], alias).withColumn(alias, F.col(alias).cast("int"))


@dataclass
class FactorInput:
    """Training ratings with dense int ids, prepared once for any number of fits."""

    users: DataFrame  # user_id, _u
    movies: DataFrame  # movie_id, _m
    ratings: DataFrame  # _u, _m, rating


def factor_input(train: DataFrame) -> FactorInput:
    """Map viewers and movies to the dense ints that ALS needs.

    Table ids may exceed 32 bits.  The ints follow the ids' order and are made without gathering the ids into one task.
    """
    rated = train.filter(F.col("rating").isNotNull())
    users = _int_ids(rated, "user_id", "_u").persist()
    movies = _int_ids(rated, "movie_id", "_m").persist()
    return FactorInput(users, movies, rated.join(users, "user_id").join(movies, "movie_id").select("_u", "_m", "rating"))


def als_fit(
    train: DataFrame | FactorInput,
    rank: int = 10,
    iterations: int = 10,
    reg: float = 0.5,
    seed: int = ALS_SEED,
) -> FactorModel:
    """Explicit-feedback ALS on the training ratings, or on their prepared form.

    The work is split into as many blocks as the session has cores.
    """
    data = train if isinstance(train, FactorInput) else factor_input(train)
    blocks = max(10, data.ratings.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="_u",
        itemCol="_m",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=5,
    )
    return FactorModel(als.fit(data.ratings), data.users, data.movies)


def als_predict(model: FactorModel, queries: DataFrame) -> DataFrame:
    """Score the distinct queried pairs, dropping those with an unseen viewer or movie."""
    return model.predict(distinct_pairs(queries))


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length numeric arrays, in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


# Scores closer than this share of the viewer's largest may change places between ALS's single-precision ranking and ours.
_SCORE_SLACK = 1e-5


def _unscored_movies(model: FactorModel, viewers: DataFrame, n: int) -> DataFrame:
    """``_u, _m`` candidates of viewers whose factors are all 0: every movie ties, so the first ids are enough."""
    last = F.least(F.col("_h") + n, F.lit(model.movies.count())).cast("int") - 1
    return viewers.select("_u", F.explode(F.sequence(F.lit(0), last)).alias("_m"))


def _best_movies(model: FactorModel, viewers: DataFrame, extra: int) -> DataFrame:
    """``_u, _m, _whole``: each viewer's ``extra`` best movies and as many more as the viewer rated.

    ALS's blocked top-k takes one k for all, so viewers are grouped by powers of two of their history length.
    ``_whole`` tells that a list holds every movie.
    """
    n_movies = model.movies.count()
    parts = [viewers.select("_u", F.lit(0).alias("_m"), F.lit(True).alias("_whole")).where(F.lit(False))]
    for (band,) in sorted(viewers.select("_band").distinct().collect()):
        want = min(extra + (1 << band), n_movies)
        best = model.model.recommendForUserSubset(viewers.filter(F.col("_band") == band).select("_u"), want)
        parts.append(best.select("_u", F.explode("recommendations._m").alias("_m"), F.lit(want == n_movies).alias("_whole")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def als_top_n(model: FactorModel, train: DataFrame, n: int = 10) -> DataFrame:
    """Each training viewer's ``n`` best-scored movies that they have not rated, ties to the smaller movie id.

    Candidates are each viewer's best movies regardless of history, a few more than ``n`` and their history can take.
    A viewer is done when some candidate scores clearly below the n-th unrated one, so that no movie beyond the
    candidates can tie with it; the others are asked again with more candidates.
    """
    checkpoint_root(train.sparkSession)
    rated = train.filter(F.col("rating").isNotNull()).select(*KEYS)
    sizes = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    band = F.ceil(F.log2(F.col("_h").cast("double"))).cast("int")
    factors = model.factors().persist()
    uf = factors.filter(F.col("side") == "user").select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    mf = factors.filter(F.col("side") == "movie").select(F.col("id").alias("movie_id"), F.col("features").alias("_mf"))
    viewers = sizes.join(model.users, "user_id").join(uf, "user_id").withColumn("_band", band).persist()
    flat = F.forall("_uf", lambda x: x == 0)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))

    def ranked(candidates: DataFrame) -> DataFrame:
        """The unrated candidates' ranks, with the lowest score among all of the viewer's candidates."""
        scored = (
            candidates.join(viewers.select("_u", "user_id", "_uf"), "_u").join(model.movies, "_m").join(mf, "movie_id")
            .select(*KEYS, "_whole", dot(F.col("_uf"), F.col("_mf")).alias("score"))
            .withColumn("_lowest", F.min("score").over(Window.partitionBy("user_id")))
            .withColumn("_largest", F.max(F.abs("score")).over(Window.partitionBy("user_id")))
        )
        return scored.join(rated, KEYS, "left_anti").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    n_movies = model.movies.count()
    found = [ranked(_unscored_movies(model, viewers.where(flat), n).withColumn("_whole", F.lit(True))).select(*KEYS, "score", "rank")]
    pending, extra = viewers.where(~flat), n + 2
    while True:
        lists = ranked(_best_movies(model, pending, extra)).checkpoint()
        clear = F.col("score") - F.col("_lowest") > _SCORE_SLACK * F.col("_largest")
        done = lists.where((F.col("rank") == n) & clear | F.col("_whole")).select("user_id").distinct()
        found.append(lists.join(done, "user_id", "left_semi").select(*KEYS, "score", "rank"))
        cut_short = pending.where(F.pow(F.lit(2), "_band") + extra < n_movies)
        pending = cut_short.join(done, "user_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        extra *= 8
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(*KEYS, "score", F.col("rank").cast("int"))


def factor_recovery(
    train: DataFrame,
    truth: DataFrame,
    rank: int = 10,
    iterations: int = 10,
    reg: float = 0.01,
    min_keys: int = 5,
    seed: int = ALS_SEED,
) -> DataFrame:
    """How well ALS recovers held-out ratings, against predicting the training mean.

    Scored pairs are truth keys whose viewer and movie each have at least
    ``min_keys`` training keys.  One row: ``n`` scored pairs, ``mean_rmse`` of
    the training mean and ``rmse`` of the model's inner products.
    """
    model = als_fit(train, rank, iterations, reg, seed)
    mu = F.lit(mean_rating(train)).cast("double")
    users = train.groupBy("user_id").count().filter(F.col("count") >= min_keys).select("user_id")
    movies = train.groupBy("movie_id").count().filter(F.col("count") >= min_keys).select("movie_id")
    scored = truth.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi")
    predicted = model.predict(scored.select(*KEYS)).withColumnRenamed("prediction", "_p")
    joined = scored.join(predicted, KEYS, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col("rating") - mu) ** 2)).alias("mean_rmse"),
        F.sqrt(F.avg((F.col("rating") - F.col("_p")) ** 2)).alias("rmse"),
    )
