"""Item-item similarity over co-raters and neighbour selection.

The similarity of movies ``i < j`` depends on the viewers who rated both.  A viewer
with ``h`` ratings yields ``h^2 / 2`` such pairs, far more rows than the ratings
themselves, so pairs are never shuffled.  Movies are dealt to blocks, and a viewer's
ratings go once to every pair of blocks that holds some of them, packed together with
those of many other viewers.  There the pairs are summed in place
(:mod:`orchard.functions.corating`), and only finished similarities leave the task.

Pearson similarity uses ratings centred by each movie's mean: correlation does
not change under a shift, and centred values lose far less precision in the
one-pass variance formula.  A movie whose co-rater ratings are all equal has
zero variance, which we detect exactly by comparing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import corating as co
from orchard.operators.indexing import with_row_index
from orchard.operators.ratings import distinct_pairs

# Most movies in a block.  A task keeps sums for every pair of two blocks.
BLOCK_MOVIES = 1024
# Popular movies get smaller blocks, so that none holds much more than one in so many of all ratings.
_RATING_SHARE = 4
_TASK_RATINGS = 100_000
_PAIRS = "movie_id bigint, neighbor_id bigint, n_common bigint, similarity double"
_NEAR = "user_id bigint, movie_id bigint, neighbor_id bigint, similarity double"


def _movie_blocks(rated: DataFrame, shift: Column) -> tuple[DataFrame, int]:
    """``movie_id, _shift, _block, _cell``: each movie's block and its place there; and the number of ratings.

    Movies are ordered by their ratings, so a viewer's movies share few blocks.
    """
    counts = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), shift.cast("double").alias("_shift"))
    placed = with_row_index(counts, [F.desc("_n"), "movie_id"], "_place")
    total = placed.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).first()["n"]
    # Movies of one level have equally many ratings, to a factor of two.
    level = F.length(F.bin("_n"))
    width = F.greatest(F.lit(1), F.least(F.lit(BLOCK_MOVIES), F.floor(F.lit(total // _RATING_SHARE) / F.pow(F.lit(2), level - 1)))).cast("long")
    block = F.shiftleft(level.cast("long"), 40) + F.floor(F.col("_place") / width)
    return placed.select("movie_id", "_shift", block.alias("_block"), (F.col("_place") % width).cast("int").alias("_cell")), total


def _block_rows(train: DataFrame, shift: Column, queries: DataFrame | None = None) -> DataFrame:
    """The rows that :mod:`orchard.functions.corating` works on, dealt to tasks by block pair and sorted."""
    rated = train.where("rating is not null and user_id is not null and movie_id is not null").select("user_id", "movie_id", "rating")
    blocks, total = _movie_blocks(rated, shift)
    entries = rated.withColumn("_asked", F.lit(False))
    if queries is not None:
        asked = distinct_pairs(queries).where("user_id is not null")
        entries = entries.unionByName(asked.select("*", F.lit(0.0).alias("rating"), F.lit(True).alias("_asked")))
    order = ["user_id", "_asked", "_block", "_cell"]
    held = entries.join(blocks, "movie_id").select(*order, F.col("rating").cast("double")).repartition("user_id").sortWithinPartitions(*order)
    movies = blocks.groupBy("_block").applyInPandas(co.pack_movies, "_block bigint, ids binary, shifts binary")
    left = movies.select(F.col("_block").alias("_a"), F.col("ids").alias("left"), F.col("shifts").alias("x"))
    right = movies.select(F.col("_block").alias("_b"), F.col("ids").alias("right"), F.col("shifts").alias("y"))
    headers = left.join(right, F.col("_a") <= F.col("_b")).withColumn("_kind", F.lit(co.MOVIES))
    out = held.mapInArrow(co.pack_viewers, co.PACKED).unionByName(headers, allowMissingColumns=True)
    tasks = max(3 * train.sparkSession.sparkContext.defaultParallelism, total // _TASK_RATINGS)
    return out.repartition(tasks, "_a", "_b").sortWithinPartitions("_a", "_b", "_kind")


def cosine_similarity(train: DataFrame) -> DataFrame:
    """Cosine of the raw rating vectors of every movie pair with a co-rater.

    Only co-raters enter the sums; a zero norm gives similarity 0.
    """
    return _block_rows(train, F.lit(0.0)).mapInArrow(co.pair_similarities(co.cosine), _PAIRS)


def item_similarity(train: DataFrame) -> DataFrame:
    """Pearson similarity of movie pairs ``movie_id < neighbor_id`` over co-raters.

    Means are taken over the co-raters only.  Fewer than two co-raters or a
    zero variance gives 0.
    """
    return _block_rows(train, F.avg("rating")).mapInArrow(co.pair_similarities(co.pearson), _PAIRS)


def both_directions(similarity: DataFrame) -> DataFrame:
    """Mirror a ``movie_id < neighbor_id`` similarity table into both orders."""
    order = lambda movie, neighbor: F.struct(F.col(movie).alias("movie_id"), F.col(neighbor).alias("neighbor_id"), "similarity", "n_common")
    both = F.explode(F.array(order("movie_id", "neighbor_id"), order("neighbor_id", "movie_id")))
    return similarity.select(both.alias("_pair")).select("_pair.*")


def similar_movies_top_k(similarity: DataFrame, k: int = 10, threshold: float = 0.85) -> DataFrame:
    """For every movie, its ``k`` most similar movies with similarity above ``threshold``."""
    strong = both_directions(similarity.filter(F.col("similarity") > threshold))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    ranked = strong.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "movie_id", "neighbor_id", "similarity", "n_common", F.col("rank").cast("int")
    )


def item_neighbors(train: DataFrame, queries: DataFrame, k: int = 10, threshold: float = 0.85) -> DataFrame:
    """For each queried (viewer, movie), the viewer's ``k`` most similar rated movies.

    Candidates are the viewer's other training movies with :func:`item_similarity` strictly
    above ``threshold``; ties go to the smaller movie id.  Each is looked up where its
    similarity is computed, so neither similarities nor candidates below the threshold are shuffled.
    """
    near = _block_rows(train, F.avg("rating"), queries).mapInArrow(co.near_rated_movies(threshold, k), _NEAR)
    order = Window.partitionBy("user_id", "movie_id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    ranked = near.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "user_id", "movie_id", "neighbor_id", "similarity", F.col("rank").cast("int")
    )
