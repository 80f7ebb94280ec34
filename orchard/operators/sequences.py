"""Frequent orders in which viewers rate movies."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.itemsets import _check_support
from orchard.operators.ratings import KEYS

SEQUENCES_SCHEMA = "sequence array<bigint>, support bigint, confidence double"
# No sequence is longer than the movies a viewer has rated, so this is no limit in practice.
_ANY_LENGTH = 10_000


def movie_sequences(events: DataFrame, min_support: int) -> DataFrame:
    """Every order of two or more movies that at least ``min_support`` viewers followed: ``sequence, support, confidence``.

    A viewer's time for a movie is the earliest ``rated_at`` of their rows for it; rows without one don't count.  A viewer
    follows a sequence if their times for its movies strictly increase, whatever lies between.  Confidence is the support
    divided by that of the sequence without its last movie.

    Movies that too few viewers rated are in no frequent sequence and go before histories are built.  Movies rated at the
    same time form one step of a history, of which a sequence can take only one.
    """
    _check_support(min_support)
    first = events.where(F.col("rated_at").isNotNull()).groupBy(*KEYS).agg(F.min("rated_at").alias("at"))
    frequent = first.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_support)
    steps = first.join(frequent.select("movie_id"), "movie_id", "left_semi").groupBy("user_id", "at").agg(F.sort_array(F.collect_list("movie_id")).alias("movies"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "movies")))
    histories = steps.groupBy("user_id").agg(F.transform(ordered, lambda s: s["movies"]).alias("sequence")).select("sequence").persist()
    n = histories.count()
    if n < min_support:
        return events.sparkSession.createDataFrame([], SEQUENCES_SCHEMA)
    # Spark ML takes a share of the histories and rounds up, so this gives exactly the support.
    mined = PrefixSpan(minSupport=(min_support - 0.5) / n, maxPatternLength=_ANY_LENGTH).findFrequentSequentialPatterns(histories)
    single = mined.where(F.forall("sequence", lambda s: F.size(s) == 1)).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("support")).persist()
    begins = single.select(F.col("sequence").alias("_begin"), F.col("support").alias("_of"))
    longer = single.where(F.size("sequence") > 1).withColumn("_begin", F.slice("sequence", 1, F.size("sequence") - 1))
    return longer.join(begins, "_begin").select("sequence", "support", (F.col("support") / F.col("_of")).alias("confidence"))
