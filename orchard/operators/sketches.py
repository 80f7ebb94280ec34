"""Approximate aggregates for planning at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the distinct-count sketch's buckets; small counts are exact.
SKETCH_BITS = 14


def approx_distinct_raters(pairs: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per movie, an estimate of its distinct viewers from a fixed-size sketch.

    The sketch combines map-side, so even a movie rated by a large share of
    all viewers costs a few kilobytes of state instead of a set of ids.
    """
    return pairs.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double").alias("approx_viewers")
    )
