"""Scoring predictions against held-out truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.ratings import KEYS

# Absolute-error buckets of the error report, in bucket order 0 to 4.
ERROR_BUCKETS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]


def prediction_errors(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Actual and predicted rating with ``error = actual - predicted`` per shared key."""
    return truth.select(*KEYS, "rating").join(predictions.select(*KEYS, "prediction"), KEYS).select(
        *KEYS, "rating", "prediction", (F.col("rating") - F.col("prediction")).alias("error")
    )


def _bucket_table(spark: SparkSession) -> DataFrame:
    rows = [(i, label) for i, label in enumerate(ERROR_BUCKETS)]
    return spark.createDataFrame(rows, "bucket int, label string")


def error_histogram(errors: DataFrame) -> DataFrame:
    """Counts of absolute errors in ``[0,1) [1,2) [2,3) [3,4) [4,inf)``, always five rows.

    The absolute error is rounded to 9 places first so that float noise does
    not move an error of exactly 1 below its bucket.
    """
    bucket = F.least(F.floor(F.round(F.abs(F.col("error")), 9)), F.lit(4)).cast("int")
    counts = errors.filter(F.col("error").isNotNull()).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # Five fixed rows, so this side of the join is bounded by construction.
    buckets = F.broadcast(_bucket_table(errors.sparkSession))
    return buckets.join(counts, "bucket", "left").select(
        "bucket", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def error_metrics(errors: DataFrame) -> DataFrame:
    """One row: number of errors, mean squared error and its root."""
    sq = F.col("error") * F.col("error")
    return errors.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(sq).alias("mse"),
        F.sqrt(F.avg(sq)).alias("rmse"),
    )


def grouped_error_metrics(errors: DataFrame, by: str) -> DataFrame:
    """Error count, MSE and RMSE per value of ``by``."""
    sq = F.col("error") * F.col("error")
    return errors.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse"), F.sqrt(F.avg(sq)).alias("rmse")
    )
