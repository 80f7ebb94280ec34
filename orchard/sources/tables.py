"""Declared schemas and readers for the stored tables.

Tables are parquet datasets named ``<name>.parquet`` under a data folder.  We
always read with a declared schema so that a file with drifted types fails
loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RATING_QUERIES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]
)

SPECIMENS = T.StructType(
    [
        T.StructField("specimen_id", T.LongType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
    ]
)

LANDED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "rating_queries": RATING_QUERIES,
    "viewers": VIEWERS,
    "specimens": SPECIMENS,
    "landed_lines": LANDED_LINES,
}

# The four measurement columns of a specimen, in feature order.
SPECIMEN_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def rating_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_queries")


def viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "viewers")


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines")
