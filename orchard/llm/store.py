"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.session import job_folder
from orchard.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder, with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps neither repeat the work nor depend on
    the executors that did it.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
