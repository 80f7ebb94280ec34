"""Ingest jobs over the stored ``landed_lines`` table of raw uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.session import job_folder
from orchard.sources import landed, tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.landed_lines(spark, data_dir)


def run_read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_interactions(_lines(spark, data_dir))


def run_read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_users(_lines(spark, data_dir))


def run_read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_ratings(_lines(spark, data_dir))


def run_read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_pairs(_lines(spark, data_dir))


def run_read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_points(_lines(spark, data_dir))


def run_quarantine_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.quarantine_landed_lines(_lines(spark, data_dir))


def run_landed_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every upload into typed tables under a new job folder and summarise per file."""
    return landed.landed_file_ingest(_lines(spark, data_dir), job_folder(spark, "ingest"))
