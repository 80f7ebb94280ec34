"""Replaying a stored table as an ordered file stream.

Backfills and tests of streaming jobs need a table's rows to arrive in a given
order, in several micro-batches.  We write the rows range-partitioned and
sorted by the order column into numbered parquet files and stamp the files'
modification times in that order, so a file stream source with
``maxFilesPerTrigger`` reads them chunk by chunk in order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def replay_files(df: DataFrame, out_dir: str, order_by: str, files: int = 8) -> str:
    """Write ``df`` as up to ``files`` parquet files ordered by ``order_by``; returns ``out_dir``."""
    df.repartitionByRange(files, order_by).sortWithinPartitions(order_by).write.mode(
        "errorifexists"
    ).parquet(out_dir)
    spark: SparkSession = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = folder.getFileSystem(conf)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    base = int(time.time() * 1000) - 1000 * (len(parts) + 1)
    for i, part in enumerate(parts):
        fs.setTimes(part, base + 1000 * i, -1)
    return out_dir
