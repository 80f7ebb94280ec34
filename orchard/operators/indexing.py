"""Dense, ordered row numbers computed without gathering rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead we range-partition and sort the rows, number them within
each sorted partition from ``monotonically_increasing_id`` (whose low 33 bits
count rows inside a partition), and add the row counts of all earlier
partitions.  Only one count per partition reaches a small window, so the cost
stays one sort plus a tiny aggregate however large the input is.

The numbered rows are checkpointed to the session's shared checkpoint folder
before they are counted: the counts and the rows must see the very same
partitions, and re-planning (or recomputing after a lost executor) could
otherwise split them differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

_LOCAL_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str = "row_index", start: int = 0
) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` in the given total order.

    ``order_by`` should identify rows uniquely; rows that tie are numbered in an
    unspecified order among themselves.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn("__index_mono", F.monotonically_increasing_id())
    tagged = ordered.checkpoint(eager=True).select(
        "*",
        F.shiftright("__index_mono", _LOCAL_BITS).alias("__index_part"),
        F.col("__index_mono").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("__index_local"),
    ).drop("__index_mono")
    counts = tagged.groupBy("__index_part").agg(F.count(F.lit(1)).alias("__index_n"))
    earlier = Window.orderBy("__index_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__index_part", F.coalesce(F.sum("__index_n").over(earlier), F.lit(0)).alias("__index_offset"))
    # One row per partition of the sort, so the offsets table is small by construction.
    return (
        tagged.join(F.broadcast(offsets), "__index_part")
        .withColumn(name, F.col("__index_offset") + F.col("__index_local") + F.lit(start))
        .drop("__index_part", "__index_local", "__index_offset")
    )
