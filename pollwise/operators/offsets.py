"""Completeness of a landed topic: its unbroken ranges of offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets that are scanned together; a topic partition spreads over many such blocks.
BLOCK_OFFSETS = 1_000_000


def offset_ranges(log: DataFrame, block: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per longest run of consecutive offsets present in a partition.

    Returns log_partition, first_offset, last_offset, missing_before (offsets between
    the previous range and this one; NULL for the first, since a topic may have
    dropped its oldest records) and extra_rows (rows beyond one per offset). Runs are
    found within blocks of offsets first, then joined where they touch, so only
    one row per run and block is ordered by partition.
    """
    by_offset = log.groupBy("log_partition", "log_offset").agg(F.count(F.lit(1)).alias("rows"))
    blocks = by_offset.withColumn("block", F.floor(F.col("log_offset") / block))
    nth = F.row_number().over(Window.partitionBy("log_partition", "block").orderBy("log_offset"))
    # Within a run, offsets and their numbers rise together.
    runs = blocks.withColumn("run", F.col("log_offset") - nth).groupBy("log_partition", "block", "run").agg(
        F.min("log_offset").alias("first"), F.max("log_offset").alias("last"), F.sum(F.col("rows") - 1).alias("extra"))
    in_order = Window.partitionBy("log_partition").orderBy("first")
    starts = runs.withColumn("before", F.lag("last").over(in_order)).withColumn(
        "opens", F.when(F.col("first") == F.col("before") + 1, 0).otherwise(1)).withColumn("range", F.sum("opens").over(in_order))
    return starts.groupBy("log_partition", "range").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.min(F.when(F.col("opens") == 1, F.col("first") - F.col("before") - 1)).alias("missing_before"),
        F.sum("extra").alias("extra_rows")).drop("range")
