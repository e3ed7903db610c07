"""The address history of everybody registered, kept up to date as profile pages arrive.

The table is a pair of per-batch logs: the address records of each micro-batch, and
the periods of the people in it. A person's periods are those of the latest batch
that had a record of them, so a new address closes the open period without
rewriting what is stored about others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators.registry import addresses, changed_periods
from pollwise.streaming.tables import batch_folder, read_log, write_batch


def address_history_writer(spark: SparkSession, table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging profile pages into the history table. Batches
    may bring pages in any order and again; a replayed batch overwrites its own output."""

    def merge(pages: DataFrame, batch_id: int) -> None:
        write_batch(addresses(pages), f"{table_dir}/records", batch_id)
        records = spark.read.parquet(batch_folder(f"{table_dir}/records", batch_id))
        earlier = read_log(spark, f"{table_dir}/records").where(F.col("batch_id") < batch_id)
        write_batch(changed_periods(earlier, records), f"{table_dir}/periods", batch_id)

    return merge


def start_address_history(pages: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    return (
        pages.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(address_history_writer(pages.sparkSession, table_dir))
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .queryName("address_history")
        .start()
    )


def read_address_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current history: one row per address held."""
    periods = read_log(spark, f"{table_dir}/periods")
    latest = periods.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    return periods.join(latest, ["id", "batch_id"], "left_semi").drop("batch_id")
