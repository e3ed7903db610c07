"""Landed tables, stored as Parquet, one file or folder per table.

A tables folder holds ``<name>.parquet`` for each table below. Readers take
the folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CANDIDATE_ROSTER = "candidate_roster"
VOTER_REGISTRY = "voter_registry"
PROFILE_PAGES = "profile_pages"
VOTE_MESSAGES = "vote_messages"
TALLY_FEED = "tally_feed"
TIMED_TALLY_FEED = "timed_tally_feed"

# (log_partition, log_offset) identifies a record of a topic; rows equal in
# these two columns are copies of one record.
RECORD_KEYS = ["log_partition", "log_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table. Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per record: exact copies of a record (same keys) collapse.

    Call this after projecting only the columns a job needs, so that the
    shuffle on the record keys moves narrow rows, not whole payloads.
    """
    return df.dropDuplicates(keys or RECORD_KEYS)


def spread_single_split(df: DataFrame) -> DataFrame:
    """Deal a freshly read table out to every core when its scan is one split.

    A file with a single row group is read by one task, and decoding JSON
    payloads is CPU-bound. One split has a bounded size, so the extra shuffle
    has too; a scan of more splits is returned unchanged.
    """
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
