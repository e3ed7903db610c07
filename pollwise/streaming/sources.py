"""Streaming sources and sinks for topics.

A topic is read either from a message broker (Kafka) or from a folder of
landed Parquet files with the same columns. Both give the record columns the
jobs use: ``log_partition``, ``log_offset``, ``msg_timestamp``, ``value``.

The broker adapter only sets options and renames columns; it needs the
``spark-sql-kafka-0-10`` package matching the cluster's Spark and Scala
versions on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landed_topic_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``, oldest
    first; files already processed are remembered in the checkpoint."""
    sample = spark.read.option("pathGlobFilter", file_glob).parquet(folder)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def broker_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream a broker topic from ``starting_offsets`` as record columns."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return broker_records(reader.load())


def broker_records(messages: DataFrame) -> DataFrame:
    """A broker's messages as record columns.

    Tally messages carry their place in the changelog as a header, which orders
    them across the topic's partitions; others have the broker's own offset.
    """
    header = F.get(F.filter("headers", lambda h: h["key"] == "log_offset"), F.lit(0))["value"]
    return messages.select(
        "topic",
        F.col("partition").alias("log_partition"),
        F.coalesce(header.cast("string").cast("bigint"), F.col("offset")).alias("log_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("key").alias("msg_key"),
        "value",
    )


def to_broker_messages(df: DataFrame, topic: str) -> DataFrame:
    """Shape keyed JSON messages (``key``, ``value``) for a broker sink. Their
    ``batch_id`` and ``log_offset``, where given, travel as headers, so readers
    can order records across keys and partitions."""
    header = F.array(*[
        F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))
        for name in ("batch_id", "log_offset") if name in df.columns
    ])
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        header.alias("headers"),
        F.lit(topic).alias("topic"),
    )
