"""CSV files and landed profile documents.

The candidates and voters files are CSV with a header. Quotes inside a field
are doubled, as common CSV writers do, so the reader and
writer both use ``"`` as the escape character. Field text is never trimmed,
and voter columns are read as text: inferring types would turn the postal
code ``01970`` into the number 1970.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header; every column is text, an empty field
    is NULL."""
    return spark.read.options(**_CSV_OPTIONS).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file with a header and typed columns: the given schema, or
    types inferred from the data (an extra pass over the file)."""
    reader = spark.read.options(**_CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header, doubled quotes and untrimmed text."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def profile_documents(spark: SparkSession, path: str, request_seed: str = "voters") -> DataFrame:
    """Landed profile responses, one JSON document per file, shaped like the
    profile pages table: a page id from the file path, the file's
    modification time as fetch time, status 200 and the raw ``body``.
    Parsing happens in :mod:`pollwise.operators.registry`, which tolerates
    cut-off documents."""
    docs = spark.read.option("wholetext", "true").text(path)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.lit(request_seed).alias("request_seed"),
        F.lit(None).cast("int").alias("page_no"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def write_messages(messages: DataFrame, folder: str) -> None:
    """Append messages (a ``value`` text column) to a topic folder, one row
    per message with no message key, in the landed-topic shape."""
    rows = messages.select(F.lit(None).cast("binary").alias("msg_key"), F.col("value").cast("binary").alias("value"))
    rows.write.mode("append").parquet(folder)


def publish_to_broker(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send messages (a ``value`` text column, optional ``key`` and ``headers``) to a broker
    topic. Needs the ``spark-sql-kafka-0-10`` package on the classpath."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in messages.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    writer = messages.select(*cols).write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
