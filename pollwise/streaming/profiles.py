"""Taking in person profiles from a folder of downloaded response files.

Each file holds one response of the profile service and is named by its page
number. The stream's checkpoint remembers which files were read. A store folder
holds three per-batch logs: an account of every file, the person records, and the
contents of files that are no profile response. Spark's readers pass over files
of no bytes, so these are not in the account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pollwise.operators.decode import payload_text
from pollwise.operators.registry import flatten_profiles, parsed_pages
from pollwise.streaming.tables import read_log, write_batch

UNREADABLE = "unreadable"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def profile_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the response files of ``folder``: page_id, fetched_at (the time of the file) and content."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = F.regexp_extract("path", r"([0-9]+)(?:\.[^/]*)?$", 1)
    return reader.load(folder).select(name.try_cast("bigint").alias("page_id"), F.col("modificationTime").alias("fetched_at"), "content")


def profile_files_writer(spark: SparkSession, store_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function taking in one delivery of files. Of files with equal
    bytes only the first to arrive, with the smallest page number, gives person records."""

    def take_in(files: DataFrame, batch_id: int) -> None:
        pages = files.withColumns({"digest": F.sha2("content", 256), "body": payload_text(F.col("content")), "http_status": F.lit(200)}).persist()
        results = parsed_pages(pages)
        account = results.select(
            "page_id", "digest", F.coalesce(F.size("_results"), F.lit(0)).cast("bigint").alias("persons"),
            F.when(F.col("_results").isNull(), UNREADABLE).alias("problem"))
        write_batch(account, f"{store_dir}/files", batch_id)
        log = read_log(spark, f"{store_dir}/files")
        seen = log.where(F.col("batch_id") < batch_id).select("digest")
        firsts = log.where(F.col("batch_id") == batch_id).groupBy("digest").agg(F.min("page_id").alias("page_id")).join(seen, "digest", "left_anti")
        write_batch(flatten_profiles(pages.join(firsts, ["digest", "page_id"], "left_semi"), keep=["fetched_at"]), f"{store_dir}/persons", batch_id)
        write_batch(results.where("_results is null").select("page_id", "content"), f"{store_dir}/{UNREADABLE}", batch_id)
        pages.unpersist()

    return take_in


def start_profile_files(files: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Take in the files of a :func:`profile_file_stream` as they land."""
    return (
        files.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(profile_files_writer(files.sparkSession, store_dir))
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .queryName("profile_files")
        .start()
    )


def read_file_account(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per file: page_id, persons (its person records), problem (``unreadable``
    or NULL) and repeat_of (the smallest page number of a file with the same bytes, if not its own)."""
    files = read_log(spark, f"{store_dir}/files")
    firsts = files.groupBy("digest").agg(F.min("page_id").alias("first"))
    return files.join(firsts, "digest").select(
        "page_id", "persons", "problem", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("repeat_of"))


def read_persons(spark: SparkSession, store_dir: str) -> DataFrame:
    """The person records of all files taken in, one row each."""
    return read_log(spark, f"{store_dir}/persons").drop("batch_id")
