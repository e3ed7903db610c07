"""Tables that streaming jobs maintain with ``foreachBatch``.

Two layouts, both safe to replay (a micro-batch that runs again after a
failure rewrites exactly what it wrote the first time):

* **Per-batch log**: each micro-batch writes its rows to its own
  ``batch_id=N`` folder, overwriting it. Readers compact the log by key.
  Appending costs O(batch), so it suits large key spaces.
* **Versioned snapshot**: micro-batch N reads version N-1, merges its rows by
  key and writes version N. Readers take the highest version whose write has
  finished, so a refresh never disturbs them. Rewriting costs
  O(table), so it suits small key spaces (tallies, result tables). The writer
  removes its older versions, but none that a reader has borrowed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION = "version="
_BORROWED = "_borrowed"
#: Newest versions that a writer leaves in place for readers that borrow none.
KEPT_VERSIONS = 3
#: Hours after which a version counts as given back, since its reader may have died.
LONGEST_READ_HOURS = 24


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of a per-batch log."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def version_folder(root: str, version: int) -> str:
    return f"{root}/{_VERSION}{version:012d}"


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_folder(root, version))


def _on_file_system(spark: SparkSession, path: str) -> tuple:
    """The cluster's file system that holds ``path``, and ``path`` as it takes it."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _entries(spark: SparkSession, root: str) -> dict[str, int]:
    """The entries of ``root`` by name, with the time of their last change in milliseconds."""
    fs, path = _on_file_system(spark, root)
    return {entry.getPath().getName(): entry.getModificationTime() for entry in fs.listStatus(path)} if fs.exists(path) else {}


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, found = _on_file_system(spark, path)
    return bool(fs.exists(found) and fs.getFileStatus(found).isDirectory())


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ended (it holds Spark's success marker)."""
    return "_SUCCESS" in _entries(spark, folder)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest version whose write has finished."""
    versions = sorted((int(n[len(_VERSION):]) for n in _entries(spark, root) if n.startswith(_VERSION)), reverse=True)
    return next((v for v in versions if is_finished(spark, version_folder(root, v))), None)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_folder(root, version))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The highest finished version of a versioned snapshot table."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no version written under {root}")
    return read_version(spark, root, version)


@contextmanager
def borrowed_latest(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """The highest finished version, which stays in place until the block ends.

    For readers that take longer than a few refreshes. A note beside the versions
    names the borrowed one; it is removed at the end.
    """
    while True:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no version written under {root}")
        fs, note = _on_file_system(spark, f"{root}/{_BORROWED}/{version}.{uuid.uuid4().hex}")
        fs.create(note).close()
        try:
            # It may have gone between the look and the note.
            if is_finished(spark, version_folder(root, version)):
                yield read_version(spark, root, version)
                return
        finally:
            fs.delete(note, False)


class VersionWriter:
    """Writes the versions of a table and removes those of its own that are no longer needed.

    The newest ``keep`` versions stay, and any that a reader has borrowed. Versions
    that another run wrote are never touched, so a restart leaves at most ``keep`` more.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = KEPT_VERSIONS):
        self.spark, self.root, self.keep = spark, root, max(2, keep)
        self.written: list[int] = []

    def write(self, df: DataFrame, version: int) -> None:
        write_version(df, self.root, version)
        self.written = sorted({*self.written, version})
        oldest_loan = (time.time() - LONGEST_READ_HOURS * 3600) * 1000
        notes = _entries(self.spark, f"{self.root}/{_BORROWED}").items()
        borrowed = {int(name.split(".")[0]) for name, made in notes if made > oldest_loan and name[0].isdigit()}
        for old in self.written[: -self.keep]:
            if old not in borrowed:
                fs, folder = _on_file_system(self.spark, version_folder(self.root, old))
                fs.delete(folder, True)
                self.written.remove(old)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All micro-batches of a per-batch log, with their ``batch_id``."""
    return spark.read.option("basePath", root).parquet(f"{root}/batch_id=*")
