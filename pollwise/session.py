"""Session setup and the shared working folder.

Every job works in UTC: vote times arrive as zone-less UTC text, and the hour
and minute buckets of the result tables are UTC buckets.

Jobs that write intermediate tables (streaming checkpoints, changelogs,
lineage cuts in iterative jobs) put them under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be shared storage visible to
every executor; nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "pollwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    Adaptive execution stays on for batch jobs: it coalesces small shuffle
    partitions and splits skewed ones at run time. Streaming state uses the
    RocksDB store so that per-key state (deduplication, counters) can grow
    past executor heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Broadcast only what is measured: static size estimates are off, and
        # adaptive execution broadcasts a join side after its shuffle stage
        # has shown its real size. Explicit hints (after a row-count check)
        # still apply.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the election's official zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_members(spark: SparkSession) -> None:
    """Let the session's JSON parser keep the last of a repeated member instead of rejecting the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: intermediate state must live on
    storage that survives the loss of an executor.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        found = spark.sparkContext.getCheckpointDir()
        base = found if found else None
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for "
            "checkpoints and intermediate tables"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/pollwise/{job}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage of iterative and many-step jobs: later steps reread
    the written rows, also after an executor is lost, instead of computing them
    again. Parquet keeps column pruning and exact size statistics.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
