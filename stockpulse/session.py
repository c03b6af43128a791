"""Spark session settings for the jobs, and the shared working folder."""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are tuned for: adaptive execution (runtime coalescing of
# shuffle partitions, skew-join splitting, broadcast conversion from measured
# sizes), ANSI casts so bad input fails loudly, and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove checkpoint files once the DataFrame that made them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps every delivered id; RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "stockpulse",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; the web UI stays off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: ``spark.checkpoint.dir``.

    Jobs that store tables, streaming progress or lineage cuts put them
    under this folder so every executor (and a restarted job) sees them. On a
    cluster the setting must be present. Only a local-mode session without it
    gets a fresh temporary folder, which is then registered as its
    checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return str(value).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="stockpulse-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", value)
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set("spark.checkpoint.dir", value)
    return value


def default_location(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job's stored output on the cluster's shared storage.

    It depends on the source folder, so rerunning a job on the same extracts
    targets the same tables.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/stockpulse/{job}/{tag}"


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared folder and
    return the DataFrame that reads it.

    Used where one intermediate result feeds several branches of a report:
    it is computed once, and a lost executor no longer means recomputing the
    shuffles behind it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
