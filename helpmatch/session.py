"""Session settings and shared-folder helpers."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# measured shuffle sizes (broadcasting a side only when it is measured to be
# small), splits skewed join partitions and coalesces small ones. Streaming
# state (the seqs already counted from the change feed) lives in RocksDB on
# local disk with its changes checkpointed, so it can outgrow executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "helpmatch",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write (updates, checkpoints, stream sinks) put their output
    under it, so every executor sees the same files.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and spark.sparkContext.master.startswith("local"):
        # In local mode the one machine is the whole cluster, so a folder of
        # its own is shared by every task; on a cluster the setting is required.
        found = tempfile.mkdtemp(prefix="helpmatch-")
        spark.sparkContext.setCheckpointDir(found)
        log.warning("spark.checkpoint.dir is not set; using %s for this local session", found)
    if not found:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/helpmatch/{purpose}-{uuid.uuid4().hex[:12]}"


def fixed_dir(spark: SparkSession, purpose: str) -> str:
    """A stable folder under the shared folder (for targets a job replaces)."""
    return f"{shared_dir(spark)}/helpmatch/{purpose}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that nothing computes it again."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
