"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for: UTC texts, adaptive execution with skew
# handling, zstd files.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


LOCAL_DRIVER_MEMORY = "8g"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "changefold",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``shuffle_partitions`` holds in local mode."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local"):
        # In local mode every task runs in the driver's JVM.
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in {**conf, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_WORK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged batches, checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder,
    kept for the life of its application; a cluster session must name a
    shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_WORK:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="changefold-")
        sc.setCheckpointDir(os.path.join(path, "rdd"))
        _LOCAL_WORK[app] = path
    return _LOCAL_WORK[app]


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)
