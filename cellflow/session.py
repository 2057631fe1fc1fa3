"""Spark session settings and the shared work folder.

Jobs that must write intermediate or published tables put them below the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage.  A folder is only invented when that setting is missing, which
happens in local test sessions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "cellflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # A local session keeps its catalog tables in a folder of its own; on a
        # cluster the warehouse is part of the cluster's configuration.
        conf["spark.sql.warehouse.dir"] = tempfile.mkdtemp(prefix="cellflow-warehouse-")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A local session without the setting gets a temporary folder.  On a cluster
    such a folder would exist on one machine only, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not is_local(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="cellflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def is_local(master: str) -> bool:
    """Whether driver and executors are one process (``local``, ``local[8]``, not ``local-cluster``)."""
    return master == "local" or master.startswith("local[")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh path for one job run, below the shared checkpoint folder; writers create it."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/cellflow-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later stages then neither recompute it nor depend on the executors that
    made it, and read only the columns they use.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os`` calls."""
    return path[len("file:"):] if path.startswith("file:") else path
