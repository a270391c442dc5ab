"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew-join
# splitting, and ANSI casts (the cleaning functions use try_* forms throughout).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str = "local[*]", app: str = "deedflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints there, so work survives the
    loss of an executor.  The setting is read from the session.  Only a
    local-mode session (one machine) without the setting gets a scratch
    folder of its own; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deedflow-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/deedflow-{label}-{uuid.uuid4().hex[:12]}"


def spread(df):
    """Give a CPU-heavy step at least one task per core.

    A small input (one Parquet row group) scans as a single task; it is then
    spread round-robin over the session's parallelism.  A larger file may still
    be one row group: it is cut into many partitions, but one of them gets all
    rows.  So inputs in fewer files than half the cores are spread too; all
    others, as any large table, are left as they are.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism or 0 < 2 * len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df
