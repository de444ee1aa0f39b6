"""Session helpers: where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder is the session's ``spark.checkpoint.dir``; the
library reads it and never picks a machine-local folder there. Only a local-mode
session without that setting gets a private folder under the system temp dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables that every executor can reach."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) for this cluster session")
    path = tempfile.mkdtemp(prefix="feedframe-")
    spark.sparkContext.setCheckpointDir(path)  # later calls find this one
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder when nothing is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd")


def local_session(cores: int = 8, app: str = "feedframe") -> SparkSession:
    """A local session configured like the tests and examples run it."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Used between the stages of multi-pass jobs: later passes read the stored narrow
    rows instead of re-running the scan and parse, the lineage stays short, and a
    lost executor costs only the current pass.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
