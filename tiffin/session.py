"""Session helpers: the shared output folder and a local session for tests
and command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, which `spark.checkpoint.dir` names.

    It must be set before the session starts; a folder chosen later could be
    one that only this machine sees.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tiffin/{job}/{uuid.uuid4().hex}"


def local_session(cores: int = 8, app: str = "tiffin") -> SparkSession:
    """A local session sized for small inputs. Its checkpoint folder is a new
    temporary one, unless Spark's own settings name a folder."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not spark.conf.get(CHECKPOINT_CONF, None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return spark
