"""Where jobs write: a shared folder taken from the session's checkpoint setting."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.nightlog.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh local folder is
    created and registered, so that tests and single-machine runs work. On a
    cluster a missing setting is an error: a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="nightlog-ckpt-")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``spark.nightlog.output.dir`` or
    ``<checkpoint dir>/nightlog``."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/nightlog"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one run of ``job``."""
    path = f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
