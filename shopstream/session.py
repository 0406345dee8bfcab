"""Session settings the operators rely on, and where jobs keep their tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results, not only speed.  Repeated JSON keys keep their
# last value instead of failing the parse.
RESULT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for large runs: adaptive execution re-plans joins and partition
# counts from real sizes, and splits skewed shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that operators depend on for correct results."""
    for key, value in RESULT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "shopstream", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and the result settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.sql.session.timeZone", "UTC").config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RESULT_SETTINGS, **SCALE_SETTINGS}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own under the system temporary directory, which is then recorded in the
    session so that later jobs of the same session share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables")
    root = _LOCAL_ROOTS.get(sc.applicationId)
    if root is None:
        root = tempfile.mkdtemp(prefix="shopstream-")
        _LOCAL_ROOTS[sc.applicationId] = root
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
