"""Session settings and the shared work folder.

Jobs that write intermediate tables, outputs or stream checkpoints put them
below the folder named by ``spark.checkpoint.dir``, which on a cluster is a
shared file system.  When the session names none, a fresh folder on Hadoop's
default file system is used, unless that is local and the executors are not.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting, ANSI casts, checkpoint cleanup.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Checkpointed rows of a surrogate-id step are deleted once unreferenced,
    # so long-running streams do not fill the checkpoint folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tallyframe", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with JOB_SETTINGS plus ``conf``.

    ``master`` is left to ``spark-submit`` unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, registering a fresh one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    jvm = sc._jvm
    fs = jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file" and not re.match(r"local($|\[)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: the default file system is local")
    sc.setCheckpointDir(str(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"/tmp/tallyframe-{uuid.uuid4().hex}")).toString()))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path below the work root that no earlier run has used."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
