"""Session settings and shared scratch storage.

The library never creates its own cluster session in production: callers
pass a SparkSession in.  ``build_session`` exists for local runs and tests
and sets the options every job here relies on (adaptive execution with skew
splitting, UTC timestamps, no web UI).

Iterative jobs (PageRank) and restartable jobs need durable storage that
survives the loss of an executor.  They use the folder the cluster names in
``spark.checkpoint.dir``; ``scratch_dir`` reads it from the session and only
falls back to a caller-supplied default when the setting is absent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
# Fixed when a session starts.  Checkpoints are deleted once nothing refers to them.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, driver_memory: str | None = None,
                  app_name: str = "callweave") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    What is not given here stays as it was submitted: the master, the number of
    shuffle partitions, memory, and every setting that the submission names.
    """
    builder = SparkSession.builder.appName(app_name)
    given = {"spark.master": master, "spark.driver.memory": driver_memory,
             "spark.sql.shuffle.partitions": shuffle_partitions}
    for key, value in {**STARTUP_CONF, **given}.items():
        if value is not None:
            builder = builder.config(key, str(value))
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``default`` only if none is set."""
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if default is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative and restartable jobs "
                "need a shared folder that survives executor loss")
        current = default
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a fresh scratch folder and read it back.

    For loops that join their own result: a checkpoint keeps Spark's guess of the size, which
    the joins multiply from round to round until planning takes longer than the work.  The size
    of files is known.
    """
    path = scratch_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
