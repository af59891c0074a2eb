"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive query execution re-plans joins and coalesces small shuffle
    partitions at run time, and splits skewed join partitions, which the
    jobs rely on for hot keys they do not salt themselves.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, object store or a
    shared mount). It is read from the session; the library never invents one,
    because a machine-local folder would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds one unique sub-folder; its parent is the shared folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        # Single-machine session: one process sees every file, so a fresh
        # scratch folder is as shared as it needs to be.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return checkpoint_root(spark)
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")


def use_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Set the checkpoint folder to ``path`` only when the session names none."""
    sc = spark.sparkContext
    if not sc.getConf().get(CHECKPOINT_CONF, None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark-work/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str = "steps") -> DataFrame:
    """Compute ``df`` once, keep it as a table in the shared folder, and return that table.

    A lost executor then costs its own tasks, not the whole chain of steps. A
    checkpoint would do the same but computes its input twice.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
