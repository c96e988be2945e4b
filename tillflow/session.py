"""Session settings the jobs rely on.

All times in the sale data are UTC, JSON bodies may repeat a key (the last
value wins), and stateful or restartable jobs need a shared folder for
checkpoints.  ``ensure_conventions`` pins the two SQL settings on any
session; ``work_dir`` hands out fresh folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# SQL settings every job assumes: UTC wall clock for event times, and JSON
# objects with a repeated key parse with the last value kept.
_CONVENTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

TEXT_BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None,
    app_name: str = "tillflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the jobs of this package.

    Adaptive execution stays on so shuffle partitions coalesce on small
    inputs and skewed join partitions split on large ones.  The web UI is
    off: batch jobs here are run non-interactively.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (windows, deduplication keys) lives in RocksDB off
        # the JVM heap, with changelog checkpoints so each commit writes only
        # what changed.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        **_CONVENTIONS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_conventions(spark)
    return spark


def ensure_conventions(spark: SparkSession) -> SparkSession:
    """Pin the UTC time zone and last-key-wins JSON parsing on ``spark``."""
    for key, value in _CONVENTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def bound_text_batches(spark: SparkSession) -> SparkSession:
    """Hand rows to Python workers a few MB at a time on ``spark``.

    A batch is otherwise 10,000 rows whatever their length, and an executor
    holds several copies of it for each task.  A lower limit is kept.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    size = spark.sql(f"SET {key}").first().value
    if not size.isdigit() or int(size) > TEXT_BATCH_BYTES:
        spark.conf.set(key, str(TEXT_BATCH_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so
    it is required there.  Only a local-mode session without the setting
    gets a fresh folder of its own, which is then recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running stateful or restartable jobs"
        )
    root = tempfile.mkdtemp(prefix="tillflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` on whatever file system it names, if missing."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder: the result is
    written once and later stages read it instead of recomputing lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path`` (on any file system)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
