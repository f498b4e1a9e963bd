"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Settings the library relies on: UTC for audit timestamps, AQE for runtime
#: coalescing and skew handling, Arrow for the pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "shelfwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context).  Only when neither is set, as in a local test session, a
    fresh folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the work root, e.g. ``job_folder(spark, "warehouse", key)``."""
    return "/".join([work_root(spark), "shelfwise", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the work root, for one run."""
    return job_folder(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark resolves it to."""
    return _status(spark, path, "exists")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a table stored as a folder of part files, False for a single file."""
    return _status(spark, path, "isDirectory")


def _status(spark: SparkSession, path: str, question: str) -> bool:
    place, store = hadoop_path(spark, path)
    return bool(getattr(store, question)(place))


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that Spark resolves it to, as Java objects."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: The folder that staged tables go to while a block of discarded_stages runs.
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the shared work folder and read it back.

    This cuts lineage like ``checkpoint()``, but computes the input once and
    lets later readers prune columns.  The table survives executor loss
    because it lives on the cluster's shared storage.  It is deleted when the
    session ends, or at the end of a :func:`discarded_stages` block.
    """
    return _staged(df, _stage_folder.get() or _session_stages(df.sparkSession), name)


def _staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _session_stages(spark: SparkSession) -> str:
    """The folder of this application's staged tables, which goes when its JVM ends."""
    root = job_folder(spark, "stage", spark.sparkContext.applicationId)
    folder, store = hadoop_path(spark, root)
    if store.mkdirs(folder):
        store.deleteOnExit(folder)
    return root


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder below the work root, deleted at the end of the block."""
    root = fresh_folder(spark, "temporary")
    try:
        yield root
    finally:
        folder, store = hadoop_path(spark, root)
        store.delete(folder, True)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like :func:`materialize` whose tables are deleted at the end of the block.

    Whatever is read after the block must have been written by then.
    """
    with temporary_folder(spark) as root:
        yield lambda df: _staged(df, root, "stage")


@contextmanager
def discarded_stages(spark: SparkSession) -> Iterator[None]:
    """Deletes all tables that :func:`materialize` stages in the block, also within library functions, at its end.

    A job that writes its result in the block leaves nothing else behind.
    """
    with temporary_folder(spark) as root:
        before = _stage_folder.set(root)
        try:
            yield
        finally:
            _stage_folder.reset(before)
