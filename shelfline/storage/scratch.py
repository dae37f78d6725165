"""Store intermediate results under ``spark.checkpoint.dir`` so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfline.storage.folders import get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_stash_scope: ContextVar[str | None] = ContextVar("stash_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _register_cleanup(spark, tempfile.mkdtemp(prefix="shelfline-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_session_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    return _register_cleanup(
        spark, _make_unique_folder(spark, get_checkpoint_folder(spark), "shelfline-")
    )


@contextmanager
def work_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a temporary folder hidden from Spark's file listings, and delete it when the context exits."""
    folder = _make_unique_folder(
        spark, parent or get_checkpoint_folder(spark), "_work-"
    )
    try:
        yield folder
    finally:
        fs, hadoop_path = get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and sort order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as temporary Parquet files that are deleted when the application exits.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics.

    Args:
        spark: Session used to read the data back. Defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{_stash_scope.get() or create_session_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scoped_stashes(spark: SparkSession) -> Iterator[None]:
    """Delete data stashed inside this context on exit, so that long-running jobs do not accumulate scratch files."""
    with work_folder(spark) as folder:
        token = _stash_scope.set(folder)
        try:
            yield
        finally:
            _stash_scope.reset(token)


def _register_cleanup(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, new_folder)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def _make_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder
