"""Session helpers: bounded broadcasts and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest small side, in rows, that is ever broadcast. Rosters hold hundreds of
# records and schedules tens of matches; above this a shuffle join is used.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast when it has at most max_rows rows, else leave it to a shuffle join.

    The count reads only the small side (a dimension of fixed size).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Inside the block, the session has this setting; afterwards the one before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def at_most_shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Inside the block, shuffles are planned with at most this many partitions."""
    name = "spark.sql.shuffle.partitions"
    with session_setting(spark, name, str(min(int(spark.conf.get(name)), most))):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When it is unset, a local session gets a fresh temporary folder. On a cluster that is
    an error, as executors do not see each other's local folders.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="crowdscore-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folders, as a mark that a step is done."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of a folder, empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder another place on its file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop(target).getParent())
    if not fs.rename(hadoop(path), hadoop(target)):
        raise OSError(f"could not move {path} to {target}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a new work folder and read from there, so that later steps do not repeat what made it."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
