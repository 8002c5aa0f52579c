"""Where intermediate and published tables live.

Jobs that cut lineage or keep restartable state write tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``. The setting is read from the session; on a cluster an
unset setting is an error the caller must fix, since a machine-local folder would not survive
the loss of the machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, also registered with the SparkContext.

    On a cluster the setting is required. A local-mode session (one machine, no executors
    elsewhere) without it gets a fresh folder of its own under the system temp folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="rakeweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/rakeweave/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df`` (never appends)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_version(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new version of the table at ``path`` and return the stored version.

    The rows are written to a folder of their own first. An empty file whose name gives the version
    then makes it the current one; creating it is a single step, so a stop at any point leaves the old
    table or the new one whole, and readers of the old one aren't disturbed. Old versions stay until
    the owner of the folder removes them.
    """
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{version}")
    jvm = spark.sparkContext._jvm
    number = max([int(name.split(".")[0]) for name in list_children(spark, f"{path}/_current")], default=0) + 1
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_current/{number:09d}.{version}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.createNewFile(marker):
        raise RuntimeError(f"version {number} of {path} exists already")
    return spark.read.parquet(f"{path}/{version}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that ``publish_version`` keeps."""
    markers = list_children(spark, f"{path}/_current")
    if not markers:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.parquet(f"{path}/{max(markers).split('.')[1]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that serves it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
