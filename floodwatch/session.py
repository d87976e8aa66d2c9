"""Session helpers: table loading, the shared checkpoint folder and fresh output folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from floodwatch.schema import TABLE_SCHEMAS

# Folders that this process made for intermediate tables.
_intermediates: list[str] = []


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Tables with a known layout are read with their declared schema, which skips
    schema inference from file footers.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It comes from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary folder;
    a cluster session without one is an error, since a machine-local folder would not
    survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="floodwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root, named for its purpose."""
    return f"{checkpoint_root(spark)}/floodwatch/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used for intermediates that several later passes read (the flow table, value
    counts for order statistics): it is computed once, its lineage is cut, and a lost
    executor costs a re-read rather than a recompute. Reading it back as Parquet also
    gives the planner its real size for join planning.
    """
    path = fresh_dir(df.sparkSession, purpose)
    _intermediates.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the tables that :func:`materialize` wrote in this process; returns how many there were.

    Call it when the results built on them are written: until then their rows are still read.
    """
    removed = 0
    while _intermediates:
        store, path = _hadoop(spark, _intermediates.pop())
        removed += bool(store.delete(path, True))
    return removed


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    store, hpath = _hadoop(spark, path)
    return bool(store.exists(hpath))


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` and the path, as Hadoop's objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``, for tasks that read or write files themselves.

    Spark's schemes for S3, such as ``s3a``, are one and the same here.
    """
    store, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return store, path.rstrip("/")
