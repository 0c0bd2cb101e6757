"""Session settings and shared folders.

The library never builds its own session; callers pass one in.  ``recommended_conf``
lists the settings the jobs are designed for (adaptive execution with skew-join
splitting and runtime broadcast conversion), and ``work_dir`` hands out folders in the
shared checkpoint location for lineage cuts, incremental targets and stream state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings for a cluster run.

    Partitions are coalesced at runtime; a join side is broadcast only after adaptive
    execution has measured it below the runtime threshold; skewed shuffle partitions
    are split; stream state is kept in RocksDB on local disk.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "128m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.parquet.compression.codec": "snappy",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without the setting
    (a test or a laptop) gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="boostlens-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/boostlens/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder (rather than a single file)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def create_file(spark: SparkSession, path: str) -> None:
    """Creates an empty file, which must not exist yet."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(hpath, False).close()


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """The paths of the files and folders that match a pattern; none if nothing does."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hpath)
    return [f.getPath().toString() for f in found or []]


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files in a folder; none if it does not exist."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f.getPath().getName() for f in found or []]
