"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings the reports rely on or benefit from. Time zone: inputs are
# wall-clock values; UTC keeps any zoned conversion an identity.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app: str = "rescind",
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder; a cluster must name one, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="rescind-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def _input_paths(df: DataFrame) -> list[str]:
    """The paths that the files behind ``df`` were read from, as they were given to the reader.

    A table keeps its path when it is rewritten, whatever number of files it then has.
    """
    leaves, paths = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            paths += [roots.apply(k).toString() for k in range(roots.size())]
    return paths


def input_location(*frames: DataFrame) -> str:
    """A short digest of where ``frames`` are stored, the same after their content is replaced."""
    places = [",".join(_input_paths(df)) or "memory" for df in frames]
    return hashlib.sha1("|".join(places).encode()).hexdigest()[:16]


def path_version(spark: SparkSession, path: str) -> str:
    """Size, number of files and modification time of a file or folder, in one file-system call each."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(hpath)
    return f"{path}:{held.getLength()}:{held.getFileCount()}:{fs.getFileStatus(hpath).getModificationTime()}"


def input_fingerprint(spark: SparkSession, *frames: DataFrame, extra: str = "") -> str:
    """A short digest of the state of the files behind ``frames``, and of ``extra``.

    Names folders of derived results, so a replaced input or changed parameters
    lead to a new folder instead of reusing stale results. Nothing is known of
    inputs without files, so those get a new name every time.
    """
    parts = [extra]
    for df in frames:
        parts += [path_version(spark, path) for path in _input_paths(df)] or [uuid.uuid4().hex]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def run_together(*steps):
    """Run independent Spark actions at once (one thread each) and return their results in order.

    Each step submits its own jobs; submitting them together lets the
    scheduler fill the cluster with tasks of all of them. The first failure
    is raised after every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
