"""Where jobs write, and how a rerun replaces an output without deleting anything.

Every write lands in a fresh version folder ``<path>/v<UTC time>-<id>``.
Spark marks a finished write with ``_SUCCESS``; readers take the newest
finished version. A job stopped half-way therefore never exposes a partial
table, a rerun replaces what readers see, and no existing file is removed.

The shared work folder is the one the cluster names in
``spark.checkpoint.dir``. Only a single-machine (``local``) session that sets
none gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``, or else the folder set with
    ``SparkContext.setCheckpointDir``. The former is also registered as the
    checkpoint folder so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)"
        )
    root = _LOCAL_ROOT.get(sc.applicationId)
    if root is None:
        root = tempfile.mkdtemp(prefix="applens-")
        _LOCAL_ROOT[sc.applicationId] = root
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def output_root(spark: SparkSession, job: str, source_dir: str | None = None) -> str:
    """Default output folder of a job under the shared folder.

    Outputs and kept state of different deliveries never mix: the folder
    carries a digest of the source folder's absolute path or URI.
    """
    root = os.path.join(shared_dir(spark), "applens", job)
    if source_dir is None:
        return root
    place = source_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return os.path.join(root, f"source-{digest}")


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def new_version_path(path: str) -> str:
    """A fresh version folder under ``path`` for writers other than DataFrames."""
    return f"{path.rstrip('/')}/{_new_version()}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a version folder written by other means as finished."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, False).close()


def write_output(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, compression: str | None = None
) -> str:
    """Write ``df`` as a new version of the output at ``path``; return its folder. ``compression`` is the session's by default."""
    target = new_version_path(path)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(target)
    return target


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the job's default folder and read back, so that later passes do not compute it again."""
    path = write_output(df, output_root(df.sparkSession, job))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all finished versions of an output, oldest first."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    finished = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v")):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            finished.append(name)
    return [f"{path.rstrip('/')}/{name}" for name in sorted(finished)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of an output, or None."""
    return next(reversed(finished_versions(spark, path)), None)


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest finished version of an output written by :func:`write_output`."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished output under {path}")
    return spark.read.format(fmt).load(version)
