"""Session helpers: reliable checkpoint folder and scratch folders.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster names
in ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder; a cluster session must be configured explicitly.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    local = tempfile.mkdtemp(prefix="modelyard-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to reliable storage so later branches read fixed rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_parent(path: str) -> None:
    local = local_path(path)
    if "://" not in local:
        os.makedirs(os.path.dirname(local) or ".", exist_ok=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fs_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fs_read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file on any Hadoop filesystem, or None if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fs_write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file: to a temporary name, then renamed into place.

    The target must not exist yet, so readers never see it half written and
    nothing is overwritten.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def latest_version(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Highest numbered pointer file under ``folder`` and its text (0, None if none)."""
    names = [n for n in fs_list(spark, folder) if n.isdigit()]
    if not names:
        return 0, None
    top = max(names, key=int)
    return int(top), fs_read_text(spark, f"{folder.rstrip('/')}/{top}")


def publish_version(spark: SparkSession, folder: str, text: str) -> int:
    """Add the next numbered pointer file under ``folder`` holding ``text``."""
    seq, _ = latest_version(spark, folder)
    fs_write_text(spark, f"{folder.rstrip('/')}/{seq + 1:010d}", text)
    return seq + 1


def fs_list(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
