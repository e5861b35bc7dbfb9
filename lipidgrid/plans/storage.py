"""Where jobs put what they write, and file moves through Hadoop's API.

Jobs write under a run folder of the cluster's shared folder, the one the
session names in ``spark.checkpoint.dir``. Moving finished files into
place goes through Hadoop's FileContext so it works on any Hadoop
filesystem (HDFS, object stores, local disk).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a private temporary folder is created and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lipidgrid-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/lipidgrid/{job}/run-{uuid.uuid4().hex[:12]}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, p).getFileSystem(conf)


def exists(spark: SparkSession, p: str) -> bool:
    return bool(_fs(spark, p).exists(_path(spark, p)))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    statuses = _fs(spark, pattern).globStatus(_path(spark, pattern))
    return [] if statuses is None else sorted(s.getPath().toString() for s in statuses)


def move_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, atomically replacing an existing ``dst``.

    On a local disk the checksum file that came with ``src`` is dropped, so
    that users may edit the file and Spark still reads it.
    """
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dst_path = _path(spark, dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    perm = jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault()
    fc.mkdir(dst_path.getParent(), perm, True)
    rename_opt = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_opt, 1)
    opts[0] = rename_opt.OVERWRITE
    fc.rename(_path(spark, src), dst_path, opts)
    fs = _fs(spark, dst)
    if jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs):
        fs.getRawFileSystem().delete(fs.getChecksumFile(dst_path), False)


def remove_own(spark: SparkSession, p: str) -> None:
    """Delete a folder this run created (staging output)."""
    _fs(spark, p).delete(_path(spark, p), True)
