"""Small metadata files: commit markers and audit events.

These are a few hundred bytes each, so they are written by the Spark driver
through the Hadoop FileSystem of their folder (local, HDFS or object store)
instead of by a Spark job.  A file is written under a hidden temporary name
and then renamed, so a reader never sees half a record; Spark's readers skip
names that start with ``_`` or ``.``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder; 0 if there is none."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Write ``text`` as ``folder/name``; the file appears whole or not at all."""
    jvm = spark.sparkContext._jvm
    fs, d = _fs(spark, folder)
    fs.mkdirs(d)
    tmp = jvm.org.apache.hadoop.fs.Path(d, f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    final = jvm.org.apache.hadoop.fs.Path(d, name)
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise OSError(f"could not publish {final}")
    return final.toString()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files in a folder (hidden ones skipped)."""
    fs, d = _fs(spark, folder)
    if not fs.exists(d):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(d)]
    return [n for n in names if not n.startswith(("_", "."))]
