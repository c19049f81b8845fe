"""File-system helpers over Hadoop's FileSystem API.

Paths may be local, HDFS or an object store; whatever the session's Hadoop
configuration can open works. Only the pointer file of ``warehouse`` and the
writers use these, and they only ever remove folders the same run created.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of change of the direct children of ``path``."""
    fs, jpath = _fs(spark, path)
    return sorted((str(st.getPath().getName()), st.getLen(), st.getModificationTime()) for st in fs.listStatus(jpath))


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Let ``path`` hold ``text``, whole or not at all.

    The text is written under another name and then renamed over ``path``, which HDFS and
    local disks do in one step; an object store needs a committer that offers the same.
    """
    fs, jpath = _fs(spark, path)
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    if fs.getScheme() == "file":
        at = Path(str(jpath.toUri().getPath()))
        at.parent.mkdir(parents=True, exist_ok=True)
        written = at.with_name(draft.rsplit("/", 1)[-1])
        written.write_text(text, encoding="utf-8")
        written.replace(at)
        return
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    jdraft = jvm.org.apache.hadoop.fs.Path(draft)
    out = fs.create(jdraft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    over = gateway.new_array(rename, 1)
    over[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(jdraft), fs.makeQualified(jpath), over)


def read_text(spark: SparkSession, path: str) -> str | None:
    """What ``path`` holds; None if there is no such file."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the calling run created itself."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
