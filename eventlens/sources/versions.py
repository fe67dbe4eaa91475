"""A small file that says which files of a folder are valid, replaced in one step.

Readers see the state before a change or after it, never a part of it.  Files
that the pointer doesn't name, such as those of a run that failed, are ignored.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

POINTER = "_current.json"


def current(spark: SparkSession, folder: str) -> dict | None:
    """What the folder's pointer says, or None if there is none yet."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{POINTER}")
    files = path.getFileSystem(conf)
    if not files.exists(path):
        return None
    stream = files.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace(spark: SparkSession, folder: str, state: dict) -> None:
    """Make ``state`` the folder's current one by renaming a finished file over the old."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{POINTER}")
    files = target.getFileSystem(conf)
    written = jvm.org.apache.hadoop.fs.Path(f"{folder}/_next-{uuid.uuid4().hex}.json")
    stream = files.create(written, False)
    try:
        stream.write(bytearray(json.dumps(state).encode()))
    finally:
        stream.close()
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.valueOf("OVERWRITE")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
    context.rename(files.makeQualified(written), files.makeQualified(target), options)
