"""Small file-system helpers on the cluster's Hadoop file system.

They check whether a job's own output already exists (to resume work), remove a
folder the same run has just written, and read and create small text files.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    fs, p = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole under its name; an error if the name is taken."""
    fs, p = _fs(spark, path)
    draft = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}")[1]
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(p) or not fs.rename(draft, p):
        fs.delete(draft, False)
        raise FileExistsError(path)


def input_fingerprint(df: DataFrame) -> str:
    """A short id of the files a DataFrame reads (name, size and time of change) and of its schema."""
    h = hashlib.sha1()
    for f in sorted(df.inputFiles()):
        fs, p = _fs(df.sparkSession, unquote(f))
        status = fs.getFileStatus(p)
        h.update(f"{f} {status.getLen()} {status.getModificationTime()}".encode())
    h.update(df.schema.json().encode())
    return h.hexdigest()[:16]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream_parquet(spark: SparkSession, path: str, schema):
    """A file stream over a table: its folder of part files, or - for a table
    stored as one file - the files of that name in its parent folder."""
    reader = spark.readStream.schema(schema)
    if any(ch in path for ch in "*?[{") or is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
