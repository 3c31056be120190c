"""Small files in the shared folder, through the file systems that Spark itself uses."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names and sizes of what lies in ``folder``; nothing if there is no such folder."""
    where, system = _open(spark, folder)
    if not system.exists(where):
        return {}
    return {found.getPath().getName(): found.getLen() for found in system.listStatus(where)}


def read_text(spark: SparkSession, path: str) -> str:
    where, system = _open(spark, path)
    stream = system.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a new file; raises FileExistsError if the name is taken, also by a writer at the same time."""
    where, system = _open(spark, path)
    try:
        stream = system.create(where, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            raise FileExistsError(path) from error
        raise
    stream.write(bytearray(text, "utf-8"))
    stream.close()
