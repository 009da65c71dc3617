"""Small-file I/O on any file system Spark supports: local, HDFS or an object store."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Files are read fully into memory, and models are also sent to every executor.
MAX_FILE_BYTES = 512 << 20


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, a file's own name, or ``[]`` for a missing path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one string, since a streaming folder can hold many thousands.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging folder to its final path, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"cannot publish {staging_path} as {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file; raise ``OSError`` if it is missing, corrupt or too large."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        if fs.getFileStatus(hadoop_path).getLen() > MAX_FILE_BYTES:
            raise OSError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise OSError(
            f"cannot read {path}: {error.java_exception.getMessage()}"
        ) from error


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write an entire file, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single JSON document, serializing unsupported types such as dates as strings."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())
