"""File utilities built on the Hadoop FileSystem API, using the Spark session's configuration."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    fs, hadoop_path = get_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = get_hadoop_path(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_max_name(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last name in sort order matching a glob, or ``None`` if none matches or the directory is missing."""
    fs, glob_path = get_hadoop_path(spark, f"{directory}/{pattern}")
    matches = fs.globStatus(glob_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, failing if it already exists."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str, staging_dir: str) -> None:
    """Create a text file atomically by writing a staging file and renaming it."""
    staging_path = f"{staging_dir}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, staging_path, text.encode())
    fs, target = get_hadoop_path(spark, path)
    _, staging_file = get_hadoop_path(spark, staging_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(staging_file, target):
        raise FileExistsError(f"another writer published {path} first")
