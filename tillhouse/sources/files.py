"""Helpers for JSON metadata files and directory listings on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict | None) -> None:
    """Write a small JSON metadata file. Dates are serialized as ISO strings."""
    write_bytes(spark, path, json.dumps(note, indent=2, default=str).encode())


def invalidate_metadata(spark: SparkSession, path: str) -> None:
    """Invalidate a metadata file so it reads as missing. Call this before modifying the files it describes."""
    if exists(spark, path):
        write_note(spark, path, None)


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the JSON metadata at ``path``, or None if it is missing, invalidated or partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its URI scheme, matching how Spark reports input file paths."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
