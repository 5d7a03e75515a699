"""Read-only helpers for any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    fs, glob = _resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    if not (statuses := fs.globStatus(glob)):
        return []
    # Convert all entries in bulk to avoid several JVM round trips per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualified_uri(spark: SparkSession, path: str, escaped: bool = True) -> str:
    """Resolve ``path`` to a fully qualified URI as Spark would. Use ``escaped=False`` for URIs passed to Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (
        qualified_path.toUri().toASCIIString() if escaped else qualified_path.toString()
    )


def ensure_replaceable(spark: SparkSession, path: str, allowed_pattern: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a file or has an entry not matching the ``allowed_pattern`` regex."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        if not re.fullmatch(allowed_pattern, status.getPath().getName()):
            raise FileExistsError(
                f"{path} isn't an earlier result, so it won't be replaced."
            )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
