"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_pattern) or []
    ]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_pattern))


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, hadoop_target = resolve_hadoop_path(spark, target)
    file_system.mkdirs(hadoop_target.getParent())
    if file_system.exists(hadoop_target) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], hadoop_target
    ):
        raise OSError(f"could not move {source} to {target}")


def create_empty_file(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()
