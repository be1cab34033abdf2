"""Path and file helpers built on the Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from panelwright.errors import ConfigError, MissingInputError


def resolve_path(base_dir: str, path: str) -> str:
    """Resolve ``path`` against ``base_dir``, leaving absolute paths and URIs unchanged."""
    if path.startswith("/") or ":/" in path:
        return path
    return f"{str(base_dir).rstrip('/')}/{path}"


def glob_paths(
    spark: SparkSession, pattern: str, limit: int | None = None
) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by path."""
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    count = 0 if statuses is None else len(statuses)
    return [statuses[i].getPath().toString() for i in range(count)[:limit]]


def find_one(spark: SparkSession, pattern: str) -> str:
    """Return the single path that matches a glob pattern.

    Raises if nothing matches, or if several paths do, since choosing one would be arbitrary.
    """
    matches = glob_paths(spark, pattern, limit=2)
    if not matches:
        raise MissingInputError(f"nothing matches {pattern}")
    if len(matches) > 1:
        raise ConfigError(f"{pattern} has more than one match: {', '.join(matches)}")
    return matches[0]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of any base directory."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
