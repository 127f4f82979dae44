"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _list_matching(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def has_files_with_suffix(spark: SparkSession, path: str, ending: str) -> bool:
    """Check whether ``path`` or any of its direct children has the suffix ``ending``, which may be a glob pattern."""
    basename = path.rstrip("/").rpartition("/")[2]
    return (
        fnmatchcase(basename, f"*{ending}")
        or len(_list_matching(spark, path, f"*{ending}")) > 0
    )


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_depth(spark: SparkSession, path: str) -> int:
    """Return a directory's depth below the root. For a file, return the depth of its parent directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth() - (not fs.isDirectory(hadoop_path))


def children(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().getName() for status in _list_matching(spark, folder, pattern)
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a multi-level glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
