"""Hadoop file system helpers and output versioning.

Published data is never deleted or overwritten. A replaceable output is a folder of numbered
versions, and readers use the latest committed one. A failed run therefore leaves the previous
version intact, and readers never see a partial write.
"""

import re
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Marker file that Spark adds to a folder once a write has completed.
SUCCESS_MARKER = "_SUCCESS"
# Extracts version numbers from the string representation of a Java array of paths.
LISTED_VERSION_PATTERN = re.compile(r"/v([0-9]{6,})(?=,[a-z][^:/]*:/|}\Z)")


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, without percent-encoding."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it is not a folder."""
    if not is_folder(spark, folder):
        return []
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a file into driver memory. Use only for files whose size does not grow with the data."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    fs, target_path = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not publish {source} as {target}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write the success marker to commit a version that was not produced by a single Spark write."""
    write_small_file(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a version is committed, i.e. has a success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def get_version_path(output: str, number: int) -> str:
    """Return the path of the given version of an output."""
    return f"{output}/v{number:06d}"


def version_numbers(spark: SparkSession, output: str) -> list[int]:
    """Return all version numbers, committed or not, newest first. The listing is fetched from the JVM as one string."""
    if not is_folder(spark, output):
        return []
    fs, hadoop_path = get_filesystem_and_path(spark, output)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(map(int, LISTED_VERSION_PATTERN.findall(listing)), reverse=True)


def get_last_version_number(spark: SparkSession, output: str) -> int:
    """Return an output's highest version number, committed or not, or 0 if it has no versions."""
    return max(version_numbers(spark, output), default=0)


def iter_finished_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Iterate over the paths of an output's committed versions, newest first."""
    paths = (
        get_version_path(output, number) for number in version_numbers(spark, output)
    )
    return (path for path in paths if is_finished(spark, path))


def get_current_version_path(spark: SparkSession, output: str) -> str:
    """Return the path of an output's latest committed version."""
    for path in iter_finished_versions(spark, output):
        return path
    raise FileNotFoundError(f"{output} holds no finished version")


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to its current version for use as an input. Other paths are returned unchanged."""
    is_versioned = any(
        is_folder(spark, get_version_path(path, number))
        for number in version_numbers(spark, path)
    )
    return get_current_version_path(spark, path) if is_versioned else path


def get_next_version_path(spark: SparkSession, output: str) -> str:
    """Return the path for an output's next version. Concurrent writers are not supported."""
    return get_version_path(output, get_last_version_number(spark, output) + 1)
