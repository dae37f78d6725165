"""List, read and write individual files from Spark tasks.

Spark's built-in readers skip names that start with a dot or an underscore, treat brackets as globs,
and collect the full listing on the driver. User-supplied files can have arbitrary names, so tasks
access them through Arrow's file systems instead: local and mounted disks, HDFS, S3, GCS and Azure.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.session import get_shuffle_partitions
from shelfline.storage import folders
from shelfline.storage.scratch import stash
from shelfline.storage.shipping import ship_library

ENTRY_SCHEMA = "name string, is_folder boolean, size bigint, modified bigint"
# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Place:
    """A file or folder location accessible from any task. Names are relative to it; '' is the location itself."""

    store: str
    path: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Place":
        """Create a ``Place`` by resolving a path with Spark's Hadoop configuration."""
        ship_library(spark)
        fs, hadoop_path = folders.get_filesystem_and_path(spark, path)
        uri = fs.makeQualified(hadoop_path).toUri()
        scheme = ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
        return cls(f"{scheme}://{uri.getAuthority() or ''}/", uri.getPath())

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, path = self._resolve(name)
        return fs.open_input_file(path)

    def write(self, name: str, content: bytes) -> None:
        """Write a file, overwriting any existing one so that task retries are safe."""
        fs, path = self._resolve(name)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path, compression=None) as file:
            file.write(content)

    def entries(self, name: str) -> list[dict]:
        """List a folder's entries, or a single file, as ``ENTRY_SCHEMA`` records. ``modified`` is in microseconds."""
        fs, path = self._resolve(name)
        path_info = fs.get_file_info(path)
        return [
            {
                "name": (
                    name
                    if path_info.is_file
                    else f"{name}/{entry.base_name}".removeprefix("/")
                ),
                "is_folder": entry.type == FileType.Directory,
                "size": entry.size or 0,
                "modified": (entry.mtime_ns or 0) // 1000,
            }
            for entry in (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(FileSelector(path))
            )
        ]

    def _resolve(self, name: str) -> tuple[FileSystem, str]:
        fs, root = _get_filesystem(self.store)
        return fs, f"{root.rstrip('/')}{self.path}/{name}".removesuffix("/")


def list_files(spark: SparkSession, location: Place) -> DataFrame:
    """Recursively list files as ``(name, size, modified)``. Each folder level is listed in parallel by Spark tasks."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listings = (
            location.entries(name)
            for batch in batches
            for name in batch["name"].to_pylist()
        )
        yield from map(pa.RecordBatch.from_pylist, filter(None, listings))

    level_dfs = []
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("name"))
    while True:
        level_dfs.append(stash(pending_df.mapInArrow(list_folders, ENTRY_SCHEMA)))
        subfolders_df = level_dfs[-1].filter("is_folder").select("name")
        if subfolders_df.isEmpty():
            return (
                reduce(DataFrame.union, level_dfs)
                .filter(~col("is_folder"))
                .drop("is_folder")
            )
        pending_df = subfolders_df.repartition(get_shuffle_partitions(spark), "name")


@cache
def _get_filesystem(store: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(store)
