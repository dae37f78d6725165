"""Make this library importable in the executors' Python workers."""

import io
import threading
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from shelfline.storage import folders
from shelfline.storage.scratch import create_session_folder

_shipping_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per SparkContext, so that it need not be installed there."""
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        # If the library is running from an archive, --py-files has already distributed it.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = folders.qualify_path(
            spark, f"{create_session_folder(spark)}/{package_dir.name}-modules.zip"
        )
        folders.write_small_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
