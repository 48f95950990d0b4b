"""Distribute this package to executors that do not have it installed."""

import io
import threading
import weakref
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from coursewatch.storage.folders import Folder
from coursewatch.storage.scratch import new_scratch_path

_PACKAGE_NAME = __name__.partition(".")[0]
_SHIPPED_TO = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package to shared storage and add it as a py-file, once per Spark application."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_TO:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(_PACKAGE_NAME), _PACKAGE_NAME)
        folder = Folder(spark, new_scratch_path(spark, "code"))
        spark.sparkContext.addPyFile(
            folder.write_file(f"{_PACKAGE_NAME}-code.zip", buffer.getvalue())
        )
        _SHIPPED_TO.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
