"""Distribute this package to Python workers on nodes where it is not installed."""

from __future__ import annotations

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tonemill import files
from tonemill.workspace import make_unique_path

_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship the package source to executors once per application, like ``--py-files``."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        zip_path = f"{make_unique_path(spark, 'sources')}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)
