"""Make this package importable on executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib.resources import files as package_files
from pathlib import Path

from pyspark.sql import SparkSession

from specimill import files
from specimill.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per application.

    Skipped if the package was imported from a zip file, as ``--py-files`` already distributed it.
    """
    package_dir = package_files("specimill")
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not isinstance(package_dir, Path):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = files.qualify_path(spark, f"{new_scratch_path(spark, 'specimill')}.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
