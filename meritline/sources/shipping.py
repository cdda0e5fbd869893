"""Distribute the library to Python workers, so that jobs do not need ``--py-files``."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from meritline.sources.files import Location
from meritline.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    This is a no-op when running from an archive, which ``spark-submit`` has already distributed.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                entry_name = source_file.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, source_file.read_bytes())
        zip_file = (
            Location(spark, create_scratch_dir(spark))
            / f"meritline-{uuid.uuid4().hex}.zip"
        )
        zip_file.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_file.uri())
        _shipped_contexts.add(spark.sparkContext)
