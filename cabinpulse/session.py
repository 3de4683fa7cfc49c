"""Spark session setup for these jobs. The library also works with any caller-provided session."""

import io
import threading
import weakref
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from cabinpulse.scratch import new_scratch_path
from cabinpulse.sources import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_contexts = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("cabinpulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    This is a no-op if the package already runs from an archive, as it does with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)
