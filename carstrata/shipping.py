"""Distribute this package so that the executors' Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from carstrata.storage.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application.

    A package imported from an archive is skipped: it came from ``--py-files``, so the executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = new_scratch_folder(spark)
    archive = folder / f"{folder.name}.zip"
    archive.write_bytes(buffer.getvalue())
    sc.addPyFile(archive.path)
    _shipped_app_ids.add(sc.applicationId)
