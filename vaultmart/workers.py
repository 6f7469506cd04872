"""Distribute this package to a cluster's Python workers."""

import io
import zipfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from vaultmart.storage.folders import Folder
from vaultmart.storage.scratch import get_shared_root

_PACKAGE_DIR = Path(__file__).parent

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in every task of the application."""
    sc = spark.sparkContext
    # If the package is not a directory, it came from an archive that Spark already distributes.
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, f"{get_shared_root(spark)}/vaultmart-code-{uuid4().hex}")
    archive_name = f"{folder.location.getName()}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    folder.file_system.deleteOnExit(folder.location)
    sc.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_app_ids.add(sc.applicationId)
