"""Distribute this library's Python code to Spark executors."""

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from portalworks.files import Folder, generate_unique_name
from portalworks.session import scratch_folder

_ship_lock = Lock()


def ship_package(context: SparkContext) -> None:
    """Make the library importable on executors that don't have it installed. Thread-safe; uploads once per context."""
    with _ship_lock:
        _upload_package(context)


@cache
def _upload_package(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed to the executors.
        return
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source_file in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    staging_dir = Folder(spark, scratch_folder(spark))
    zip_name = f"{package_dir.name}-{generate_unique_name()}.zip"
    staging_dir.create(zip_name, buffer.getvalue())
    context.addPyFile(f"{staging_dir.uri}/{zip_name}")
