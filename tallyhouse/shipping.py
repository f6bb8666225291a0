"""Make this package importable on executors when it runs from source without being installed."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.scratch import get_shared_folder
from tallyhouse.sources.folders import Folder

PACKAGE_ARCHIVE = "tallyhouse-package.zip"

_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via the shared folder, once per session."""
    root = Path(__file__).parent
    with _SHIPPING_LOCK:
        is_shipped = any(
            file.endswith(PACKAGE_ARCHIVE) for file in spark.sparkContext.listFiles
        )
        if is_shipped or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in root.rglob("*.py"):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        # Not a scratch folder: the archive must last the whole session for executors added later.
        folder = Folder(spark, get_shared_folder(spark)) / f"package_{uuid.uuid4().hex}"
        folder.write_bytes(PACKAGE_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{PACKAGE_ARCHIVE}")
