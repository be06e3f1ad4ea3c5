"""Make this library importable in Python workers, whether or not it is installed on the executors."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillworks.sources.scratch import scratch_folder
from tillworks.sources.storage import get_qualified_uri, write_bytes

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_CONTEXTS = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to current and future executors, once per application.

    Does nothing if the library was loaded from an archive, since ``--py-files`` already distributes it.
    """
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(get_qualified_uri(spark, path))
    _SHIPPED_CONTEXTS.add(sc)
