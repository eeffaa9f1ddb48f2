"""Make this library importable on executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from trendscore.sources.files import TemporaryFolder
from trendscore.sources.scratch import get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and distribute them with ``addPyFile``, once per SparkContext.

    Does nothing if the package runs from an archive, since it was then already submitted with the application.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "code")
    folder.publish(f"{_PACKAGE_DIR.name}-sources.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{_PACKAGE_DIR.name}-sources.zip")
    _shipped_contexts.add(spark.sparkContext)
