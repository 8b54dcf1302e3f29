"""SparkSession setup tuned for these jobs. The library also works with any other session."""

import uuid
from collections.abc import Mapping
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A response body is about 100 kB, so the default batch size of 4096 rows would use 400 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session using the master set by spark-submit, or in local mode if `cores` is given."""
    builder = SparkSession.builder.appName("playframe").config(map=SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            map={
                "spark.sql.shuffle.partitions": cores if str(cores).isdigit() else 8,
                "spark.ui.enabled": "false",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@cache
def ship_library(context: SparkContext) -> None:
    """Zip this package and distribute it to the Python workers, so they do not need it installed."""
    package_dir = Path(__file__).parent
    zip_path = Path(
        SparkFiles.getRootDirectory(),
        "outgoing",
        f"{package_dir.name}-{uuid.uuid4().hex}.zip",
    )
    zip_path.parent.mkdir(exist_ok=True)
    with ZipFile(zip_path, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    context.addPyFile(zip_path.as_uri())
