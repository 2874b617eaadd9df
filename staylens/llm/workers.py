"""Python workers' access to this package."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
_served: set[str] = set()  # applications that have the package


def share_package(spark: SparkSession) -> None:
    """Send the package's code to the workers, once for each application.

    Workers then run its functions without a copy of their own. A package that was
    itself sent as an archive is left as it is.
    """
    application = spark.sparkContext.applicationId
    if application not in _served and PACKAGE.is_dir():
        name = str(Path(tempfile.mkdtemp(), PACKAGE.name))
        spark.sparkContext.addPyFile(shutil.make_archive(name, "zip", PACKAGE.parent, PACKAGE.name))
        _served.add(application)
