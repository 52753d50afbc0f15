"""Make this library importable where tasks run Python, however the session was started."""

from __future__ import annotations

import tempfile
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import streamtables


@cache
def _shared(application: str, add) -> None:
    top = Path(streamtables.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="streamtables-")) / "streamtables.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(top.rglob("*.py")):
            out.write(file, file.relative_to(top.parent))
    add(str(archive))


def share(spark: SparkSession) -> None:
    """Send the library's source to every executor, once for each application."""
    context = spark.sparkContext
    _shared(context.applicationId, context.addPyFile)
