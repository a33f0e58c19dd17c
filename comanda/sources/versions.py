"""Versions of stored results: each in a folder of its own, the latest complete one in use.

A version is written first and then recorded by one appended log entry, so
readers never see a half-written one and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def record_version(spark: SparkSession, log: str, folder: str) -> None:
    """Make ``folder`` the latest version in ``log``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame([(now, uuid.uuid4().hex, folder)], "published_at timestamp_ntz, seq string, version string")
    entry.coalesce(1).write.mode("append").parquet(log)


def latest_version(spark: SparkSession, log: str) -> str | None:
    """Folder of the latest version, or None before the first one.

    Only a missing log means that there is none: any other failure to read it is raised.
    """
    try:
        entries = spark.read.parquet(log)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = entries.orderBy(F.desc("published_at"), F.desc("seq")).select("version").first()
    return latest.version if latest else None
