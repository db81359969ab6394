"""Tables that are replaced as a whole while others read them.

A table's root holds one sub-folder per version and a small log naming them.
The newest logged version is the live one: batches append to it and readers read
it.  A version is logged only once it is complete, so a run that fails half-way
changes nothing for readers.  Earlier versions stay until the owner of the store
removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, folder string"


def _live(spark: SparkSession, root: str) -> tuple[int, str]:
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in (err.getCondition() or ""):
            raise
        return 0, "first"
    return tuple(log.agg(F.max(F.struct("version", "folder")).alias("live")).select("live.*").first())


def live_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds the table's rows now."""
    return f"{root}/{_live(spark, root)[1]}"


def new_folder(root: str) -> str:
    """A fresh folder for the next version; it counts once ``publish`` has logged it."""
    return f"{root}/{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Make a complete folder the live version."""
    row = (_live(spark, root)[0] + 1, folder.rsplit("/", 1)[1])
    spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
