"""Tables that streams write batch by batch and that are complete whenever they are read.

Two forms, for two needs:

* a history keeps what every batch wrote, each in a folder of its own;
* a current table is replaced by every batch; it has two slots, so the version
  before stays readable while the next one is written.

A batch that is repeated after a failure replaces its own folder or slot only, so
it gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, path: str, schema: str | None) -> DataFrame | None:
    """Files under ``path``; those replaced meanwhile are skipped.  None if there are none."""
    reader = spark.read.option("ignoreMissingFiles", "true")
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as err:
        if not {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"} & {err.getCondition()}:
            raise
        return None


def write_batch(rows: DataFrame, root: str, batch: int, partition_by: Sequence[str] = ()) -> None:
    """Add a batch to a history.  It counts once it is in the history's log."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{root}/rows/batch={batch}")
    log = rows.sparkSession.range(batch, batch + 1).select(F.col("id").alias("batch"))
    log.coalesce(1).write.mode("append").parquet(f"{root}/log")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all complete batches of a history, or of those numbered below ``before``, with their ``batch``.

    ``schema`` names the columns, partition columns last.
    """
    log = _read(spark, f"{root}/log", "batch long")
    last = log.agg(F.max("batch")).first()[0] if log is not None else None
    last = -1 if last is None else last
    rows = _read(spark, f"{root}/rows", f"{schema}, batch long")
    if rows is None:
        return spark.createDataFrame([], f"{schema}, batch long")
    return rows.where(F.col("batch") <= (last if before is None else min(last, before - 1)))


def replace_current(rows: DataFrame, table_dir: str, batch: int) -> None:
    """Write the version of a current table that ``batch`` leaves; ``rows`` must not be empty."""
    version = F.lit(batch).cast("long")
    rows = rows.withColumns({"version": version, "slot": version % 2})
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(table_dir)


def read_current(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest version of a current table, or the latest that a batch below ``before`` left; None if there is none."""
    slots = _read(spark, table_dir, None)
    if slots is None:
        return None
    slots = slots if before is None else slots.where(F.col("version") < before)
    last = slots.agg(F.max("version")).first()[0]
    if last is None:
        return None
    return slots.where((F.col("slot") == last % 2) & (F.col("version") == last)).drop("version", "slot")
