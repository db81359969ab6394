"""Rewrite tables made of many small files into one file per date.

Both tables live under a versioned root (``sources.versions``): the compacted copy
is written beside the small files and becomes the live version when it is
complete, so no row is lost or repeated if a run fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import parse_envelope
from tidemark.functions.time import parse_exact_time, utc_date
from tidemark.schemas import DEFAULT_ASSETS, gold_schema
from tidemark.session import prepare
from tidemark.sources.bronze import bronze_records
from tidemark.sources.parquet import read_gold
from tidemark.sources.versions import live_folder, new_folder, publish

#: A date gets a second file only above this size.
TARGET_BYTES = 512 << 20


def _one_file_per_date(rows: DataFrame, size: Column, spread: Column, target_bytes: int) -> DataFrame:
    """Add ``part`` and bring the rows of each date and part together in one task.

    A date of at most ``target_bytes`` has one part; a larger one, or a large
    share of undated rows, is spread over several by the hash ``spread``.
    """
    # One row per calendar day, so this table is small whatever the history holds.
    parts = rows.groupBy("date_jour").agg(F.ceil(F.sum(size) / target_bytes).alias("parts"))
    parts = F.broadcast(parts.withColumnRenamed("date_jour", "day"))
    placed = rows.join(parts, F.col("date_jour").eqNullSafe(F.col("day")))
    # A stated number of tasks is not reduced at run time, so many small files are written side by side.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.withColumn("part", F.pmod(spread, F.greatest("parts", F.lit(1)))).repartition(tasks, "date_jour", "part")


def compact_gold(
    spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES, assets: Sequence[str] = DEFAULT_ASSETS
) -> DataFrame:
    """Compact the Gold table under ``root`` and return it; its rows stay as they are."""
    prepare(spark)
    names = gold_schema(assets).fieldNames()
    source = spark.read.schema(gold_schema(assets)).parquet(live_folder(spark, root))
    rows = source.select(*names, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("spread"))
    # Every column but the date takes eight bytes before compression.
    placed = _one_file_per_date(rows, F.lit(8 * len(names)), F.col("spread"), target_bytes)
    folder = new_folder(root)
    placed.select(*names, "part").write.partitionBy("date_jour", "part").parquet(folder)
    publish(spark, root, folder)
    return read_gold(spark, folder, assets)


def compact_bronze(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the Bronze files under ``root``; returns ``date_jour`` and ``record`` of every record.

    A record is a line that holds more than white space, kept character by
    character but for outer white space, also if it is no whole JSON object.
    Records without a valid time have files of their own.
    """
    prepare(spark)
    written_at = parse_envelope("record").getField("ingestion_timestamp")
    rows = bronze_records(spark, live_folder(spark, root)).select(
        utc_date(parse_exact_time(written_at)).alias("date_jour"),
        "record",
        F.xxhash64("object_key", "record").alias("spread"),
    )
    placed = _one_file_per_date(rows, F.octet_length("record") + 1, F.col("spread"), target_bytes)
    folder = new_folder(root)
    placed.select("record", "date_jour", "part").write.partitionBy("date_jour", "part").text(folder)
    publish(spark, root, folder)
    dated = spark.read.schema("value string, date_jour date, part long").option("lineSep", "\n").text(folder)
    return dated.select("date_jour", F.col("value").alias("record"))
