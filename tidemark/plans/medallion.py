"""Scheduled batch jobs of the lakehouse: land responses, rebuild Silver, rebuild Gold.

Each stage is one Spark job that reads its input folder and writes its output
folder; a failing stage raises, so later stages never run on stale input.
Bronze is only ever appended to; Silver and Gold are replaced as a whole, so a
rerun on the same input gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date
from tidemark.operators.ingest import DEFAULT_PREFIX, DEFAULT_SOURCE, envelopes
from tidemark.operators.layers import to_gold, to_silver
from tidemark.schemas import DEFAULT_ASSETS
from tidemark.session import prepare
from tidemark.sources.bronze import append_envelopes, read_bronze
from tidemark.sources.parquet import overwrite_table, read_gold, read_silver

# Folder under the Bronze root where this job lands envelopes, one sub-folder per capture day.
LANDING_FOLDER = "landed"

_LANDED_SCHEMA = "poll_id bigint, ingest_date date"


def landing_dir(bronze_dir: str) -> str:
    return f"{bronze_dir.rstrip('/')}/{LANDING_FOLDER}"


def _landed_polls(spark: SparkSession, bronze_dir: str, responses: DataFrame) -> DataFrame:
    """Poll ids already landed on the capture days of ``responses``; only those day folders are read.

    The list of days is short, whatever the number of responses.
    """
    try:
        landed = spark.read.schema(_LANDED_SCHEMA).json(landing_dir(bronze_dir))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in (err.getCondition() or ""):
            raise
        return spark.createDataFrame([], _LANDED_SCHEMA).select("poll_id")
    days = [row[0] for row in responses.select(utc_date("fetched_at")).distinct().collect()]
    known = F.col("ingest_date").isin([day for day in days if day is not None])
    if None in days:
        known = known | F.col("ingest_date").isNull()
    return landed.where(known).select("poll_id")


def land_responses(
    spark: SparkSession,
    responses: DataFrame,
    bronze_dir: str,
    source: str = DEFAULT_SOURCE,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Append one envelope per accepted poll not yet in Bronze; returns what was landed.

    Envelopes are written as JSON Lines under ``<bronze>/landed/ingest_date=<day>/``
    with the poll id and object key as lineage fields.  Polls landed by an
    earlier run are skipped (an anti-join against the landed ids of the same
    capture days only), so a rerun appends nothing twice.
    """
    prepare(spark)
    new = envelopes(responses, source=source, prefix=prefix).withColumn(
        "ingest_date", F.to_date(F.col("ingestion_timestamp").substr(1, 10))
    )
    fresh = new.join(_landed_polls(spark, bronze_dir, responses), "poll_id", "left_anti")
    cols = ["source", "ingestion_timestamp", "raw_payload", "poll_id", "object_key", "ingest_date"]
    # Materialise once: the anti-join reads the folder this job appends to.
    staged = fresh.select(*cols).checkpoint(eager=True)
    append_envelopes(staged, landing_dir(bronze_dir), partition_by=("ingest_date",))
    return staged.drop("ingest_date")


def rebuild_silver(
    spark: SparkSession, bronze_dir: str, silver_dir: str, assets: Sequence[str] = DEFAULT_ASSETS
) -> DataFrame:
    """Silver from every Bronze file, replacing the Silver folder."""
    prepare(spark)
    overwrite_table(to_silver(read_bronze(spark, bronze_dir), assets), silver_dir)
    return read_silver(spark, silver_dir, assets)


def rebuild_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    assets: Sequence[str] = DEFAULT_ASSETS,
    partition_by_date: bool = False,
    view_name: str | None = None,
) -> DataFrame:
    """Gold from the Silver folder, replacing the Gold folder; optionally one folder per date."""
    prepare(spark)
    gold = to_gold(read_silver(spark, silver_dir, assets), assets)
    overwrite_table(gold, gold_dir, ["date_jour"] if partition_by_date else ())
    out = read_gold(spark, gold_dir, assets)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def medallion_rebuild(
    spark: SparkSession,
    responses: DataFrame,
    bronze_dir: str,
    silver_dir: str,
    gold_dir: str,
    source: str = DEFAULT_SOURCE,
    prefix: str = DEFAULT_PREFIX,
    assets: Sequence[str] = DEFAULT_ASSETS,
) -> DataFrame:
    """Full scheduled rebuild: land responses, then Silver from all Bronze, then Gold."""
    land_responses(spark, responses, bronze_dir, source=source, prefix=prefix)
    rebuild_silver(spark, bronze_dir, silver_dir, assets)
    return rebuild_gold(spark, silver_dir, gold_dir, assets)
