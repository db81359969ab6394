"""Silver and Gold Parquet tables: overwrite, scan, and union of Gold frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import DEFAULT_ASSETS, GOLD, gold_schema, silver_schema


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole folder with ``df``; reruns with the same input are idempotent.

    With ``partition_by`` every file holds one value of those columns (NULL
    forms its own folder).  Rows are range-partitioned on the partition columns
    first, so one day never spreads over many small files and a hot day is
    still split over several tasks, as are rows without a time.
    """
    writer = df
    if partition_by:
        order = [F.col(c).asc_nulls_first() for c in partition_by]
        if "exact_time" in df.columns:
            order.append(F.col("exact_time").asc_nulls_first())
        # Equal rows, as malformed files give them, are told apart by where they were read.
        numbered = df.withColumn("_read", F.monotonically_increasing_id())
        writer = numbered.repartitionByRange(*order, "_read").drop("_read")
    w = writer.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of every ``.parquet`` file under ``path`` with ``schema``.

    Markers and checksum files beside the data are ignored.  A folder that does
    not exist, or holds no Parquet file, gives an empty DataFrame of ``schema``.
    """
    try:
        df = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_silver(spark: SparkSession, path: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return read_table(spark, path, silver_schema(assets))


def read_gold(spark: SparkSession, path: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return read_table(spark, path, gold_schema(assets))


def union_snapshots(*frames: DataFrame, schema: T.StructType = GOLD) -> DataFrame:
    """Stack Gold-like frames by column name, duplicates kept.

    Columns absent from a frame are NULL, integer prices become doubles, and
    the result has exactly the columns of ``schema``.
    """
    aligned = []
    for df in frames:
        cols = set(df.columns)
        aligned.append(
            df.select(
                *[
                    (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out
