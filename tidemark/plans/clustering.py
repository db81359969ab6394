"""The table of all quotes, laid out so that looking up one asset or one day opens few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.versions import new_folder, publish

TARGET_BYTES = 128 << 20


def cluster_quotes(spark: SparkSession, quotes: DataFrame, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write ``quotes`` as the new live version of the table under ``root`` and return it as read back.

    The files form a grid.  Assets, in code-point order, are cut into about as many
    ranges of equal size as there are files per range, and each range is cut by
    time.  So of n files a lookup of one asset or one day opens about the square
    root of n.  An asset with very many quotes gets a range of its own with more
    files.  A file holds about ``target_bytes`` before compression.
    """
    # Times and measures take eight bytes each.
    size = F.octet_length("asset") + F.coalesce(F.octet_length("source"), F.lit(0)) + 24
    assets = quotes.groupBy("asset").agg(F.sum(size).alias("bytes")).checkpoint()
    total = assets.agg(F.sum("bytes")).first()[0] or 0
    files = max(1, math.ceil(total / target_bytes))
    # One row per asset: where its middle lies among all bytes tells its range.
    before = F.sum("bytes").over(Window.orderBy("asset").rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes") / 2
    ranges = assets.select("asset", F.floor(before * math.ceil(math.sqrt(files)) / max(1, total)).alias("asset_range"))

    placed = quotes.join(ranges, "asset").repartitionByRange(files, "asset_range", "exact_time")
    folder = new_folder(root)
    placed.select(*quotes.columns, "asset_range").write.partitionBy("asset_range").parquet(folder)
    publish(spark, root, folder)
    return spark.read.schema(quotes.schema).parquet(folder).select(*quotes.columns)
