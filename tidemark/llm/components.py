"""Connected components of a link table, as joins and partial minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root

#: Rows of an intermediate table that one task can take.
TASK_ROWS = 100_000


def settled(table: DataFrame) -> DataFrame:
    """Checkpoint a table of narrow rows, and read it with as many tasks as its rows need.

    Tables of links are often tiny beside the documents; left in hundreds of
    partitions, every later step would write hundreds of near-empty shuffle files.
    """
    work_root(table.sparkSession)
    table = table.checkpoint()
    return table.coalesce(1 + table.count() // TASK_ROWS)


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of a link.

    ``links`` has two integer columns of one type.  Each round points all
    neighbours of a node at the smallest of them, first the larger neighbours,
    then the smaller ones, until only stars are left; the rounds grow with the
    logarithm of the links' depth.  Minima are taken before the shuffle and
    joins stream the links, so a node with very many links is split like any
    other skewed key.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges = settled(edges)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        pairs = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = settled(joined.select(F.explode(pairs).alias("e")).select("e.*").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
