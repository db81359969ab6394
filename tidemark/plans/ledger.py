"""Land captured responses run by run, and keep a ledger of what each run did.

Runs are handed ranges of poll ids that may overlap; a poll is landed by the first
run that covers it.  The ranges' ends cut the ids into segments that are covered
as a whole or not at all, so runs are compared with segments, never with polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ingest import envelopes, is_accepted
from tidemark.session import prepare
from tidemark.sources.bronze import append_envelopes

#: Levels of the binary tree over segments.
LEVELS = 31


def _segments(runs: DataFrame) -> DataFrame:
    """Stretches of ids between neighbouring range ends: ``segment``, ``start``, ``end`` (NULL for the last).

    The window sees at most two rows per run.
    """
    ends = runs.select(F.explode(F.array("first_poll_id", F.col("last_poll_id") + 1)).alias("start")).distinct()
    order = Window.orderBy("start")
    return ends.select("start", F.lead("start").over(order).alias("end"), F.row_number().over(order).cast("long").alias("segment"))


def _first_runs(runs: DataFrame, segments: DataFrame) -> DataFrame:
    """For every covered segment the smallest ``run_id`` that covers it.

    A range of segments is the union of a few nodes of a binary tree, at most two
    per level, and a segment lies below one node per level.  Matching nodes keeps
    the work near-linear even if many runs reach back over the whole history.
    """
    at = segments.select("start", "segment")
    ranges = runs.join(at.toDF("first_poll_id", "low"), "first_poll_id").join(
        at.select((F.col("start") - 1).alias("last_poll_id"), F.col("segment").alias("high")), "last_poll_id"
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    low = F.expr("shiftright(low + shiftleft(1L, level) - 1, level)")
    high = F.expr("shiftright(high, level)")
    nodes = (
        ranges.select("run_id", "low", "high", levels)
        .select("run_id", "level", low.alias("low"), high.alias("high"))
        .where("low < high")
        .select("run_id", "level", F.explode(F.expr("array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null))")).alias("node"))
        .where("node IS NOT NULL")
        .groupBy("level", "node")
        .agg(F.min("run_id").alias("run_id"))
    )
    below = segments.select("segment", levels).withColumn("node", F.expr("shiftright(segment, level)"))
    return below.join(nodes, ["level", "node"]).groupBy("segment").agg(F.min("run_id").alias("run_id"))


def _placed(polls: DataFrame, segments: DataFrame) -> DataFrame:
    """``polls`` with the ``segment`` they lie in; those before the first segment are left out.

    Polls and the segments' starts are sorted together, and a poll takes the last
    start up to its id.  Each stretch of the sorted rows also needs the last start
    before it, one number per stretch.  The work depends on the number of rows
    only, however far apart their ids lie.
    """
    starts = segments.select(F.col("start").alias("poll_id"), "segment")
    rows = polls.withColumn("is_poll", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    rows = rows.repartitionByRange("poll_id").withColumn("stretch", F.spark_partition_id()).checkpoint()
    last = rows.groupBy("stretch").agg(F.max("segment").alias("last"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("stretch", F.max("last").over(earlier).alias("before"))
    up_to = F.max("segment").over(Window.partitionBy("stretch").orderBy("poll_id"))
    placed = rows.withColumn("segment", up_to).where("is_poll").join(F.broadcast(last), "stretch")
    return placed.withColumn("segment", F.coalesce("segment", "before")).where("segment IS NOT NULL").select(*polls.columns, "segment")


def land_runs(
    spark: SparkSession, runs: DataFrame, responses: DataFrame, bronze_dir: str, ledger_dir: str, landed_dir: str
) -> DataFrame:
    """Land the polls of ``runs`` in an empty Bronze folder and return the ledger, one row per run.

    ``bronze_dir`` gets the envelopes as JSON files, each of one run;
    ``landed_dir`` a table naming run and file of every landed poll;
    ``ledger_dir`` the ledger.  A run whose first poll lies after its last is
    handed nothing, and polls in no range never land.
    """
    prepare(spark)
    valid = runs.where("first_poll_id <= last_poll_id").select("run_id", "first_poll_id", "last_poll_id")
    segments = _segments(valid).checkpoint()
    first_runs = _first_runs(valid, segments)

    good = F.coalesce(is_accepted(F.col("status_code"), F.col("body")), F.lit(False))
    polls = responses.select("poll_id", good.alias("good")).dropDuplicates(["poll_id"])
    placed = _placed(polls, segments).checkpoint()

    landing = placed.where("good").join(first_runs, "segment").select("poll_id", "run_id")
    append_envelopes(envelopes(responses).join(landing, "poll_id"), bronze_dir, partition_by=("run_id",))
    written = spark.read.schema("poll_id long, run_id long").json(bronze_dir)
    written.select("run_id", "poll_id", F.col("_metadata.file_path").alias("file")).write.parquet(landed_dir)

    files = spark.read.parquet(landed_dir).groupBy("run_id", "file").agg(
        F.count("*").alias("n"), F.min("poll_id").alias("first"), F.max("poll_id").alias("last")
    )
    landed = files.groupBy("run_id").agg(
        F.sum("n").alias("n_landed"),
        F.min("first").alias("first_landed"),
        F.max("last").alias("last_landed"),
        F.count("*").alias("n_files"),
    )
    counts = placed.groupBy("segment").agg(F.count("*").alias("n"), F.count_if("good").alias("n_good"))
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sums = segments.join(counts, "segment", "left").select(
        "start", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "n_good")]
    )
    handed = (
        valid.join(sums.toDF("first_poll_id", "n0", "good0"), "first_poll_id")
        .join(sums.select((F.col("start") - 1).alias("last_poll_id"), "n", "n_good"), "last_poll_id")
        .select("run_id", (F.col("n") - F.col("n0")).alias("n_polls"), (F.col("n_good") - F.col("good0")).alias("n_good"))
    )
    ledger = (
        runs.select("run_id", "started_at")
        .join(handed, "run_id", "left")
        .join(landed, "run_id", "left")
        .fillna(0, ["n_polls", "n_good", "n_landed", "n_files"])
        .select(
            "run_id",
            "started_at",
            "n_polls",
            (F.col("n_polls") - F.col("n_good")).alias("n_rejected"),
            (F.col("n_good") - F.col("n_landed")).alias("n_repeated"),
            "n_landed",
            "first_landed",
            "last_landed",
            "n_files",
        )
    )
    ledger.write.parquet(ledger_dir)
    return spark.read.parquet(ledger_dir)
