"""Which feeds have stopped bringing usable quotes, watched as responses are captured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ingest import is_accepted
from tidemark.schemas import RESPONSES
from tidemark.session import prepare
from tidemark.sources.batches import read_batches, read_current, replace_current, write_batch
from tidemark.sources.bronze import MAX_FILE_AGE
from tidemark.streaming.refresh import start

STALE_MINUTES = 30

_FEEDS = "feed string, last_accepted timestamp, last_seen timestamp, stale boolean"
_ALERTS = "feed string, event string, at timestamp, last_accepted timestamp"


def watch_feeds(
    spark: SparkSession,
    responses_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    minutes: int = STALE_MINUTES,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep each feed's latest accepted and latest response under ``table_dir``, and write alerts.

    The latest capture time of all responses is taken as now.  A feed is stale
    unless an accepted response of it was captured at most ``minutes`` before.
    A feed that turns stale or recovers in a batch gives an alert.
    The state holds two times per feed, so late and repeated responses cost nothing.
    """
    prepare(spark)
    arriving = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(RESPONSES).parquet(responses_dir)
    served = F.when(is_accepted(F.col("status_code"), F.col("body")), F.col("fetched_at"))
    feeds = arriving.groupBy("feed").agg(F.max(served).alias("last_accepted"), F.max("fetched_at").alias("last_seen"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        marked = batch.withColumn("stale", _is_stale(batch, minutes)).persist()
        if not marked.isEmpty():
            known = read_current(session, f"{table_dir}/feeds", before=batch_id)
            known = session.createDataFrame([], _FEEDS) if known is None else known
            was = known.select(F.col("feed"), F.col("stale").alias("was"))
            turned = marked.join(was, "feed", "left").where(F.col("stale") != F.coalesce("was", F.lit(False)))
            now = marked.agg(F.max("last_seen")).first()[0]
            event = F.when(F.col("stale"), "stale").otherwise("recovered")
            alerts = turned.select("feed", event.alias("event"), F.lit(now).cast("timestamp").alias("at"), "last_accepted")
            write_batch(alerts, f"{table_dir}/alerts", batch_id)
            replace_current(marked, f"{table_dir}/feeds", batch_id)
        marked.unpersist()

    writer = feeds.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
    return start(writer.foreachBatch(publish), trigger)


def _is_stale(feeds: DataFrame, minutes: int) -> Column:
    limit = feeds.agg(F.max("last_seen") - F.expr(f"INTERVAL {minutes} MINUTES")).scalar()
    return F.coalesce(F.col("last_accepted") < limit, F.lit(True))


def read_stale_feeds(spark: SparkSession, table_dir: str) -> DataFrame:
    """The feeds that are stale now, with their latest accepted and latest response of any kind."""
    feeds = read_current(spark, f"{table_dir}/feeds")
    feeds = spark.createDataFrame([], _FEEDS) if feeds is None else feeds
    return feeds.where("stale").select("feed", "last_accepted", "last_seen")


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every change so far: ``event`` is ``stale`` or ``recovered``, ``at`` the time taken as now."""
    return read_batches(spark, f"{table_dir}/alerts", _ALERTS)
