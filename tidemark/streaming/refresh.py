"""Structured Streaming jobs that keep the lakehouse current.

* ``refresh_streams``: Bronze files -> Silver -> Gold, two chained checkpointed
  file-sink streams.  Each Bronze file is read exactly once across stops and
  restarts (the file source records what it has read in its checkpoint, and
  the Parquet sink commits each batch atomically in its own log), so after any
  number of runs Silver and Gold hold the rows a full rebuild would.
* ``ingest_stream``: captured responses -> Bronze envelopes; a poll landed once
  is never landed again, even when its copy arrives in a later batch.
* ``live_figures``: the headline aggregate over a Gold stream, rewritten
  whole after every batch; its state is one row, whatever the history length.
* ``live_recent``: the ten newest snapshots, merged batch by batch into a small
  table of two slots, so a replayed batch recomputes the same result.

There is no watermark anywhere: a snapshot counts however late it lands,
including a backfilled file older than everything seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.operators import ingest, kpis, series
from tidemark.operators.layers import to_gold, to_silver
from tidemark.schemas import DEFAULT_ASSETS, RESPONSES, gold_schema, silver_schema
from tidemark.session import prepare
from tidemark.sources.batches import read_current, replace_current
from tidemark.sources.bronze import MAX_FILE_AGE, bronze_stream


# State grows with every landed poll, so it lives on disk instead of in executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer, trigger: str | None):
    """``None`` processes everything available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a query; without an interval, return once it has processed everything available."""
    query = _trigger(writer, trigger).start()
    if trigger is None:
        query.awaitTermination()
    return query


def silver_stream(spark: SparkSession, bronze_dirs: Sequence[str], assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Silver rows of the Bronze files under one or more folders, as a stream."""
    streams = [bronze_stream(spark, d) for d in bronze_dirs]
    bronze = streams[0]
    for s in streams[1:]:
        bronze = bronze.unionByName(s)
    return to_silver(bronze, assets)


def refresh_streams(
    spark: SparkSession,
    bronze_dirs: Sequence[str],
    silver_dir: str,
    gold_dir: str,
    checkpoint_dir: str,
    trigger: str | None = None,
    assets: Sequence[str] = DEFAULT_ASSETS,
) -> list[StreamingQuery]:
    """Start the Bronze -> Silver and Silver -> Gold streams; returns both queries.

    With ``trigger=None`` each stream processes what is available and stops:
    the Silver stream is awaited before the Gold stream starts, so one call is
    one complete incremental refresh.
    """
    prepare(spark)
    ckpt = checkpoint_dir.rstrip("/")
    silver_query = _trigger(
        silver_stream(spark, bronze_dirs, assets)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{ckpt}/silver")
        .outputMode("append"),
        trigger,
    ).start(silver_dir)
    if trigger is None:
        silver_query.awaitTermination()
    gold_source = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(silver_schema(assets)).parquet(silver_dir)
    gold_query = _trigger(
        to_gold(gold_source, assets)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{ckpt}/gold")
        .outputMode("append"),
        trigger,
    ).start(gold_dir)
    if trigger is None:
        gold_query.awaitTermination()
    return [silver_query, gold_query]


def gold_stream(spark: SparkSession, bronze_dirs: Sequence[str], assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Gold rows of arriving Bronze files, computed on the fly."""
    return to_gold(silver_stream(spark, bronze_dirs, assets), assets)


def ingest_stream(
    spark: SparkSession,
    responses_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    source: str = ingest.DEFAULT_SOURCE,
    prefix: str = ingest.DEFAULT_PREFIX,
    trigger: str | None = None,
) -> StreamingQuery:
    """Land captured responses (Parquet files arriving under ``responses_dir``) in Bronze.

    Accepted polls are deduplicated on ``poll_id`` with streaming state, so a
    copy arriving in any later batch is dropped; the JSON file sink writes one
    envelope per line and commits each batch in its log.  The state holds every
    landed poll id, in a RocksDB store.
    """
    prepare(spark).conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    arriving = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(RESPONSES).parquet(responses_dir)
    polls = ingest.accepted(arriving).dropDuplicates(["poll_id"])
    env = ingest.envelopes(polls, source=source, prefix=prefix, dedupe=False)
    writer = (
        env.select("source", "ingestion_timestamp", "raw_payload", "poll_id", "object_key")
        .writeStream.format("json")
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    query = _trigger(writer, trigger).start(landing_dir)
    if trigger is None:
        query.awaitTermination()
    return query


def live_figures(
    spark: SparkSession,
    gold: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: str | None = None,
    assets: Sequence[str] = DEFAULT_ASSETS,
) -> StreamingQuery:
    """Keep the headline aggregate of a Gold stream in ``table_dir``.

    The aggregate (latest and first rows, row count, price extremes) runs in
    complete mode; after each batch its single row replaces the one before, which
    stays readable meanwhile.
    """
    prepare(spark)
    summary = gold.agg(*kpis.summary_aggs(assets))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_current(batch, table_dir, batch_id)

    writer = summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
    return start(writer.foreachBatch(publish), trigger)


def read_figures(spark: SparkSession, table_dir: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """The row that the latest batch left; before the first batch, that of an empty table."""
    figures = read_current(spark, table_dir)
    return kpis.summarize(spark.createDataFrame([], gold_schema(assets)), assets) if figures is None else figures


def live_recent(
    spark: SparkSession,
    gold: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    n: int = series.RECENT_ROWS,
    trigger: str | None = None,
    assets: Sequence[str] = DEFAULT_ASSETS,
) -> StreamingQuery:
    """Keep the ``n`` newest snapshots of a Gold stream in a table of two slots.

    Batch ``b`` merges its rows with the version left by the latest earlier
    batch and writes version ``b`` into slot ``b % 2``, so the version before it
    stays readable and a batch replayed after a failure gives the same version.
    The table holds at most ``2 * n`` rows, however many batches have run.
    """
    prepare(spark)
    order = series.tie_order(assets, descending=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("exact_time").isNotNull()).select(*gold_schema(assets).fieldNames())
        previous = read_current(batch.sparkSession, table_dir, before=batch_id)
        rows = rows if previous is None else rows.unionByName(previous)
        replace_current(rows.orderBy(*order).limit(n), table_dir, batch_id)

    return start(gold.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge), trigger)


def read_recent(spark: SparkSession, table_dir: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """The latest version of the recent-snapshots table, ranked 1..n."""
    recent = read_current(spark, table_dir)
    return series.recent_snapshots(spark.createDataFrame([], gold_schema(assets)) if recent is None else recent, assets)
