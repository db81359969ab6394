"""The daily market summary, kept current as Bronze files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import parse_exact_time, utc_date
from tidemark.operators import history
from tidemark.session import prepare
from tidemark.sources.batches import read_batches, write_batch
from tidemark.sources.bronze import bronze_stream
from tidemark.streaming.refresh import start

_QUOTES = "exact_time timestamp, source string, asset string, price double, vol double, date_jour date"
_SUMMARY = (
    "date_jour date, asset string, n_quotes long, max_price double, latest_price double, latest_vol double, change_pct double"
)


def daily_summary_stream(
    spark: SparkSession, bronze_dirs: Sequence[str], table_dir: str, checkpoint_dir: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep the day figures of every asset current under ``table_dir``; ``read_daily_summary`` reads them.

    A batch of files touches few dates.  Its quotes are compared with the known
    quotes of these dates only, new ones are added, and only these dates are
    summed up anew.  The change since the day before can also change in an
    asset's next later row, so dates holding such a row are replaced too; all
    other dates stay as they are.  However late a file arrives, it counts.
    """
    prepare(spark)
    quotes_dir, summary_dir = f"{table_dir}/quotes", f"{table_dir}/summary"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        timed = batch.withColumn("exact_time", parse_exact_time("ingestion_timestamp"))
        arrived = history.distinct_quotes(timed).withColumn("date_jour", utc_date("exact_time")).persist()
        # One value per calendar day in the batch, whatever the number of quotes.
        days = sorted(row[0] for row in arrived.select("date_jour").distinct().collect())
        touched = F.col("date_jour").isin(days)
        known = read_batches(session, quotes_dir, _QUOTES, before=batch_id).where(touched)
        new = arrived.subtract(known.select(*arrived.columns))
        # Few files per date, while a date with very many quotes is still split.
        write_batch(new.repartitionByRange("date_jour", "exact_time"), quotes_dir, batch_id, ["date_jour"])
        arrived.unpersist()
        if days:
            quotes = read_batches(session, quotes_dir, _QUOTES, before=batch_id + 1).where(touched)
            old = read_daily_summary(session, table_dir, before=batch_id)
            write_batch(_changed_days(history.day_figures(quotes), old, days), summary_dir, batch_id)

    stream = bronze_stream(spark, bronze_dirs[0])
    for other in bronze_dirs[1:]:
        stream = stream.unionByName(bronze_stream(spark, other))
    return start(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge), trigger)


def _changed_days(figures: DataFrame, old: DataFrame, days: list) -> DataFrame:
    """All rows of the dates whose figures change: ``days``, summed up anew, and later ones whose day before changed."""
    others = old.where(~F.col("date_jour").isin(days)).drop("change_pct")
    columns = [c for c in others.columns if c != "asset"]
    before = others.where(F.col("date_jour") < days[0]).groupBy("asset").agg(F.max(F.struct(*columns)).alias("row"))
    later = others.where(F.col("date_jour") > days[0])
    rows = figures.unionByName(later).unionByName(before.select("asset", "row.*"))
    rows = history.with_day_change(rows).where(F.col("date_jour") >= days[0])
    was = old.select("date_jour", "asset", F.col("change_pct").alias("was"))
    moved = F.col("date_jour").isin(days) | ~F.col("change_pct").eqNullSafe(F.col("was"))
    changed = rows.join(was, ["date_jour", "asset"], "left").where(moved).select("date_jour").distinct()
    return rows.join(changed, "date_jour", "left_semi")


def read_daily_summary(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The summary as the latest batch left it, or the latest one below ``before``: per date the rows written last."""
    rows = read_batches(spark, f"{table_dir}/summary", _SUMMARY, before)
    latest = rows.groupBy("date_jour").agg(F.max("batch").alias("batch"))
    names = [field.split()[0] for field in _SUMMARY.split(", ")]
    return rows.join(latest, ["date_jour", "batch"]).select(*names)
