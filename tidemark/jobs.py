"""Runnable jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``quote_responses``, ``bronze_objects``, ``bronze_batches``, ``legacy_snapshots``,
``landing_runs``, one Parquet dataset each) and returns a DataFrame.  Jobs that
write tables write into fresh folders under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import parse_quotes
from tidemark.functions.labels import (
    change_direction,
    change_label,
    format_percent,
    format_price,
    format_volume,
    format_whole_dollars,
)
from tidemark.functions.time import iso_timestamp, object_key, timestamp_label, utc_date
from tidemark.functions.time import parse_exact_time as parse_time
from tidemark.operators import audit, charts, history, ingest, kpis, quantiles, series
from tidemark.operators.layers import flatten_quotes, to_gold, to_silver, total_volume
from tidemark.plans.clustering import TARGET_BYTES, cluster_quotes
from tidemark.plans.ledger import land_runs
from tidemark.plans.medallion import land_responses, landing_dir, rebuild_gold
from tidemark.schemas import DEFAULT_ASSETS, price_col, vol_col
from tidemark.session import prepare, scratch_path
from tidemark.sources.bronze import bronze_from_objects, corrupt_objects
from tidemark.sources.parquet import overwrite_table, read_gold, read_silver, union_snapshots

GOLD_VIEW = "gold"
SILVER_VIEW = "silver"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# --- layers --------------------------------------------------------------


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed envelopes of every stored Bronze object (explicit schema, no inference)."""
    prepare(spark)
    return bronze_from_objects(load(spark, tables_dir, "bronze_objects"))


def silver(spark: SparkSession, tables_dir: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Silver rows of all Bronze objects (not written)."""
    return to_silver(bronze(spark, tables_dir), assets)


def gold(spark: SparkSession, tables_dir: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Gold rows of all Bronze objects (not written)."""
    return to_gold(silver(spark, tables_dir, assets), assets)


def bronze_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze(spark, tables_dir).select("object_key", "source", "ingestion_timestamp", "raw_payload")


def silver_flatten(spark: SparkSession, tables_dir: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return silver(spark, tables_dir, assets)


def gold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows from Silver without writing, also queryable in SQL as ``gold``."""
    out = gold(spark, tables_dir)
    out.createOrReplaceTempView(GOLD_VIEW)
    return out


def bronze_corrupt_objects(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Bronze objects that are not one JSON envelope, copied to a quarantine folder."""
    prepare(spark)
    bad = corrupt_objects(load(spark, tables_dir, "bronze_objects"))
    quarantine = quarantine_dir or scratch_path(spark, "quarantine-bronze")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


# --- ingestion -----------------------------------------------------------


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load(spark, tables_dir, "quote_responses")


def response_status_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.accepted(responses(spark, tables_dir))


def rejected_responses(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Polls kept out of Bronze with their reason, written to a quarantine table."""
    out = ingest.rejected(responses(spark, tables_dir))
    quarantine = quarantine_dir or scratch_path(spark, "quarantine-responses")
    out.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def bronze_envelope(spark: SparkSession, tables_dir: str, source: str = ingest.DEFAULT_SOURCE) -> DataFrame:
    env = ingest.envelopes(responses(spark, tables_dir), source=source, dedupe=False)
    return env.select("poll_id", "source", "ingestion_timestamp", F.to_json("raw_payload").alias("raw_payload"))


def serialize_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = ingest.envelopes(responses(spark, tables_dir), dedupe=False)
    line = F.to_json(F.struct("source", "ingestion_timestamp", "raw_payload"))
    return env.select("poll_id", line.alias("envelope_json"))


def iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    polls = ingest.distinct_polls(responses(spark, tables_dir))
    return polls.select("poll_id", iso_timestamp("fetched_at").alias("iso"))


def bronze_object_keys(spark: SparkSession, tables_dir: str, prefix: str = ingest.DEFAULT_PREFIX) -> DataFrame:
    polls = ingest.distinct_polls(responses(spark, tables_dir)).where(F.col("fetched_at").isNotNull())
    return polls.select("poll_id", object_key(prefix, F.col("fetched_at"), F.col("poll_id")).alias("object_key"))


def parse_quote_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses(spark, tables_dir).select("poll_id", parse_quotes("body").alias("quotes"))


def ingest_responses_to_bronze(
    spark: SparkSession,
    tables_dir: str,
    source: str = ingest.DEFAULT_SOURCE,
    prefix: str = ingest.DEFAULT_PREFIX,
    bronze_dir: str | None = None,
) -> DataFrame:
    """Land accepted polls in a Bronze folder (by default a new one) and read the landed envelopes back."""
    bronze_dir = bronze_dir or scratch_path(spark, "bronze")
    land_responses(spark, responses(spark, tables_dir), bronze_dir, source=source, prefix=prefix)
    return read_landed(spark, bronze_dir)


def bronze_landing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landing run was handed, landed and wrote, so that reruns can be audited."""
    runs, folders = load(spark, tables_dir, "landing_runs"), ("bronze", "ledger", "landed")
    return land_runs(spark, runs, responses(spark, tables_dir), *[scratch_path(spark, f) for f in folders])


def read_landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Envelopes landed by ``land_responses``, with the payload as JSON text."""
    schema = "poll_id bigint, object_key string, source string, ingestion_timestamp string, raw_payload string"
    landed = spark.read.schema(schema).json(landing_dir(bronze_dir))
    return landed.select("poll_id", "object_key", "source", "ingestion_timestamp", "raw_payload")


def asset_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From captured responses straight to each asset's first/latest price, change and count."""
    polls = ingest.accepted(responses(spark, tables_dir))
    quotes = polls.select("poll_id", F.col("fetched_at").alias("exact_time"), parse_quotes("body").alias("q"))
    # Copies are removed after the bodies are reduced to a few numbers.
    snapshots = ingest.distinct_polls(quotes.select("poll_id", "exact_time", *flatten_quotes("q"))).drop("poll_id")
    return kpis.kpi_values(snapshots).select(
        "asset", "first_price", "latest_price", "change_pct", "latest_vol", "n_snapshots"
    )


# --- scalar columns --------------------------------------------------------


def parse_exact_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = silver(spark, tables_dir).select("ingestion_timestamp").where(F.col("ingestion_timestamp").isNotNull())
    return texts.distinct().select("ingestion_timestamp", parse_time("ingestion_timestamp").alias("exact_time"))


def snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = gold(spark, tables_dir).select("exact_time").where(F.col("exact_time").isNotNull()).distinct()
    return times.select("exact_time", utc_date("exact_time").alias("date_jour"))


def total_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    vols = [vol_col(a) for a in DEFAULT_ASSETS]
    return silver(spark, tables_dir).select(*vols, total_volume().alias("total"))


def _distinct_values(gold_df: DataFrame, cols: list[str]) -> DataFrame:
    values = gold_df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("value"))
    return values.where(F.col("value").isNotNull()).distinct()


def format_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _distinct_values(gold(spark, tables_dir), [price_col(a) for a in DEFAULT_ASSETS])
    return values.select("value", format_price("value").alias("label"))


def format_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _distinct_values(gold(spark, tables_dir), [vol_col(a) for a in DEFAULT_ASSETS])
    return values.select("value", format_volume("value").alias("label"))


def change_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    change = kpis.price_change(gold(spark, tables_dir))
    return change.select(
        "asset",
        "change_pct",
        change_direction("change_pct").alias("direction"),
        change_label("change_pct").alias("label"),
    )


def timestamp_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = gold(spark, tables_dir).select("exact_time").where(F.col("exact_time").isNotNull()).distinct()
    return times.select("exact_time", timestamp_label("exact_time").alias("time_label"))


def format_fixed(spark: SparkSession, tables_dir: str, assets: tuple[str, ...] = ("bitcoin", "ethereum")) -> DataFrame:
    """Percent of maximum with one decimal and whole-dollar volume, per Gold row and asset."""
    g = gold(spark, tables_dir)
    tops = series.max_prices(g, assets)
    rows = [
        F.struct(
            F.lit(a).alias("asset"),
            format_percent(series.pct_of_max(F.col(price_col(a)), tops.getField(a))).alias("pct_label"),
            format_whole_dollars(vol_col(a)).alias("vol_label"),
        )
        for a in assets
    ]
    return g.select("exact_time", F.inline(F.array(*rows)))


# --- analytics over Gold ---------------------------------------------------


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.latest_snapshot(gold(spark, tables_dir))


def first_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.first_price(gold(spark, tables_dir))


def price_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.price_change(gold(spark, tables_dir))


def padded_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.padded_price_range(gold(spark, tables_dir))


def max_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.max_price(gold(spark, tables_dir))


def market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.market_kpis(gold(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.price_history(gold(spark, tables_dir))


def volume_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.volume_comparison(gold(spark, tables_dir))


def hourly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last, smallest and largest price per asset and hour."""
    return series.hourly_price_bars(gold(spark, tables_dir))


def price_pct_of_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.price_pct_of_max(gold(spark, tables_dir))


def time_ordered_series(spark: SparkSession, tables_dir: str, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return series.time_ordered_series(gold(spark, tables_dir, assets))


def chart_points(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Each tracked asset's price curve, thinned to at most ``n`` points that keep its shape."""
    return charts.chart_points(gold(spark, tables_dir), n=n)


def recent_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.recent_snapshots(gold(spark, tables_dir))


def recent_snapshots_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.recent_snapshots_report(gold(spark, tables_dir))


def all_asset_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.all_asset_kpis(bronze(spark, tables_dir))


# --- legacy export -----------------------------------------------------------


def legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load(spark, tables_dir, "legacy_snapshots")


def missing_column_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.missing_column_defaults(legacy(spark, tables_dir))


def union_with_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_snapshots(legacy(spark, tables_dir), gold(spark, tables_dir))


def legacy_union_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.market_kpis(union_with_legacy(spark, tables_dir))


# --- written tables ------------------------------------------------------------


def write_silver(spark: SparkSession, tables_dir: str, silver_dir: str | None = None) -> str:
    silver_dir = silver_dir or scratch_path(spark, "silver")
    overwrite_table(silver(spark, tables_dir), silver_dir)
    return silver_dir


def bronze_to_silver(spark: SparkSession, tables_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Rebuild the Silver Parquet table from every Bronze object and read it back."""
    return read_silver(spark, write_silver(spark, tables_dir, silver_dir))


def silver_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the Silver table and register it for SQL as ``silver``."""
    read_silver(spark, write_silver(spark, tables_dir)).createOrReplaceTempView(SILVER_VIEW)
    return spark.table(SILVER_VIEW)


def silver_to_gold(
    spark: SparkSession, tables_dir: str, partition_by_date: bool = False, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild Gold from the Silver table, replace the Gold folder, expose it as ``gold``."""
    silver_dir = write_silver(spark, tables_dir)
    gold_dir = gold_dir or scratch_path(spark, "gold")
    return rebuild_gold(spark, silver_dir, gold_dir, partition_by_date=partition_by_date, view_name=GOLD_VIEW)


def gold_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    gold_dir = scratch_path(spark, "gold")
    overwrite_table(gold(spark, tables_dir), gold_dir)
    return read_gold(spark, gold_dir)


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and file counts of the written Gold table."""
    return kpis.dataset_stats(silver_to_gold(spark, tables_dir))


def partitioned_gold_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Gold with one folder per date and count the rows of each date."""
    written = silver_to_gold(spark, tables_dir, partition_by_date=True)
    return written.groupBy("date_jour").agg(F.count(F.lit(1)).alias("n_rows"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of the market page from one written Gold table, as one long table.

    ``section`` is ``card``, ``range``, ``price``, ``volume``, ``recent`` or
    ``footer``; a row holds one ``figure`` of it as a number (``value``) or as the
    text shown (``label``), with the asset, time and rank it belongs to.
    """
    return page_figures(silver_to_gold(spark, tables_dir))


def page_figures(written: DataFrame) -> DataFrame:
    """The long table of ``dashboard_refresh`` for a Gold frame read from files."""
    summary = kpis.summarize(written)
    cards = kpis.with_kpi_labels(kpis.kpis_from_summary(summary))
    ranges = kpis.extremes_from_summary(summary)
    report = series.recent_snapshots_report(written)
    parts = [
        _figures(cards, "card"),
        _figures(ranges, "range"),
        _figures(series.price_history(written), "price"),
        _figures(series.volume_comparison(written), "volume"),
        _figures(report, "recent"),
        _figures(kpis.dataset_stats(written), "footer"),
    ]
    page = parts[0]
    for part in parts[1:]:
        page = page.unionByName(part)
    return page


def _figures(rows: DataFrame, section: str) -> DataFrame:
    """One row per figure of ``rows``; the columns naming an asset, time or rank stay columns."""
    keys = {"asset": "string", "exact_time": "timestamp", "rank": "int"}
    own = [F.col(k) if k in rows.columns else F.lit(None).cast(t).alias(k) for k, t in keys.items()]
    figures = []
    for name, kind in rows.dtypes:
        if name not in keys:
            text = kind == "string"
            value = F.lit(None).cast("double") if text else F.col(name).cast("double")
            label = F.col(name) if text else F.lit(None).cast("string")
            figures.append(F.struct(F.lit(name).alias("figure"), value.alias("value"), label.alias("label")))
    return rows.select(F.lit(section).alias("section"), *own, F.inline(F.array(*figures)))


# --- whole history -------------------------------------------------------------


def all_asset_silver(
    spark: SparkSession, tables_dir: str, silver_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of every asset's distinct quotes; records that give none are set aside as text."""
    prepare(spark)
    files = load(spark, tables_dir, "bronze_objects").unionByName(load(spark, tables_dir, "bronze_batches"))
    records = history.bronze_records(files)
    silver_dir = silver_dir or scratch_path(spark, "silver-all")
    unusable = records.where("exact_time IS NULL").select("object_key", "record")
    overwrite_table(unusable, quarantine_dir or scratch_path(spark, "quarantine-records"))
    overwrite_table(history.distinct_quotes(records), silver_dir)
    return spark.read.parquet(silver_dir)


def clustered_quotes(
    spark: SparkSession, tables_dir: str, root: str | None = None, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Every asset's distinct quotes in files that hold a range of assets and of times each."""
    return cluster_quotes(spark, all_asset_silver(spark, tables_dir), root or scratch_path(spark, "quotes"), target_bytes)


def daily_market_summary(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Rebuild the table of every asset's day: quotes, maximum and latest price, volume and change."""
    summary_dir = summary_dir or scratch_path(spark, "daily-summary")
    overwrite_table(history.daily_summary(all_asset_silver(spark, tables_dir)), summary_dir)
    return spark.read.parquet(summary_dir)


def price_quantiles(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    sketches_dir: str | None = None,
) -> DataFrame:
    """Store a sketch of each asset's prices per day, and answer percentiles over a range of days from them."""
    sketches_dir = sketches_dir or scratch_path(spark, "price-sketches")
    overwrite_table(quantiles.daily_price_sketches(all_asset_silver(spark, tables_dir)), sketches_dir)
    return quantiles.price_quantiles(spark.read.parquet(sketches_dir), first_day, last_day)


def asset_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of every two assets move together."""
    return history.asset_correlation(daily_market_summary(spark, tables_dir))


def trailing_24h_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot price's change against the price a day earlier."""
    return history.trailing_change(gold(spark, tables_dir))


def missed_schedule_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a feed's schedule brought no usable response."""
    return history.missed_runs(responses(spark, tables_dir))


def feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two feeds the schedule slots that each and both served."""
    return audit.feed_overlap(responses(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured prices far from those around them."""
    return audit.price_outliers(responses(spark, tables_dir))


def payload_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types of the payloads, per feed and day."""
    return audit.payload_schemas(responses(spark, tables_dir))


def read_landed_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Envelopes written by the streaming ingest (its file-sink folder), payload as JSON text."""
    schema = "poll_id bigint, object_key string, source string, ingestion_timestamp string, raw_payload string"
    landed = spark.read.schema(schema).json(landing)
    return landed.select("poll_id", "object_key", "source", "ingestion_timestamp", "raw_payload")
