"""Headline figures over Gold: latest and first snapshot, change, ranges, counts.

Every figure is one global aggregation over the whole history.  "Latest" and
"first" are the greatest and least rows in the tie order (time, then the
measure columns in schema order, NULL lowest), taken with ``max``/``min`` of a
struct: partial aggregation keeps one candidate per task, so nothing is sorted
and no task ever holds more than its own split.  Rows without a time are never
latest or first, but they are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import change_direction, change_label, format_price, format_volume
from tidemark.functions.time import parse_exact_time
from tidemark.schemas import DEFAULT_ASSETS, measure_cols, price_col, vol_col

# Chart zoom window: 0.2% below the minimum and above the maximum price.
RANGE_LOW, RANGE_HIGH = 0.998, 1.002


def tie_row(time_col: str, order_cols: Sequence[str]) -> Column:
    """The tie-order struct of a row, NULL when the row has no time."""
    return F.when(F.col(time_col).isNotNull(), F.struct(time_col, *order_cols))


def change_pct(first: Column, latest: Column) -> Column:
    """Percent change; 0 when the first price is 0, NULL when either price is NULL."""
    return (
        F.when(first.isNull() | latest.isNull(), F.lit(None).cast("double"))
        .when(first == 0, F.lit(0.0))
        .otherwise((latest - first) / first * 100)
    )


def _per_asset(one_row: DataFrame, assets: Sequence[str], fields) -> DataFrame:
    """One row per asset from a one-row aggregate; ``fields(a)`` gives that asset's columns."""
    rows = [F.struct(F.lit(a).alias("asset"), *fields(a)) for a in assets]
    return one_row.select(F.inline(F.array(*rows)))


def summary_aggs(assets: Sequence[str] = DEFAULT_ASSETS) -> list[Column]:
    """Aggregates behind every headline figure, all computed in one pass.

    ``latest`` and ``first`` tie-order structs, ``n`` (all rows, NULL times
    included), and each asset's smallest and largest non-NULL price.  Batch
    jobs and the live streaming aggregation share them.
    """
    row = tie_row("exact_time", measure_cols(assets))
    aggs = [F.max(row).alias("latest"), F.min(row).alias("first"), F.count(F.lit(1)).alias("n")]
    for a in assets:
        aggs += [F.min(price_col(a)).alias(f"{a}_min"), F.max(price_col(a)).alias(f"{a}_max")]
    return aggs


def summarize(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """One row holding ``summary_aggs`` over the whole frame."""
    return gold.agg(*summary_aggs(assets))


def latest_from_summary(summary: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    fl = summary.where(F.col("latest").isNotNull())
    return fl.select(*[F.col("latest").getField(c).alias(c) for c in ["exact_time", *measure_cols(assets)]])


def latest_snapshot(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """The most recent snapshot's time and measures; no row when no row has a time."""
    return latest_from_summary(summarize(gold, assets), assets)


def first_price(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Each asset's price in the earliest snapshot (NULL stays NULL)."""
    fl = summarize(gold, assets).where(F.col("first").isNotNull())
    return _per_asset(
        fl,
        assets,
        lambda a: [
            F.col("first.exact_time").alias("first_time"),
            F.col("first").getField(price_col(a)).alias("first_price"),
        ],
    )


def _kpi_fields(a: str) -> list[Column]:
    latest = F.col("latest").getField(price_col(a))
    first = F.col("first").getField(price_col(a))
    return [
        latest.alias("latest_price"),
        first.alias("first_price"),
        change_pct(first, latest).alias("change_pct"),
        F.col("latest").getField(vol_col(a)).alias("latest_vol"),
        F.col("n").alias("n_snapshots"),
    ]


def price_change(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """First price, latest price and percent change per asset."""
    fl = summarize(gold, assets).where(F.col("latest").isNotNull())
    return _per_asset(fl, assets, _kpi_fields).select("asset", "first_price", "latest_price", "change_pct")


def kpis_from_summary(summary: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Numeric KPI cards from a ``summarize`` row; no rows when nothing was counted."""
    return _per_asset(summary.where(F.col("n") > 0), assets, _kpi_fields)


def kpi_values(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Numeric KPI cards: latest/first price, change, latest volume and row count; none when empty."""
    return kpis_from_summary(summarize(gold, assets), assets)


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        "asset",
        "latest_price",
        "first_price",
        "change_pct",
        "latest_vol",
        "n_snapshots",
        format_price("latest_price").alias("price_label"),
        change_direction("change_pct").alias("change_direction"),
        change_label("change_pct").alias("change_label"),
        format_volume("latest_vol").alias("vol_label"),
    )


def market_kpis(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """The headline KPI cards with their display labels."""
    return with_kpi_labels(kpi_values(gold, assets))


def extremes_from_summary(summary: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return _per_asset(
        summary,
        assets,
        lambda a: [
            F.col(f"{a}_max").alias("max_price"),
            (F.col(f"{a}_min") * RANGE_LOW).alias("range_min"),
            (F.col(f"{a}_max") * RANGE_HIGH).alias("range_max"),
        ],
    )


def price_extremes(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Per asset: all-time maximum price and the padded chart range (NULL prices skipped)."""
    aggs = []
    for a in assets:
        aggs += [F.min(price_col(a)).alias(f"{a}_min"), F.max(price_col(a)).alias(f"{a}_max")]
    return extremes_from_summary(gold.agg(*aggs), assets)


def max_price(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return price_extremes(gold, assets).select("asset", "max_price")


def padded_price_range(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    return price_extremes(gold, assets).select("asset", "range_min", "range_max")


def dataset_stats(gold: DataFrame) -> DataFrame:
    """Row count and number of distinct files holding rows, for a Gold frame read from files."""
    return gold.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("n_files"),
    )


def missing_column_defaults(snapshots: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Per-asset figures over a Gold-like frame that may lack some asset columns.

    Stand-ins apply to absent columns only, never to NULL values: an absent
    price or volume gives a latest value of 0, an absent price gives a first
    price equal to the latest price and a maximum of 1.  Ties are broken by the
    measure columns that exist, in the frame's column order.
    """
    present = set(snapshots.columns)
    order = [c for c in snapshots.columns if c in set(measure_cols(assets))]
    row = tie_row("exact_time", order)
    aggs = [F.max(row).alias("latest"), F.min(row).alias("first")]
    aggs += [F.max(price_col(a)).cast("double").alias(f"{a}_max") for a in assets if price_col(a) in present]
    one = snapshots.agg(*aggs)

    def fields(a: str) -> list[Column]:
        p, v = price_col(a), vol_col(a)
        latest_p = F.col("latest").getField(p).cast("double") if p in present else F.lit(0.0)
        latest_v = F.col("latest").getField(v).cast("double") if v in present else F.lit(0.0)
        first_p = F.col("first").getField(p).cast("double") if p in present else latest_p
        top = F.col(f"{a}_max") if p in present else F.lit(1.0)
        return [
            latest_p.alias("latest_price"),
            latest_v.alias("latest_vol"),
            first_p.alias("first_price"),
            top.alias("max_price"),
        ]

    return _per_asset(one, assets, fields)


def asset_quotes(bronze: DataFrame) -> DataFrame:
    """Every (envelope, asset key) pair of Bronze with a parseable time: one quote per pair."""
    # Untimed envelopes explode to nothing; no separate filter, so the
    # envelope is parsed once rather than again inside a pushed-down filter.
    timed = bronze.select(parse_exact_time(F.col("ingestion_timestamp")).alias("exact_time"), "raw_payload")
    payload = F.when(F.col("exact_time").isNotNull(), F.col("raw_payload"))
    return timed.select("exact_time", F.explode(payload).alias("asset", "quote")).select(
        "asset",
        "exact_time",
        F.col("quote.usd").alias("usd"),
        F.col("quote.usd_24h_vol").alias("usd_24h_vol"),
    )


def all_asset_kpis(bronze: DataFrame) -> DataFrame:
    """First and latest price, change and latest volume for every asset id in Bronze.

    Grouped by asset with partial aggregation: each task sends one candidate per
    asset, so an asset holding most quotes costs no more than a rare one.
    """
    quotes = asset_quotes(bronze)
    row = F.struct("exact_time", "usd", "usd_24h_vol")
    per = quotes.groupBy("asset").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.max(row).alias("latest"), F.min(row).alias("first")
    )
    first, latest = F.col("first.usd"), F.col("latest.usd")
    return per.select(
        "asset",
        "n_quotes",
        first.alias("first_price"),
        latest.alias("latest_price"),
        change_pct(first, latest).alias("change_pct"),
        F.col("latest.usd_24h_vol").alias("latest_vol"),
    )
