"""Row-level views of Gold: chart series, percent of maximum, ordered and recent rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import format_percent, format_price, format_volume
from tidemark.functions.time import timestamp_label
from tidemark.schemas import DEFAULT_ASSETS, measure_cols, price_col, vol_col

RECENT_ROWS = 10


def _has_two_rows(gold: DataFrame) -> Column:
    """Scalar subquery: does Gold hold more than one row?  Reads at most two rows."""
    return gold.select(F.lit(1).alias("one")).limit(2).agg(F.count(F.lit(1))).scalar() > 1


def _unpivot(gold: DataFrame, col_of, value_name: str, assets: Sequence[str]) -> DataFrame:
    return gold.unpivot(
        ["exact_time"], [col_of(a) for a in assets], "asset", value_name
    ).select("exact_time", F.regexp_replace("asset", r"_(price|vol)$", "").alias("asset"), value_name)


def price_points(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """(time, asset, price), one per Gold row and asset."""
    return _unpivot(gold, price_col, "price", assets)


def price_history(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """(time, asset, price) points, one per Gold row and asset; empty with fewer than two rows."""
    points = price_points(gold, assets)
    return points.where(_has_two_rows(gold))


def hourly_price_bars(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """First, last, smallest and largest price per asset and UTC hour, for coarser charts.

    Prices without a time, and missing prices, do not count.  Equal times are
    told apart by the price.
    """
    points = price_points(gold, assets).where("exact_time IS NOT NULL AND price IS NOT NULL")
    order = F.struct("exact_time", "price")
    return points.groupBy("asset", F.date_trunc("hour", "exact_time").alias("hour_start")).agg(
        F.min(order)["price"].alias("first_price"),
        F.max(order)["price"].alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("*").alias("n_prices"),
    )


def volume_comparison(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """(time, asset, vol) bars; empty with fewer than two rows or without the volume columns."""
    if not all(vol_col(a) in gold.columns for a in assets):
        return gold.sparkSession.createDataFrame([], "exact_time timestamp, asset string, vol double")
    bars = _unpivot(gold, vol_col, "vol", assets)
    return bars.where(_has_two_rows(gold))


def max_prices(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> Column:
    """Scalar subquery: a struct with each asset's all-time maximum price."""
    return gold.agg(F.struct(*[F.max(price_col(a)).alias(a) for a in assets])).scalar()


def pct_of_max(price: Column, top: Column) -> Column:
    """Price as a percentage of the maximum, capped at 100; NULL for a NULL price or a 0/NULL maximum."""
    pct = price / F.when(top != 0, top) * 100
    return F.when(pct > 100, F.lit(100.0)).otherwise(pct)


def price_pct_of_max(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Each Gold price as a percentage of its asset's all-time maximum.

    The maxima come from one global aggregate used as a scalar subquery, so the
    rows are never joined or shuffled.
    """
    tops = max_prices(gold, assets)
    top_of_asset = F.coalesce(*[F.when(F.col("asset") == a, tops.getField(a)) for a in assets])
    points = price_points(gold, assets)
    return points.select("exact_time", "asset", "price", pct_of_max(F.col("price"), top_of_asset).alias("pct_of_max"))


def tie_order(assets: Sequence[str] = DEFAULT_ASSETS, descending: bool = False) -> list[Column]:
    """Sort keys of the tie order: time, then measures in schema order, NULL lowest."""
    cols = ["exact_time", *measure_cols(assets)]
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def recent_snapshots(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` newest timed rows, ranked 1 (newest) to n by the tie order.

    ``orderBy`` followed by ``limit`` plans as a top-k (each task keeps its own
    best n), so the history is never sorted as a whole.
    """
    top = gold.where(F.col("exact_time").isNotNull()).orderBy(*tie_order(assets, descending=True)).limit(n)
    rank = F.row_number().over(Window.orderBy(*tie_order(assets, descending=True)))
    return top.select(rank.alias("rank"), *gold.columns)


def recent_snapshots_report(
    gold: DataFrame, assets: Sequence[str] = ("bitcoin", "ethereum"), n: int = RECENT_ROWS
) -> DataFrame:
    """The latest-snapshots table: time label, price labels, percent of all-time maximum, volume labels.

    An absent column counts as 0 in every row, and the maximum of an absent price as 1.
    """
    absent = [c for c in measure_cols(assets) if c not in gold.columns]
    known = [a for a in assets if price_col(a) not in absent]
    tops = {a: F.lit(1.0) for a in assets} | ({a: max_prices(gold, known).getField(a) for a in known})
    gold = gold.withColumns({c: F.lit(0.0) for c in absent})
    recent = recent_snapshots(gold, [a for a in dict.fromkeys([*assets, *DEFAULT_ASSETS]) if {price_col(a), vol_col(a)} <= set(gold.columns)], n)
    cols = [F.col("rank"), timestamp_label("exact_time").alias("time_label")]
    for a in assets:
        cols.append(format_price(price_col(a)).alias(f"{a}_price_label"))
        cols.append(format_percent(pct_of_max(F.col(price_col(a)), tops[a])).alias(f"{a}_pct_of_max"))
    cols += [format_volume(vol_col(a)).alias(f"{a}_vol_label") for a in assets]
    return recent.select(*cols)


def numbered(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Every row with its place ``pos`` = 1..n in the given order.

    A global sort range-partitions the rows; each row's place inside its
    partition comes from ``monotonically_increasing_id`` taken right after the
    sort, and each partition's offset from a per-partition count (one row per
    partition, broadcast).  The sorted rows are checkpointed so both uses see
    the same order.  Equal rows are told apart by where they were read, so even
    very many of them spread over several tasks.
    """
    read_at = rows.withColumn("_read", F.monotonically_increasing_id())
    ranked = read_at.orderBy(*order, "_read").select(
        *rows.columns, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    ranked = ranked.checkpoint()
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(sizes.select("_part", before.alias("_off")))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    pos = (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("long")
    return ranked.join(offsets, "_part").select(pos.alias("pos"), *rows.columns)


def time_ordered_series(gold: DataFrame) -> DataFrame:
    """Every Gold row with ``pos`` = 1..n in ascending time order, missing times last.

    Gold may hold any assets, and any measure may be absent.
    """
    measures = [F.col(c).asc_nulls_first() for c in gold.columns if c.endswith(("_price", "_vol"))]
    return numbered(gold, [F.col("exact_time").asc_nulls_last(), *measures])
