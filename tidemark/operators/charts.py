"""Thinning of price curves that keeps their shape."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import price_points
from tidemark.schemas import DEFAULT_ASSETS


def chart_points(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS, n: int = 500) -> DataFrame:
    """At most ``n`` points (asset, exact_time, price) per asset, chosen by the largest triangle.

    Of equal times only the greatest price counts; rows without a time or price
    do not.  A curve of at most ``n`` points stays whole.  Else its first and last
    point stay, and the time between is cut into ``n - 2`` equal buckets.  Each
    keeps the point whose triangle with the point kept before it and the mean of
    the next bucket is largest, the earliest of equal ones.

    A bucket's choice waits for the one before, but for any two outer corners the
    largest triangle ends at a corner of the bucket's convex hull.  So each task
    reduces its share of a bucket to hull corners, and only these and the means,
    a few per bucket, meet in one task per asset, whatever the history holds.
    """
    if n < 3:
        raise ValueError("a thinned curve has at least 3 points")
    points = price_points(gold, assets).where("exact_time IS NOT NULL AND price IS NOT NULL")
    points = points.groupBy("asset", F.unix_micros("exact_time").alias("at")).agg(F.max("price").alias("price"))
    ends = points.groupBy("asset").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("points"))
    # One row per asset asked for.
    placed = points.join(F.broadcast(ends), "asset")
    share = F.expr(f"(at - first) * {n - 2} DIV (last - first)")
    outer = (F.col("at") == F.col("first")) | (F.col("at") == F.col("last"))
    bucket = F.when(F.col("points") > n, F.when(F.col("at") == F.col("first"), -1).when(~outer, share).otherwise(n - 2))
    placed = placed.select("asset", bucket.cast("long").alias("bucket"), "at", "price", (F.col("at") - F.col("first")).alias("since"))
    whole = placed.where("bucket IS NULL").select("asset", "at", "price")

    cut = placed.where("bucket IS NOT NULL")
    corners = "asset string, bucket long, at long, price double"
    hulls = cut.select("asset", "bucket", "at", "price").mapInArrow(_bucket_hulls, corners)
    hulls = hulls.groupBy("asset", "bucket").applyInArrow(_hull, corners)
    means = cut.groupBy("asset", "bucket").agg(F.avg("since").alias("mean_since"), F.avg("price").alias("mean_price"))
    following = Window.partitionBy("asset").orderBy("bucket")
    means = means.withColumns({c: F.lead(c).over(following) for c in ("mean_since", "mean_price")})
    kept = hulls.join(means, ["asset", "bucket"]).groupBy("asset").applyInArrow(_largest_triangles, "asset string, at long, price double")
    return whole.unionByName(kept).select("asset", F.timestamp_micros("at").alias("exact_time"), "price")


def _bucket_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hull corners of every bucket's points in each batch."""
    for batch in batches:
        table = pa.table(batch).sort_by([("asset", "ascending"), ("bucket", "ascending")])
        if not table.num_rows:
            continue
        asset = table["asset"].combine_chunks().dictionary_encode().indices.to_numpy()
        bucket = table["bucket"].to_numpy()
        begins = np.flatnonzero(np.concatenate(([True], (asset[1:] != asset[:-1]) | (bucket[1:] != bucket[:-1]))))
        for begin, end in zip(begins, [*begins[1:], table.num_rows]):
            yield from _hull(table.slice(begin, end - begin)).to_batches()


def _hull(points: pa.Table) -> pa.Table:
    """Corners of the convex hull of points with different times."""
    points = points.sort_by("at")
    at, price = points["at"].to_numpy(), points["price"].to_numpy()
    at = (at - at[0]).tolist()
    corners: set[int] = set()
    for side in (1, -1):
        line: list[int] = []
        for i, height in enumerate((side * price).tolist()):
            while len(line) > 1:
                a, b = line[-2], line[-1]
                if (at[b] - at[a]) * (height - side * price[a]) < (at[i] - at[a]) * (side * price[b] - side * price[a]):
                    break
                line.pop()
            line.append(i)
        corners.update(line)
    return points.take(sorted(corners))


def _largest_triangles(hulls: pa.Table) -> pa.Table:
    """One asset's kept points, bucket by bucket; its first and last point have buckets of their own."""
    hulls = hulls.sort_by([("bucket", "ascending"), ("at", "ascending")])
    bucket, at, price = (hulls[name].to_numpy() for name in ("bucket", "at", "price"))
    since = (at - at[0]).astype(float)
    next_since, next_price = hulls["mean_since"].to_numpy(), hulls["mean_price"].to_numpy()
    begins = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    kept = [0]
    for begin, end in zip(begins[1:-1], begins[2:]):
        own, last = slice(begin, end), kept[-1]
        area = (since[last] - next_since[begin]) * (price[own] - price[last]) - (since[last] - since[own]) * (next_price[begin] - price[last])
        kept.append(begin + int(np.abs(area).argmax()))
    return hulls.take([*kept, len(at) - 1]).select(["asset", "at", "price"])
