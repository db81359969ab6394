"""Chart points, percentiles, correlations and the refreshed day summary against plain Python."""

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import charts, history, quantiles
from tidemark.sources.batches import read_batches
from tidemark.streaming import daily


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def thinned(points, n):
    """Largest-triangle choice over all points of every bucket."""
    if len(points) <= n:
        return points
    (first, _), (last, _) = points[0], points[-1]
    buckets = defaultdict(list)
    for at, price in points[1:-1]:
        buckets[(at - first) * (n - 2) // (last - first)].append((at, price))
    buckets = [buckets[k] for k in sorted(buckets)]
    kept = [points[0]]
    for own, following in zip(buckets, [*buckets[1:], points[-1:]]):
        mean = [sum(x) / len(following) for x in zip(*((at - first, price) for at, price in following))]
        (a, p) = kept[-1]
        area = lambda q: abs((a - first - mean[0]) * (q[1] - p) - (a - q[0]) * (mean[1] - p))
        kept.append(max(own, key=area))
    return [*kept, points[-1]]


@pytest.mark.parametrize("n", [3, 12, 100000])
def test_chart_points(spark, tables, n):
    gold = jobs.gold(spark, tables)
    prices = defaultdict(dict)
    for r in gold.where("exact_time IS NOT NULL").collect():
        at = round((r.exact_time - dt.datetime(1970, 1, 1)).total_seconds() * 1e6)
        for asset in ("bitcoin", "ethereum", "solana"):
            if (price := r[f"{asset}_price"]) is not None:
                prices[asset][at] = max(price, prices[asset].get(at, price))
    wanted = {(asset, at, price) for asset, own in prices.items() for at, price in thinned(sorted(own.items()), n)}
    found = charts.chart_points(gold.unionByName(gold), n=n).selectExpr("asset", "unix_micros(exact_time)", "price")
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)


def test_chart_points_of_a_flat_curve(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, i), 5.0) for i in range(60)]
    gold = spark.createDataFrame(rows, "exact_time timestamp, a_price double")
    found = sorted(r.exact_time.minute for r in charts.chart_points(gold, ["a"], n=5).collect())
    assert found == [0, 1, 20, 40, 59]  # of equal areas the earliest


def test_price_quantiles_keep_their_error(spark, tables):
    quotes = jobs.all_asset_silver(spark, tables).where("price IS NOT NULL").collect()
    days = sorted({q.exact_time.date() for q in quotes})
    first, last = days[len(days) // 4], days[len(days) // 2]
    sketches = quantiles.daily_price_sketches(spark.createDataFrame(quotes, "exact_time timestamp, source string, asset string, price double, vol double"))
    for low, high in ((None, None), (first, last)):
        prices = defaultdict(list)
        for q in quotes:
            if (low or days[0]) <= q.exact_time.date() <= (high or days[-1]):
                prices[q.asset].append(q.price)
        found = {r.asset: r for r in quantiles.price_quantiles(sketches, low, high).collect()}
        assert {asset: r.n_prices for asset, r in found.items()} == {asset: len(own) for asset, own in prices.items()}
        for asset, own in prices.items():
            own = np.array(own)
            for name, rank in quantiles.QUANTILES.items():
                value = found[asset][name]
                assert value in own and (own < value).mean() <= rank + 0.01 and (own <= value).mean() >= rank - 0.01


def test_asset_correlation(spark):
    rng = np.random.default_rng(5)
    start, rows = dt.date(2025, 1, 1), []
    for asset in "abcd":
        for day in range(40):
            if rng.random() < 0.8:
                price = {"d": 7.0}.get(asset, float(rng.choice([0, 5, 6, 7, 9]))) if rng.random() < 0.95 else None
                rows.append((asset, start + dt.timedelta(days=day), price))
    price = {(a, d): p for a, d, p in rows}
    change = defaultdict(dict)
    for (a, d), p in price.items():
        before = price.get((a, d - dt.timedelta(days=1)))
        if before and p is not None:
            change[a][d] = p / before - 1
    days = spark.createDataFrame(rows, "asset string, date_jour date, latest_price double")
    found = {(r.asset_a, r.asset_b): r for r in history.asset_correlation(days).collect()}
    assert len(found) == 6
    for a, b in combinations("abcd", 2):
        common = sorted(change[a].keys() & change[b].keys())
        assert found[a, b].n_days == len(common)
        if b == "d":
            assert found[a, b].correlation is None
        else:
            assert found[a, b].correlation == pytest.approx(np.corrcoef([[change[x][d] for d in common] for x in (a, b)])[0, 1])


def test_daily_summary_follows_arriving_files(spark):
    work = tempfile.mkdtemp(prefix="run-")
    bronze, table, checkpoint = (os.path.join(work, d) for d in ("bronze", "table", "checkpoint"))
    os.makedirs(bronze)

    def arrive(*quotes):
        # Made-up envelopes for the test.
        lines = [
            json.dumps({"source": "s", "ingestion_timestamp": f"2025-{day}T{hour:02}:00:00Z", "raw_payload": {asset: {"usd": usd, "usd_24h_vol": 1}}})
            for day, hour, asset, usd in quotes
        ]
        with open(os.path.join(bronze, f"{len(os.listdir(bronze))}.json"), "w") as file:
            file.write("\n".join([*lines, "{"]))
        daily.daily_summary_stream(spark, [bronze], table, checkpoint)
        rows = daily.read_daily_summary(spark, table).collect()
        return {(r.date_jour.strftime("%m-%d"), r.asset): (r.n_quotes, r.max_price, r.latest_price, r.change_pct) for r in rows}

    first = arrive(("03-01", 1, "a", 10), ("03-01", 2, "a", 8), ("03-05", 1, "a", 12), ("03-05", 1, "b", 1), ("03-09", 1, "b", 3))
    assert first == {
        ("03-01", "a"): (2, 10, 8, None), ("03-05", "a"): (1, 12, 12, 50), ("03-05", "b"): (1, 1, 1, None), ("03-09", "b"): (1, 3, 3, 200),
    }
    assert arrive(("03-01", 1, "a", 10)) == first  # a retried upload
    late = arrive(("03-03", 5, "a", 6), ("02-01", 5, "b", 2))
    assert late == first | {
        ("03-03", "a"): (1, 6, 6, -25), ("03-05", "a"): (1, 12, 12, 100), ("02-01", "b"): (1, 2, 2, None), ("03-05", "b"): (1, 1, 1, -50),
    }
    written = read_batches(spark, f"{table}/summary", "date_jour date, asset string").where("batch = 2").select("date_jour").distinct()
    assert sorted(r[0].strftime("%m-%d") for r in written.collect()) == ["02-01", "03-03", "03-05"]
    assert arrive() == late


def test_clustered_quotes_open_few_files(spark, tables):
    quotes = jobs.all_asset_silver(spark, tables)
    root = tempfile.mkdtemp(prefix="run-")
    written = jobs.clustered_quotes(spark, tables, root, target_bytes=quotes.count() * 40 // 20)
    assert written.columns == quotes.columns
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, written.collect()), key=key) == sorted(map(tuple, quotes.collect()), key=key)
    files = written.groupBy(F.input_file_name()).agg(
        F.min("asset"), F.max("asset"), F.to_date(F.min("exact_time")), F.to_date(F.max("exact_time")), F.count("*")
    ).collect()
    assert len(files) >= 16 and max(f[5] for f in files) < 3 * quotes.count() / 20
    for low, high, values in ((1, 2, quotes.select("asset")), (3, 4, quotes.select(F.to_date("exact_time")))):
        opened = [sum(f[low] <= value <= f[high] for f in files) for (value,) in values.distinct().collect()]
        assert sum(opened) / len(opened) <= len(files) / 2
