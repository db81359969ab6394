"""Whole-history views against plain Python over the same rows, and the complete market page."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import history, kpis, series
from tidemark.plans.medallion import _landed_polls, land_responses
from tidemark.session import prepare, scratch_path


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_trailing_change_matches_a_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    prices = series.price_points(jobs.gold(spark, folder)).where("exact_time IS NOT NULL AND price IS NOT NULL").collect()
    expected = []
    for asset in ("bitcoin", "ethereum", "solana"):
        own = sorted((r.exact_time, r.price) for r in prices if r.asset == asset)
        at = 0
        for time, price in own:
            while at < len(own) and own[at][0] <= time - dt.timedelta(hours=24):
                at += 1
            base = own[at - 1] if at else (None, None)
            change = None if base[0] is None else 0.0 if base[1] == 0 else (price - base[1]) / base[1] * 100
            expected.append((time, asset, price, *base, change))
    got = [tuple(r) for r in jobs.trailing_24h_change(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_missed_runs_match_a_scan(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = jobs.response_status_filter(spark, folder).where("fetched_at IS NOT NULL")
    seconds = rows.select("feed", F.floor(F.unix_seconds("fetched_at") / 900).alias("slot")).collect()
    slots = {}
    for feed, slot in seconds:
        slots.setdefault(feed, set()).add(slot)
    expected = [
        (feed, (a + 1) * 900, (b - 1) * 900, b - a - 1)
        for feed, own in slots.items()
        for a, b in zip(sorted(own), sorted(own)[1:])
        if b - a > 1
    ]
    found = jobs.missed_schedule_runs(spark, folder)
    got = found.select("feed", F.unix_seconds("first_missed"), F.unix_seconds("last_missed"), "n_missed").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def _record(time, **payload):
    # Made-up envelope for the test.
    return json.dumps({"source": "s", "ingestion_timestamp": time, "raw_payload": payload})


def test_quotes_of_every_asset_and_their_days(spark):
    prepare(spark)
    one = _record("2025-01-01T10:00:00Z", bitcoin={"usd": 10, "usd_24h_vol": 1}, Bitcoin={})
    later = _record("2025-01-01T23:59:59-01:00", bitcoin={"usd": 12.5, "usd_24h_vol": "x"})
    files = [
        ("a.json", f"{one}\r\n \t\n{later}"),
        ("b.json", one),
        ("c.json.tmp", _record("2025-01-01T10:00:00Z", other={"usd": 1})),
        ("d.json", "{\n" + _record("bad", bitcoin={"usd": 99}) + "\n" + _record("2025-01-05T00:00:00Z")),
        ("e.json", ""),
    ]
    records = history.bronze_records(spark.createDataFrame(files, "object_key string, content string")).cache()
    quotes = history.distinct_quotes(records)
    assert sorted((r.asset, r.price, r.vol) for r in quotes.where("price > 0").collect()) == [("bitcoin", 10.0, 1.0), ("bitcoin", 12.5, None)]
    assert quotes.count() == 3
    assert sorted(r.record[:1] for r in records.where("exact_time IS NULL").collect()) == ["{", "{"]
    days = history.daily_summary(quotes).orderBy("asset", "date_jour").collect()
    assert [tuple(r) for r in days] == [
        (dt.date(2025, 1, 1), "Bitcoin", 1, None, None, None, None),
        (dt.date(2025, 1, 1), "bitcoin", 1, 10.0, 10.0, 1.0, None),
        (dt.date(2025, 1, 2), "bitcoin", 1, 12.5, 12.5, None, 25.0),
    ]


def test_rebuilding_all_quotes_twice_changes_nothing(spark, odd_dir):
    folders = scratch_path(spark, "silver"), scratch_path(spark, "quarantine")
    first = jobs.all_asset_silver(spark, odd_dir, *folders).collect()
    second = jobs.all_asset_silver(spark, odd_dir, *folders).collect()
    assert first and sorted(first, key=_key) == sorted(second, key=_key)
    assert spark.read.parquet(folders[1]).count() > 0


def test_market_page_holds_every_section(spark, sf_small):
    written = jobs.silver_to_gold(spark, sf_small)
    page = jobs.page_figures(written).cache()
    cards = {(r.asset, r.figure): r.value if r.label is None else r.label for r in page.where("section = 'card'").collect()}
    for row in kpis.market_kpis(written).collect():
        assert all(cards[row.asset, name] == value for name, value in row.asDict().items() if name != "asset")
    ranges = {(r.asset, r.figure): r.value for r in page.where("section = 'range'").collect()}
    for row in kpis.price_extremes(written).collect():
        assert ranges[row.asset, "range_min"] == row.range_min and ranges[row.asset, "max_price"] == row.max_price
    for section, rows, column in (("price", series.price_history(written), "price"), ("volume", series.volume_comparison(written), "vol")):
        shown = page.where(F.col("section") == section).select("exact_time", "asset", "value").collect()
        assert sorted(shown, key=_key) == sorted(rows.select("exact_time", "asset", column).collect(), key=_key)
    recent = {(r["rank"], r.figure): r.label for r in page.where("section = 'recent'").collect()}
    for row in series.recent_snapshots_report(written).collect():
        assert recent[row["rank"], "time_label"] == row.time_label
    footer = {r.figure: r.value for r in page.where("section = 'footer'").collect()}
    assert footer == kpis.dataset_stats(written).first().asDict()


def test_landing_reads_only_the_days_it_needs(spark, sf_small):
    bronze = scratch_path(spark, "bronze")
    responses = jobs.responses(spark, sf_small)
    landed = land_responses(spark, responses, bronze).count()
    assert landed > 0 and land_responses(spark, responses, bronze).count() == 0
    day = responses.where("date(fetched_at) = '2025-06-01'")
    plan = _landed_polls(spark, bronze, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
