"""Streams equal the batch jobs whatever the split, across restarts and with late files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of
from tidemark.operators import kpis
from tidemark.schemas import GOLD
from tidemark.sources.bronze import read_bronze
from tidemark.sources.parquet import read_gold
from tidemark.operators.layers import to_gold, to_silver
from tidemark.streaming import refresh


def _envelope(ts: str, btc: float) -> str:
    # Made-up envelope for the test.
    return (
        '{"source": "test", "ingestion_timestamp": "%s", "raw_payload": '
        '{"bitcoin": {"usd": %s, "usd_24h_vol": 10.5}, "ethereum": {"usd": 2.0, "usd_24h_vol": 1.0}, '
        '"solana": {"usd": 3.0, "usd_24h_vol": 2.0}}}' % (ts, btc)
    )


def _land(root: str, name: str, text: str) -> None:
    path = os.path.join(root, "market_data", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_incremental_refresh_equals_rebuild_with_late_file(spark):
    work = tempfile.mkdtemp(prefix="run-")
    bronze, silver, gold, ckpt = (os.path.join(work, d) for d in ("bronze", "silver", "gold", "ckpt"))
    _land(bronze, "a.json", _envelope("2024-03-01T10:00:00+00:00", 100))
    _land(bronze, "b.json", _envelope("2024-03-01T10:15:00+00:00", 101))
    _land(bronze, "skip.json.tmp", _envelope("2024-03-01T10:20:00+00:00", 999))
    refresh.refresh_streams(spark, [bronze], silver, gold, ckpt)
    # Restart with a malformed file and a backfilled file older than all others.
    _land(bronze, "c.json", '{"source": "test", "ingestion_timestamp": ')
    _land(bronze, "old.json", _envelope("2024-01-01T00:00:00Z", 50))
    refresh.refresh_streams(spark, [bronze], silver, gold, ckpt)
    # A restart with nothing new changes nothing.
    refresh.refresh_streams(spark, [bronze], silver, gold, ckpt)
    streamed = read_gold(spark, gold)
    rebuilt = to_gold(to_silver(read_bronze(spark, bronze)))
    assert streamed.count() == 4
    assert rows_of(streamed.toPandas(), GOLD.fieldNames()) == rows_of(rebuilt.toPandas(), GOLD.fieldNames())
    first = {r["asset"]: r for r in kpis.first_price(streamed).collect()}
    assert first["bitcoin"]["first_price"] == 50.0


def test_live_figures_equal_batch_kpis(spark):
    work = tempfile.mkdtemp(prefix="run-")
    bronze, table, ckpt = (os.path.join(work, d) for d in ("bronze", "table", "ckpt"))
    _land(bronze, "a.json", _envelope("2024-03-01T10:00:00+00:00", 100))
    refresh.live_figures(spark, refresh.gold_stream(spark, [bronze]), table, ckpt)
    _land(bronze, "b.json", _envelope("2024-03-01T09:00:00+00:00", 80))
    _land(bronze, "c.json", _envelope("2024-03-01T11:00:00+00:00", 120))
    refresh.live_figures(spark, refresh.gold_stream(spark, [bronze]), table, ckpt)
    live = kpis.kpis_from_summary(refresh.read_figures(spark, table)).collect()
    batch = kpis.kpi_values(to_gold(to_silver(read_bronze(spark, bronze)))).collect()
    assert sorted(live) == sorted(batch)
    btc = [r for r in live if r["asset"] == "bitcoin"][0]
    assert (btc["first_price"], btc["latest_price"], btc["n_snapshots"]) == (80.0, 120.0, 3)


def test_live_recent_keeps_ten_newest(spark):
    work = tempfile.mkdtemp(prefix="run-")
    bronze, table, ckpt = (os.path.join(work, d) for d in ("bronze", "table", "ckpt"))
    base = dt.datetime(2024, 3, 1)
    for i in range(12):
        ts = (base + dt.timedelta(minutes=15 * i)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        _land(bronze, f"x{i}.json", _envelope(ts, 100 + i))
    refresh.live_recent(spark, refresh.gold_stream(spark, [bronze]), table, ckpt)
    _land(bronze, "late.json", _envelope("2024-03-02T00:00:00+00:00", 1))
    refresh.live_recent(spark, refresh.gold_stream(spark, [bronze]), table, ckpt)
    got = refresh.read_recent(spark, table).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert got[0]["bitcoin_price"] == 1.0 and got[1]["bitcoin_price"] == 111.0
    _land(bronze, "later.json", _envelope("2024-03-03T00:00:00+00:00", 2))
    refresh.live_recent(spark, refresh.gold_stream(spark, [bronze]), table, ckpt)
    got = refresh.read_recent(spark, table).orderBy("rank").collect()
    assert [r["bitcoin_price"] for r in got[:3]] == [2.0, 1.0, 111.0] and len(got) == 10
    assert spark.read.parquet(table).count() == 20


def test_ingest_stream_lands_each_poll_once(spark):
    work = tempfile.mkdtemp(prefix="run-")
    inbox, landing, ckpt = (os.path.join(work, d) for d in ("inbox", "landing", "ckpt"))
    schema = "poll_id bigint, feed string, fetched_at timestamp, status_code int, content_type string, body string"
    # Made-up captured responses for the test.
    body = '{"bitcoin": {"usd": 1, "usd_24h_vol": 2}}'
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    first = [(1, "f", t, 200, "json", body), (2, "f", t, 429, "json", '{"error": "rate"}'), (3, "f", t, 200, "html", "<html>")]
    later = [(1, "f", t, 200, "json", body), (4, "f", None, 200, "json", body)]
    spark.createDataFrame(first, schema).write.mode("append").parquet(inbox)
    refresh.ingest_stream(spark, inbox, landing, ckpt)
    spark.createDataFrame(later, schema).write.mode("append").parquet(inbox)
    refresh.ingest_stream(spark, inbox, landing, ckpt)
    landed = spark.read.schema("poll_id bigint, object_key string, ingestion_timestamp string").json(landing)
    rows = sorted(landed.collect(), key=lambda r: r["poll_id"])
    assert [r["poll_id"] for r in rows] == [1, 4]
    assert rows[0]["ingestion_timestamp"] == "2024-03-01T10:00:00+00:00"
    assert rows[1]["ingestion_timestamp"] is None and rows[1]["object_key"].startswith("market_data/prices_")
    envelopes = read_bronze(spark, landing)
    assert envelopes.where(F.col("raw_payload")["bitcoin"]["usd"] == 1.0).count() == 2
