"""Inputs at the edges: late files, nearly valid JSON, far-off times, other assets, many poll ids."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tests.test_streaming import _envelope, _land
from tidemark.functions.json import is_json_object, parse_quotes
from tidemark.functions.time import object_key, parse_exact_time, utc_date
from tidemark.operators.ingest import envelopes, rejected
from tidemark.operators.series import hourly_price_bars
from tidemark.plans.medallion import rebuild_gold, rebuild_silver
from tidemark.session import prepare
from tidemark.streaming import refresh


def test_streams_take_files_with_old_dates(spark):
    work = tempfile.mkdtemp(prefix="run-")
    bronze, silver, gold, ckpt, live = (os.path.join(work, d) for d in ("bronze", "silver", "gold", "ckpt", "live"))
    for name, days in (("a.json", 0), ("b.json", 30)):
        _land(bronze, name, _envelope("2024-03-01T10:00:00+00:00", 100 + days))
        then = time.time() - days * 86400
        os.utime(os.path.join(bronze, "market_data", name), (then, then))
        refresh.refresh_streams(spark, [bronze], silver, gold, f"{ckpt}/refresh")
        refresh.live_figures(spark, refresh.gold_stream(spark, [bronze]), live, f"{ckpt}/live")
    assert spark.read.parquet(gold).count() == 2
    assert refresh.read_figures(spark, live).first()["n"] == 2


def test_only_one_complete_object_is_accepted(spark):
    prepare(spark)
    # Bodies made up for the test, some deliberately broken.
    bodies = {
        '{"a": {"usd": 1}}': {"a": 1.0},
        ' {"a": {"usd": 1}, "b": [1, 2]}\n': {"a": 1.0, "b": None},
        '{"a": {"usd": 1}, "a": {"usd": 2}}': {"a": 2.0},
        '{"it\'s": {"usd": 3}}': {"it's": 3.0},
        '{"a": {"usd": 1}}] junk': None,
        '{"a": {"usd": 1}}],[{}': None,
        "{'a': {'usd': 1}}": None,
        '{"a": {"usd": 1}} {}': None,
        '[{"a": {"usd": 1}}]': None,
        '{"a": {"usd": 1}': None,
    }
    rows = [(i, "f", None, 200, None, body) for i, body in enumerate(bodies)]
    polls = spark.createDataFrame(
        rows, "poll_id long, feed string, fetched_at timestamp, status_code int, content_type string, body string"
    )
    found = polls.select("body", is_json_object("body").alias("ok"), parse_quotes("body").alias("quotes")).collect()
    assert {r.body: r.ok for r in found} == {body: wanted is not None for body, wanted in bodies.items()}
    for r in found:
        quotes = r.quotes and {k: v and v.usd for k, v in r.quotes.items()}
        assert quotes == bodies[r.body]
    kept = envelopes(polls).select("poll_id", F.to_json("raw_payload").alias("payload")).collect()
    assert {r.poll_id for r in kept} == {0, 1, 2, 3} and all(r.payload for r in kept)
    assert {r.poll_id: r.reason for r in rejected(polls.unionByName(polls)).collect()} == dict.fromkeys(range(4, 10), "not_json")


def test_time_edges(spark):
    texts = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",), ("2400-12-31T23:59:59.999999Z",)], "t string")
    found = texts.select(utc_date(parse_exact_time("t")).cast("string").alias("d")).collect()
    assert [r.d for r in found] == ["2024-01-01", None, "2400-12-31"]


def test_object_keys_do_not_repeat(spark):
    keys = spark.range(5_000_000, 8_000_000).select(object_key("p", F.lit("2024-01-01").cast("timestamp"), F.col("id")).alias("k"))
    assert keys.distinct().count() == 3_000_000
    assert keys.where(~F.col("k").rlike(r"^p/prices_\d{8}_\d{6}_[0-9a-f]{6}\.json$")).isEmpty()


def test_other_assets_through_rebuild_and_streams(spark):
    work, assets = tempfile.mkdtemp(prefix="run-"), ("bitcoin", "dogecoin")
    bronze, silver, gold, ckpt, live = (os.path.join(work, d) for d in ("bronze", "silver", "gold", "ckpt", "live"))
    _land(bronze, "a.json", _envelope("2024-03-01T10:00:00+00:00", 100).replace("solana", "dogecoin"))
    assert rebuild_silver(spark, bronze, silver, assets).first()["dogecoin_price"] == 3.0
    assert rebuild_gold(spark, silver, gold, assets).first()["dogecoin_price"] == 3.0
    refresh.refresh_streams(spark, [bronze], f"{silver}-s", f"{gold}-s", ckpt, assets=assets)
    assert spark.read.parquet(f"{gold}-s").first()["dogecoin_price"] == 3.0
    refresh.live_recent(spark, refresh.gold_stream(spark, [bronze], assets), live, f"{ckpt}/live", assets=assets)
    assert refresh.read_recent(spark, live, assets).first()["dogecoin_price"] == 3.0


def test_hourly_price_bars(spark):
    rows = [("2024-01-01 10:00:00", 5.0), ("2024-01-01 10:59:59", 7.0), ("2024-01-01 10:59:59", 6.0), ("2024-01-01 11:00:00", 1.0), (None, 9.0), ("2024-01-01 12:00:00", None)]
    gold = spark.createDataFrame(rows, "t string, bitcoin_price double").select(F.col("t").cast("timestamp").alias("exact_time"), "bitcoin_price")
    found = hourly_price_bars(gold, ["bitcoin"]).orderBy("hour_start").collect()
    assert [(r.hour_start.hour, *r[2:]) for r in found] == [(10, 5.0, 7.0, 5.0, 7.0, 3), (11, 1.0, 1.0, 1.0, 1.0, 1)]
