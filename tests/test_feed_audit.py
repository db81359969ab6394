"""Figures over captured responses against plain Python on the small and odd tables."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.operators import audit
from tidemark.schemas import RESPONSES
from tidemark.streaming import feeds

QUARTER = 900


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def polls(spark, tables):
    """Accepted responses, one per poll: {poll_id: (feed, fetched_at, body as parsed JSON)}."""
    found = {}
    for r in jobs.responses(spark, tables).where("status_code = 200").collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            found[r.poll_id] = (r.feed, r.fetched_at and r.fetched_at.replace(tzinfo=dt.timezone.utc), body)
    return found


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


@pytest.mark.parametrize("block", [audit.BLOCK, 13])
def test_price_outliers(spark, tables, polls, monkeypatch, block):
    monkeypatch.setattr(audit, "BLOCK", block)
    prices = defaultdict(list)
    for poll, (_, at, body) in polls.items():
        for asset, quote in body.items():
            if at and isinstance(quote, dict) and is_number(quote.get("usd")):
                prices[asset].append((at, poll, float(quote["usd"])))
    wanted = set()
    for asset, own in prices.items():
        own.sort()
        for i, (_, poll, price) in enumerate(own):
            near = [p for _, _, p in own[max(0, i - 5) : i + 6]]
            middle = median(near)
            deviation = median(abs(p - middle) for p in near)
            if abs(price - middle) > 10 * deviation:
                wanted.add((poll, asset, price, middle, deviation))
    found = jobs.price_outliers(spark, tables).collect()
    assert {(r.poll_id, r.asset, r.price, r.median, r.deviation) for r in found} == wanted
    assert len(found) == len(wanted) > 0 and all(r.feed == polls[r.poll_id][0] for r in found)


def test_payload_schemas(spark, tables, polls):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    kind = lambda value: names.get(type(value), "number")
    counts, days = Counter(), defaultdict(set)
    for feed, at, body in polls.values():
        entries = [(asset, None, kind(value)) for asset, value in body.items()]
        entries += [(asset, field, kind(x)) for asset, value in body.items() if isinstance(value, dict) for field, x in value.items()]
        for entry in entries:
            counts[(feed, at and at.date(), *entry)] += 1
            days[(feed, *entry)].add(at and at.date())
    wanted = {(*key, n, min((d for d in days[(key[0], *key[2:])] if d), default=None)) for key, n in counts.items()}
    assert {tuple(r) for r in jobs.payload_schemas(spark, tables).collect()} == wanted


def test_feed_overlap(spark, tables, polls):
    slots = defaultdict(set)
    for feed, at, _ in polls.values():
        if at:
            slots[feed].add(int(at.timestamp() // QUARTER))
    wanted = {(a, b, len(slots[a]), len(slots[b]), len(slots[a] & slots[b])) for a, b in combinations(sorted(slots), 2)}
    assert {tuple(r) for r in jobs.feed_overlap(spark, tables).collect()} == wanted


def test_watched_feeds_turn_stale_and_recover(spark):
    work = tempfile.mkdtemp(prefix="run-")
    inbox, table, checkpoint = (os.path.join(work, d) for d in ("inbox", "table", "checkpoint"))
    noon = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)

    def arrive(*rows):
        rows = [(i, feed, None if at is None else noon + dt.timedelta(minutes=at), status, None, "{}") for i, (feed, at, status) in enumerate(rows)]
        spark.createDataFrame(rows, RESPONSES).write.mode("append").parquet(inbox)
        feeds.watch_feeds(spark, inbox, table, checkpoint)
        return {r.feed: (r.last_accepted, r.last_seen) for r in feeds.read_stale_feeds(spark, table).collect()}

    time = lambda at: (noon + dt.timedelta(minutes=at)).replace(tzinfo=None)
    assert arrive(("a", 0, 200), ("b", 0, 200), ("c", 0, 500), ("d", None, 200)) == {"c": (None, time(0)), "d": (None, None)}
    # Exactly 30 minutes is not stale; rejected responses count as seen only.
    assert arrive(("a", 30, 200), ("c", 29, 500)).keys() == {"c", "d"}
    assert arrive(("a", 31, 500), ("c", 20, 200)) == {"b": (time(0), time(0)), "d": (None, None)}
    assert arrive(("b", 5, 200)).keys() == {"d"}
    events = feeds.read_alerts(spark, table).orderBy("batch", "feed").select("feed", "event").collect()
    assert [tuple(r) for r in events] == [("c", "stale"), ("d", "stale"), ("b", "stale"), ("c", "recovered"), ("b", "recovered")]
    assert feeds.read_alerts(spark, table).agg(F.max("at")).first()[0] == time(31)
