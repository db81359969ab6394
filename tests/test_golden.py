"""Three hand-written envelopes through every layer, and edge cases of the figures."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import kpis, series
from tidemark.operators.layers import to_gold, to_silver
from tidemark.schemas import GOLD
from tidemark.sources.bronze import bronze_from_objects, corrupt_objects
from tidemark.sources.parquet import union_snapshots

# Made-up envelopes: they cross midnight, have whole-number prices, a time
# without a fraction and an absent asset.
ENVELOPES = [
    '{"source": "fixture", "ingestion_timestamp": "2024-03-01T23:30:00.923456+00:00", "raw_payload": {"bitcoin": {"usd": 64000, "usd_24h_vol": 25000000000.5}, "ethereum": {"usd": 3200.5, "usd_24h_vol": 12000000000.25}, "solana": {"usd": 150.25, "usd_24h_vol": 2000000000.0}}}',
    '{"source": "fixture", "ingestion_timestamp": "2024-03-01T23:45:00+00:00", "raw_payload": {"bitcoin": {"usd": 65000, "usd_24h_vol": 999999999.0}, "ethereum": {"usd": 3100.0, "usd_24h_vol": 1500000.0}}}',
    '{"source": "fixture", "ingestion_timestamp": "2024-03-02T00:00:00.000001+00:00", "raw_payload": {"bitcoin": {"usd": 64800, "usd_24h_vol": 26000000000.0}, "ethereum": {"usd": 3040.475, "usd_24h_vol": 999.5}, "solana": {"usd": 149.0, "usd_24h_vol": 1500.0}}}',
]


def _objects(spark, contents, keys=None):
    keys = keys or [f"market_data/f/c/prices_{i}.json" for i in range(len(contents))]
    rows = [(k, dt.datetime(2024, 3, 2), c) for k, c in zip(keys, contents)]
    return spark.createDataFrame(rows, "object_key string, last_modified timestamp, content string")


@pytest.fixture
def golden(spark):
    return to_gold(to_silver(bronze_from_objects(_objects(spark, ENVELOPES))))


def test_golden_rows(golden):
    rows = {r["exact_time"]: r for r in golden.collect()}
    last = rows[dt.datetime(2024, 3, 2, 0, 0, 0, 1)]
    assert last["date_jour"] == dt.date(2024, 3, 2) and last["total_market_volume_top3"] == 26000002499.5
    mid = rows[dt.datetime(2024, 3, 1, 23, 45)]
    assert mid["date_jour"] == dt.date(2024, 3, 1) and mid["total_market_volume_top3"] is None
    first = rows[dt.datetime(2024, 3, 1, 23, 30, 0, 923456)]
    assert first["total_market_volume_top3"] == 39000000000.75 and first["bitcoin_price"] == 64000.0


def test_golden_kpis(golden):
    got = {r["asset"]: r for r in kpis.market_kpis(golden).collect()}
    assert got["bitcoin"]["price_label"] == "$64,800.00" and got["bitcoin"]["change_label"] == "▲ 1.25%"
    assert got["bitcoin"]["vol_label"] == "$26.00B"
    assert got["ethereum"]["price_label"] == "$3,040.47" and got["ethereum"]["change_label"] == "▼ 5.00%"
    assert got["ethereum"]["vol_label"] == "$999.50"
    assert got["solana"]["price_label"] == "$149.00" and got["solana"]["change_label"] == "▼ 0.83%"
    assert got["solana"]["vol_label"] == "$1.50K"
    assert all(r["n_snapshots"] == 3 for r in got.values())


def test_golden_ranges_and_report(golden):
    ranges = {r["asset"]: r for r in kpis.price_extremes(golden).collect()}
    assert ranges["bitcoin"]["max_price"] == 65000.0
    assert math.isclose(ranges["bitcoin"]["range_min"], 63872.0) and math.isclose(ranges["bitcoin"]["range_max"], 65130.0)
    assert math.isclose(ranges["ethereum"]["range_min"], 3034.39405)
    assert math.isclose(ranges["solana"]["range_max"], 150.5505)
    report = series.recent_snapshots_report(golden).orderBy("rank").collect()
    assert [r["time_label"] for r in report] == ["2024-03-02 00:00:00", "2024-03-01 23:45:00", "2024-03-01 23:30:00"]
    assert [r["bitcoin_pct_of_max"] for r in report] == ["99.7", "100.0", "98.5"]
    assert [r["ethereum_pct_of_max"] for r in report] == ["95.0", "96.9", "100.0"]


def test_bad_content_edge_cases(spark):
    contents = [
        ENVELOPES[0],
        '{"source": "x", "ingestion_timestamp": "2024-03-01T23:',  # truncated
        "",  # empty: no row
        '{"source": "x", "ingestion_timestamp": "bad", "raw_payload": {"bitcoin": {"usd": "oops", "usd_24h_vol": 5}}}',
        '{"source": "x", "ingestion_timestamp": "2024-01-01T01:00:00+02:00", "raw_payload": {}}',
        ENVELOPES[1],
    ]
    keys = [f"k/{i}.json" for i in range(len(contents) - 1)] + ["k/5.json.tmp"]
    objects = _objects(spark, contents, keys)
    gold = to_gold(to_silver(bronze_from_objects(objects)))
    rows = gold.collect()
    assert len(rows) == 4
    by_vol = {r["bitcoin_vol"]: r for r in rows}
    assert by_vol[5.0]["exact_time"] is None and by_vol[5.0]["bitcoin_price"] is None
    offset = [r for r in rows if r["exact_time"] == dt.datetime(2023, 12, 31, 23)]
    assert offset and offset[0]["date_jour"] == dt.date(2023, 12, 31)
    assert [r["object_key"] for r in corrupt_objects(objects).collect()] == ["k/1.json"]
    stats = kpis.kpi_values(gold).collect()
    assert all(r["n_snapshots"] == 4 for r in stats)
    latest = kpis.latest_snapshot(gold).first()
    assert latest["exact_time"] == dt.datetime(2024, 3, 1, 23, 30, 0, 923456)


def _gold_rows(spark, rows):
    return spark.createDataFrame(rows, GOLD)


def test_ties_null_price_and_zero_first(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (t, dt.date(2024, 1, 1), 0.0, 1.0, 10.0, 1.0, None, None, None),
        (t + dt.timedelta(hours=1), dt.date(2024, 1, 1), 5.0, 1.0, None, 1.0, 1.0, 1.0, 3.0),
        (t + dt.timedelta(hours=1), dt.date(2024, 1, 1), 5.0, 2.0, None, 1.0, 1.0, 1.0, 4.0),
        (None, None, 99.0, 9.0, 99.0, 9.0, 99.0, 9.0, 27.0),
    ]
    gold = _gold_rows(spark, rows)
    got = {r["asset"]: r for r in kpis.kpi_values(gold).collect()}
    # First bitcoin price is 0: change 0.  Latest is the tie with the larger volume.
    assert got["bitcoin"]["change_pct"] == 0.0 and got["bitcoin"]["latest_vol"] == 2.0
    # NULL price in the latest row stays NULL; change is NULL.
    assert got["ethereum"]["latest_price"] is None and got["ethereum"]["change_pct"] is None
    assert got["solana"]["first_price"] is None
    assert all(r["n_snapshots"] == 4 for r in got.values())
    same = {r["asset"]: r for r in kpis.kpi_values(gold.repartition(3)).collect()}
    assert same == got
    pct = series.price_pct_of_max(gold).where(F.col("asset") == "bitcoin").collect()
    assert sorted(-1 if r["pct_of_max"] is None else r["pct_of_max"] for r in pct) == [0.0, 5.0 / 99.0 * 100, 5.0 / 99.0 * 100, 100.0]


def test_empty_and_single_row_gold(spark):
    empty = _gold_rows(spark, [])
    assert kpis.market_kpis(empty).count() == 0
    assert kpis.latest_snapshot(empty).count() == 0
    one = _gold_rows(spark, [(dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 3.0)])
    assert series.price_history(one).count() == 0 and series.volume_comparison(one).count() == 0
    assert {r["change_pct"] for r in kpis.kpi_values(one).collect()} == {0.0}


def test_union_widens_and_fills(spark):
    legacy = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), 45000, 1.0, 2600, 2.0)],
        "exact_time timestamp, date_jour date, bitcoin_price bigint, bitcoin_vol double, ethereum_price bigint, ethereum_vol double",
    )
    gold = _gold_rows(spark, [(dt.datetime(2024, 1, 2), dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 3.0)])
    out = union_snapshots(legacy, gold, legacy)
    assert out.schema == GOLD
    rows = out.collect()
    assert len(rows) == 3 and rows[0]["bitcoin_price"] == 45000.0 and rows[0]["solana_price"] is None


def test_missing_column_defaults(spark):
    legacy = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), 100, 1.0), (dt.datetime(2024, 1, 2), None, 2.0)],
        "exact_time timestamp, bitcoin_price bigint, bitcoin_vol double",
    )
    got = {r["asset"]: r for r in kpis.missing_column_defaults(legacy).collect()}
    assert got["bitcoin"]["latest_price"] is None and got["bitcoin"]["first_price"] == 100.0
    assert got["bitcoin"]["max_price"] == 100.0 and got["bitcoin"]["latest_vol"] == 2.0
    assert (got["ethereum"]["latest_price"], got["ethereum"]["latest_vol"], got["ethereum"]["first_price"], got["ethereum"]["max_price"]) == (0.0, 0.0, 0.0, 1.0)


def test_time_ordered_series_positions(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(t + dt.timedelta(minutes=(i * 37) % 101), None, float(i), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for i in range(60)]
    rows += [(None, None, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)] * 3
    gold = _gold_rows(spark, rows).repartition(5)
    out = series.time_ordered_series(gold).orderBy("pos").collect()
    assert [r["pos"] for r in out] == list(range(1, 64))
    times = [r["exact_time"] for r in out]
    assert all(a <= b for a, b in zip(times[:60], times[1:60])) and times[60:] == [None] * 3
