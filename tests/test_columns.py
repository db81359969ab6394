"""Column functions: parsing rules, time rendering and display labels, on rows built here.

All bodies, envelopes and values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.json import is_json_object, parse_envelope, parse_quotes
from tidemark.functions.time import iso_timestamp, parse_exact_time, timestamp_label, utc_date


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "body,ok",
    [
        ('{"bitcoin": {"usd": 1}}', True),
        ("  {\n \"a\" : {} }\n", True),
        ("{}", True),
        ('{"bitcoin": {"usd": 1', False),
        ('{"a": 1} trailing', False),
        ('{"a": 1}, {"b": 2}', False),
        ("<!doctype html><html></html>", False),
        ("", False),
        ("[1, 2]", False),
        ('"text"', False),
        (None, False),
    ],
)
def test_is_json_object(spark, body, ok):
    assert _one(spark, body, "v string", is_json_object) is ok


def test_quote_leaves_keep_only_json_numbers(spark):
    body = (
        '{"bitcoin": {"usd": 64000, "usd_24h_vol": 2.5E10, "usd_market_cap": 1},'
        ' "ethereum": {"usd": "3000", "usd_24h_vol": true},'
        ' "solana": {"usd": "NaN", "usd_24h_vol": []}, "empty": {}, "Bitcoin": {"usd": null}}'
    )
    q = _one(spark, body, "v string", parse_quotes)
    assert q["bitcoin"]["usd"] == 64000.0 and q["bitcoin"]["usd_24h_vol"] == 2.5e10
    assert q["ethereum"]["usd"] is None and q["ethereum"]["usd_24h_vol"] is None
    assert q["solana"]["usd"] is None and q["solana"]["usd_24h_vol"] is None
    assert q["empty"]["usd"] is None and q["Bitcoin"]["usd"] is None


def test_entry_that_is_not_an_object_only_nulls_that_entry(spark):
    q = _one(spark, '{"bitcoin": {"usd": 1.5}, "odd": 5, "list": [1]}', "v string", parse_quotes)
    assert q["bitcoin"]["usd"] == 1.5
    assert q["odd"] is None and q["list"] is None


def test_malformed_envelope_gives_all_null_fields(spark):
    env = _one(spark, '{"source": "s", "ingestion_timestamp": "2025-', "v string", parse_envelope)
    assert env["source"] is None and env["ingestion_timestamp"] is None and env["raw_payload"] is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T01:00:00+02:00", dt.datetime(2023, 12, 31, 23, 0, 0)),
        ("2024-03-01T23:30:00.923456+00:00", dt.datetime(2024, 3, 1, 23, 30, 0, 923456)),
        ("2024-03-01T23:30:00Z", dt.datetime(2024, 3, 1, 23, 30, 0)),
        ("2024-03-01T05:30:00.5+05:30", dt.datetime(2024, 3, 1, 0, 0, 0, 500000)),
        ("2024-13-01T00:00:00+00:00", None),
        ("2024-01-01T25:00:00+00:00", None),
        ("2024-01-01 01:00:00", None),
        ("bad", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_exact_time(spark, text, expected):
    assert _one(spark, text, "v string", parse_exact_time) == expected


def test_iso_timestamp_and_labels(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 23, 30, 0, 923456),), (dt.datetime(2024, 3, 1, 23, 45, 0),), (None,)], "v timestamp"
    )
    got = df.select(iso_timestamp("v").alias("iso"), timestamp_label("v").alias("label"), utc_date("v").alias("d")).collect()
    assert got[0]["iso"] == "2024-03-01T23:30:00.923456+00:00" and got[0]["label"] == "2024-03-01 23:30:00"
    assert got[1]["iso"] == "2024-03-01T23:45:00+00:00" and got[1]["d"] == dt.date(2024, 3, 1)
    assert got[2]["iso"] is None and got[2]["label"] is None


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1709336400000000,)], "v long").select(F.timestamp_micros("v").alias("t"))
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Formatter boundaries: value, price label, volume label.
BOUNDARIES = [
    (0.125, "$0.12", "$0.12"),
    (2.675, "$2.67", "$2.67"),
    (999.999, "$1,000.00", "$1000.00"),
    (1000.0, "$1,000.00", "$1.00K"),
    (999999.999, "$1,000,000.00", "$1000.00K"),
    (1000000.0, "$1,000,000.00", "$1.00M"),
    (999999999.0, "$999,999,999.00", "$1000.00M"),
    (1500000000000.0, "$1,500,000,000,000.00", "$1500.00B"),
    (-5000000000.0, "$-5,000,000,000.00", "$-5000000000.00"),
    (2502.5, "$2,502.50", "$2.50K"),
]
