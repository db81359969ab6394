"""Schemas of every layer of the market-snapshot lakehouse.

Bronze holds one JSON envelope per captured quote response, Silver flattens the
tracked assets into price/volume columns, Gold adds a typed time, its UTC date
and the total 24-hour volume.  All measures are doubles; times are UTC instants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# Assets tracked by default, in the column order of Silver and Gold.
DEFAULT_ASSETS: tuple[str, ...] = ("bitcoin", "ethereum", "solana")

# One asset's quote inside a response body.
QUOTE = T.StructType(
    [
        T.StructField("usd", T.DoubleType()),
        T.StructField("usd_24h_vol", T.DoubleType()),
    ]
)

# A parsed response body: asset id -> quote.
QUOTES = T.MapType(T.StringType(), QUOTE)

# A Bronze envelope as read back from the landing zone.
ENVELOPE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("raw_payload", QUOTES),
    ]
)

# Captured HTTP polls of the quote API.
RESPONSES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Stored Bronze objects: one row per object of the landing zone.
OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)


def price_col(asset: str) -> str:
    return f"{asset}_price"


def vol_col(asset: str) -> str:
    return f"{asset}_vol"


def measure_cols(assets: Sequence[str] = DEFAULT_ASSETS) -> list[str]:
    """Measure columns in schema order: price then volume, asset by asset."""
    return [c for a in assets for c in (price_col(a), vol_col(a))]


def silver_schema(assets: Sequence[str] = DEFAULT_ASSETS) -> T.StructType:
    fields = [
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in measure_cols(assets)]
    return T.StructType(fields)


TOTAL_VOLUME = "total_market_volume_top3"


def gold_schema(assets: Sequence[str] = DEFAULT_ASSETS) -> T.StructType:
    fields = [
        T.StructField("exact_time", T.TimestampType()),
        T.StructField("date_jour", T.DateType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in measure_cols(assets)]
    fields.append(T.StructField(TOTAL_VOLUME, T.DoubleType()))
    return T.StructType(fields)


SILVER = silver_schema()
GOLD = gold_schema()
