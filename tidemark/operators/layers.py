"""Bronze -> Silver -> Gold transforms.  They do no I/O, so batch and streaming share them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import parse_exact_time, utc_date
from tidemark.schemas import DEFAULT_ASSETS, TOTAL_VOLUME, measure_cols, price_col, vol_col


def flatten_quotes(quotes_col: str, assets: Sequence[str] = DEFAULT_ASSETS) -> list:
    """``a_price`` / ``a_vol`` columns read from a quote map, asset by asset."""
    out = []
    for a in assets:
        quote = F.try_element_at(F.col(quotes_col), F.lit(a))
        out.append(quote.getField("usd").alias(price_col(a)))
        out.append(quote.getField("usd_24h_vol").alias(vol_col(a)))
    return out


def to_silver(bronze: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Flat Silver rows: time text, source, and each tracked asset's price and volume.

    An asset absent from the payload gives NULLs; other assets are dropped.  No
    row is filtered or deduplicated.
    """
    return bronze.select("ingestion_timestamp", "source", *flatten_quotes("raw_payload", assets))


def total_volume(assets: Sequence[str] = DEFAULT_ASSETS):
    """Sum of the asset volumes, added left to right; NULL if any is NULL."""
    total = F.col(vol_col(assets[0]))
    for a in assets[1:]:
        total = total + F.col(vol_col(a))
    return total


def to_gold(silver: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS) -> DataFrame:
    """Gold rows: UTC instant, its UTC date, the measures and the total volume."""
    exact_time = parse_exact_time(F.col("ingestion_timestamp"))
    return silver.select(
        exact_time.alias("exact_time"),
        *measure_cols(assets),
    ).select(
        "exact_time",
        utc_date(F.col("exact_time")).alias("date_jour"),
        *measure_cols(assets),
        total_volume(assets).alias(TOTAL_VOLUME),
    )
