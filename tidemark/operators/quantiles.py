"""Price percentiles over any range of days, from one stored sketch per asset and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date

#: Size of a sketch; the rank of an answer is off by about 0.25 percentage points, and merging adds nothing.
SKETCH_SIZE = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_price_sketches(quotes: DataFrame) -> DataFrame:
    """Per asset and UTC date the number of prices and a KLL sketch of them."""
    priced = quotes.where("price IS NOT NULL").groupBy("asset", utc_date("exact_time").alias("date_jour"))
    return priced.agg(F.count("*").alias("n_prices"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))


def price_quantiles(sketches: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Number of prices and their 5th, 50th and 95th percentile per asset over a range of days, both ends included.

    Only the stored sketches are read.  Each answer is one of the asset's prices.
    """
    if first_day is not None:
        sketches = sketches.where(F.col("date_jour") >= F.lit(first_day))
    if last_day is not None:
        sketches = sketches.where(F.col("date_jour") <= F.lit(last_day))
    merged = sketches.groupBy("asset").agg(F.sum("n_prices").alias("n_prices"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    answers = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select("asset", "n_prices", *answers)
