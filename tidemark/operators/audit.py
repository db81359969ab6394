"""Checks of what the feeds bring: odd prices, payload fields, feeds that repeat each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import parse_quotes
from tidemark.functions.time import utc_date
from tidemark.operators.history import SCHEDULE_MINUTES, served_slots
from tidemark.operators.ingest import accepted, distinct_polls
from tidemark.operators.series import numbered

#: Consecutive prices whose windows one task works out.
BLOCK = 10_000


def price_outliers(responses: DataFrame, neighbours: int = 5, factor: float = 10.0) -> DataFrame:
    """Prices further from their window's median than ``factor`` times the window's median deviation.

    An asset's prices of all feeds are ordered by capture time and poll.  A
    window is a price with up to ``neighbours`` prices on either side.  The ordered
    prices are cut into blocks, and the few at a block's edges are copied into the
    next one, so no task holds an asset's history.
    """
    polls = responses.where("status_code = 200 AND fetched_at IS NOT NULL")
    polls = polls.select("poll_id", "feed", "fetched_at", parse_quotes("body").alias("quotes")).where("quotes IS NOT NULL")
    quotes = distinct_polls(polls).select("poll_id", "feed", "fetched_at", F.explode("quotes").alias("asset", "quote"))
    prices = quotes.select("poll_id", "feed", "fetched_at", "asset", F.col("quote.usd").alias("price")).where("price IS NOT NULL")

    placed = numbered(prices, [F.col(c) for c in ("asset", "fetched_at", "poll_id")])
    block = lambda shift: F.floor((F.col("pos") + shift) / BLOCK)
    blocks = F.array_distinct(F.array(block(-neighbours), block(0), block(neighbours)))
    placed = placed.withColumn("own", block(0)).withColumn("block", F.explode(blocks))
    window = Window.partitionBy("asset", "block").orderBy("pos").rowsBetween(-neighbours, neighbours)
    judged = placed.withColumn("near", F.collect_list("price").over(window)).where("own = block").withColumn("median", _median(F.col("near")))
    judged = judged.withColumn("deviation", _median(F.transform("near", lambda x: F.abs(x - F.col("median")))))
    odd = judged.where(F.abs(F.col("price") - F.col("median")) > factor * F.col("deviation"))
    return odd.select("poll_id", "feed", "fetched_at", "asset", "price", "median", "deviation")


def _median(values: Column) -> Column:
    """The middle value, or the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    lower = F.element_at(ordered, F.floor((size + 1) / 2).cast("int"))
    return (lower + F.element_at(ordered, F.floor(size / 2).cast("int") + 1)) / 2


def _json_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    named = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
    return named.when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")


def payload_schemas(responses: DataFrame) -> DataFrame:
    """Per feed and day, which assets and fields its payloads hold, and their JSON types.

    Rows with a null ``field`` tell the type of the asset's own value.
    ``n_responses`` counts the day's responses that hold the entry, ``first_day``
    is the earliest day on which the feed has it.
    """
    values = T.MapType(T.StringType(), T.VariantType())
    entry = lambda asset, field, value: F.struct(asset.alias("asset"), field.alias("field"), _json_type(value).alias("json_type"))
    no_field = F.lit(None).cast("string")

    def of_asset(asset: Column) -> Column:
        key, value = asset["key"], asset["value"]
        fields = F.map_entries(F.when(_json_type(value) == "object", value).cast(values))
        inside = F.transform(fields, lambda field: entry(key, field["key"], field["value"]))
        return F.concat(F.array(entry(key, no_field, value)), F.coalesce(inside, F.array().cast(_ENTRIES)))

    body = F.try_parse_json("body").cast(values)
    entries = F.flatten(F.transform(F.map_entries(body), of_asset))
    # Entries take several times the room of the body, so they are listed after the shuffle.
    polls = distinct_polls(accepted(responses).select("poll_id", "feed", utc_date("fetched_at").alias("date_jour"), "body"))
    held = polls.select("feed", "date_jour", F.inline(entries))
    held = held.groupBy("feed", "date_jour", "asset", "field", "json_type").agg(F.count("*").alias("n_responses"))
    return held.withColumn("first_day", F.min("date_jour").over(Window.partitionBy("feed", "asset", "field", "json_type")))


_ENTRIES = "array<struct<asset: string, field: string, json_type: string>>"


def feed_overlap(responses: DataFrame, minutes: int = SCHEDULE_MINUTES) -> DataFrame:
    """For every two feeds, how many schedule slots each served and how many both did.

    Responses are reduced to one row per feed and slot first; a slot then meets
    as many rows as there are feeds.
    """
    served = served_slots(responses, minutes)
    feeds = served.groupBy("feed").agg(F.count("*").alias("n"))
    a, b = (served.select(F.col("feed").alias(name), "slot") for name in ("feed_a", "feed_b"))
    both = a.join(b, "slot").where("feed_a < feed_b").groupBy("feed_a", "feed_b").agg(F.count("*").alias("n_both"))
    first, second = (feeds.select(F.col("feed").alias(f"feed_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    # The result itself has a row for every pair of feeds.
    pairs = first.join(second, F.col("feed_a") < F.col("feed_b")).join(both, ["feed_a", "feed_b"], "left")
    return pairs.select("feed_a", "feed_b", "n_a", "n_b", F.coalesce("n_both", F.lit(0)).cast("long").alias("n_both"))
