"""Views over the whole history: every asset's quotes, day summaries, trailing change, missed polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import parse_envelope
from tidemark.functions.time import parse_exact_time, utc_date
from tidemark.operators.ingest import accepted
from tidemark.operators.kpis import change_pct
from tidemark.operators.series import price_points
from tidemark.schemas import DEFAULT_ASSETS

SCHEDULE_MINUTES = 15


def bronze_records(objects: DataFrame) -> DataFrame:
    """Records of stored Bronze files: one row per line that holds more than white space.

    Only a line feed ends a line.  Columns: ``object_key``, ``record`` (text
    unchanged), ``exact_time`` (NULL if the record is no JSON object or has no
    valid time), ``source`` and ``raw_payload``.
    """
    files = objects.where(F.col("object_key").endswith(".json"))
    lines = files.select("object_key", F.explode(F.split("content", "\n")).alias("record"))
    lines = lines.where(F.col("record").rlike(r"\S"))
    parsed = lines.select("object_key", "record", parse_envelope("record").alias("e"))
    return parsed.select(
        "object_key", "record", parse_exact_time(F.col("e.ingestion_timestamp")).alias("exact_time"), "e.source", "e.raw_payload"
    )


def distinct_quotes(records: DataFrame) -> DataFrame:
    """Every asset's quotes of the timed records; equal quotes, as retried uploads leave them, count once."""
    payload = F.when(F.col("exact_time").isNotNull(), F.col("raw_payload"))
    quotes = records.select("exact_time", "source", F.explode(payload).alias("asset", "quote"))
    return quotes.select(
        "exact_time", "source", "asset", F.col("quote.usd").alias("price"), F.col("quote.usd_24h_vol").alias("vol")
    ).distinct()


def day_figures(quotes: DataFrame) -> DataFrame:
    """Per asset and UTC date: quotes, maximum price, latest price and volume."""
    days = quotes.groupBy(utc_date("exact_time").alias("date_jour"), "asset").agg(
        F.count("*").alias("n_quotes"),
        F.max("price").alias("max_price"),
        F.max(F.struct("exact_time", "price", "vol")).alias("latest"),
    )
    latest = [F.col("latest.price").alias("latest_price"), F.col("latest.vol").alias("latest_vol")]
    return days.select("date_jour", "asset", "n_quotes", "max_price", *latest)


def with_day_change(days: DataFrame) -> DataFrame:
    """Add the latest price's change against the asset's nearest earlier date."""
    previous = F.lag("latest_price").over(Window.partitionBy("asset").orderBy("date_jour"))
    return days.withColumn("change_pct", change_pct(previous, F.col("latest_price")))


def daily_summary(quotes: DataFrame) -> DataFrame:
    """Day figures of every asset with the change since the day before.

    Days are aggregated before the window, which then sees one row per asset and day.
    """
    return with_day_change(day_figures(quotes))


def trailing_change(gold: DataFrame, assets: Sequence[str] = DEFAULT_ASSETS, hours: int = 24) -> DataFrame:
    """Each price's percent change against the asset's latest price at least ``hours`` older.

    Every price appears twice: at its own time, and ``hours`` later, when it
    starts to serve as a base.  A window over one asset and hour finds the
    latest base; where that hour has none yet, it comes from the hours before,
    of which only one row each is kept.  So no task holds an asset's history.
    """
    prices = price_points(gold, assets).where("exact_time IS NOT NULL AND price IS NOT NULL")
    itself = F.struct("exact_time", "price")
    later = F.timestamp_add("HOUR", F.lit(hours), F.col("exact_time"))
    events = F.array(
        F.struct(F.col("exact_time").alias("at"), F.lit(1).alias("kind"), itself.alias("quote")),
        F.struct(later.alias("at"), F.lit(0).alias("kind"), itself.alias("quote")),
    )
    events = prices.select("asset", F.inline(events)).withColumn("hour", F.date_trunc("hour", "at"))
    base = F.when(F.col("kind") == 0, F.col("quote"))

    by_hour = Window.partitionBy("asset").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("asset", "hour").agg(F.max(base).alias("base"))
    carried = carried.select("asset", "hour", F.last("base", ignorenulls=True).over(by_hour).alias("carried"))
    so_far = Window.partitionBy("asset", "hour").orderBy("at", "kind", "quote").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("own", F.last(base, ignorenulls=True).over(so_far)).where("kind = 1")
    found = found.join(carried, ["asset", "hour"]).withColumn("base", F.coalesce("own", "carried"))
    return found.select(
        F.col("quote.exact_time").alias("exact_time"),
        "asset",
        F.col("quote.price").alias("price"),
        F.col("base.exact_time").alias("base_time"),
        F.col("base.price").alias("base_price"),
        change_pct(F.col("base.price"), F.col("quote.price")).alias("change_pct"),
    )


def served_slots(responses: DataFrame, minutes: int = SCHEDULE_MINUTES) -> DataFrame:
    """Each feed's schedule slots with an accepted response, once each, by start in microseconds."""
    micros = F.unix_micros("fetched_at")
    slot = micros - F.pmod(micros, F.lit(minutes * 60_000_000))
    return accepted(responses).where("fetched_at IS NOT NULL").select("feed", slot.alias("slot")).distinct()


def missed_runs(responses: DataFrame, minutes: int = SCHEDULE_MINUTES) -> DataFrame:
    """Per feed, the stretches of schedule slots without an accepted response, between two served slots.

    Responses are reduced to distinct slots first, so the window sees at most
    one row per feed and slot.
    """
    width, served = F.lit(minutes * 60_000_000), served_slots(responses, minutes)
    gaps = served.withColumn("before", F.lag("slot").over(Window.partitionBy("feed").orderBy("slot")))
    gaps = gaps.where(F.col("slot") - F.col("before") > width)
    start: Column = F.timestamp_micros(F.col("before") + width)
    end: Column = F.timestamp_micros(F.col("slot") - width)
    missed = F.round((F.col("slot") - F.col("before")) / width).cast("long") - 1
    return gaps.select("feed", start.alias("first_missed"), end.alias("last_missed"), missed.alias("n_missed"))


def asset_correlation(days: DataFrame) -> DataFrame:
    """Pearson correlation of the daily returns of every two assets over all dates that have both.

    ``days`` has ``asset``, ``date_jour`` and ``latest_price``.  A return needs a
    price on the calendar day before.  Pairs with fewer than two common dates are
    left out; the correlation is null where one asset's return never changes.
    """
    by_asset = Window.partitionBy("asset").orderBy("date_jour")
    before = F.when(F.lag("date_jour").over(by_asset) == F.date_sub("date_jour", 1), F.lag("latest_price").over(by_asset))
    change = F.col("latest_price") / F.when(before != 0, before) - 1
    returns = days.select("asset", "date_jour", change.alias("change")).where("change IS NOT NULL")
    a, b = (returns.select("date_jour", F.col("asset").alias(f"asset_{x}"), F.col("change").alias(x)) for x in "ab")
    pairs = a.join(b, "date_jour").where("asset_a < asset_b").groupBy("asset_a", "asset_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    correlation = F.when(varied, F.covar_pop("a", "b") / F.nullif(spread, F.lit(0.0)))
    found = pairs.agg(F.count("*").alias("n_days"), correlation.alias("correlation")).where("n_days > 1")
    # Rounding may lead just beyond the ends.
    bounded = F.when(F.abs("correlation") > 1, F.signum("correlation")).otherwise(F.col("correlation"))
    return found.withColumn("correlation", bounded)
