"""Captured quote responses -> Bronze envelopes.

A response is fit for Bronze when its status is 200 and its body is one complete
JSON object; rows repeating a ``poll_id`` are copies of one response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import is_json_object
from tidemark.functions.time import TAGS, iso_timestamp, object_key

DEFAULT_SOURCE = "quotes-api"
DEFAULT_PREFIX = "market_data"


def is_accepted(status_code: Column, body: Column) -> Column:
    return (status_code == 200) & is_json_object(body)


def accepted(responses: DataFrame) -> DataFrame:
    """Rows fit for Bronze, all columns unchanged; repeated rows stay repeated."""
    return responses.where(is_accepted(F.col("status_code"), F.col("body")))


def distinct_polls(responses: DataFrame) -> DataFrame:
    """One row per ``poll_id``; copies share a poll id, so any copy stands for it.

    Rows are shuffled before copies are removed.  Removing them on both sides of
    the shuffle would first sort all that a task reads, payloads included, and few
    polls have copies.
    """
    return responses.repartition("poll_id").dropDuplicates(["poll_id"])


def rejected(responses: DataFrame) -> DataFrame:
    """One row per poll kept out of Bronze, with the reason.

    ``status`` for a missing or non-200 status, ``no_body`` for an empty body,
    ``not_json`` when the body is not one complete JSON object.
    """
    blank = F.col("body").isNull() | (F.trim(F.col("body"), F.lit(" \t\r\n")) == "")
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("status"))
        .when(blank, F.lit("no_body"))
        .when(~is_json_object(F.col("body")), F.lit("not_json"))
    )
    judged = responses.select("poll_id", "feed", "status_code", reason.alias("reason"))
    return distinct_polls(judged.where(F.col("reason").isNotNull()))


def envelopes(
    responses: DataFrame,
    source: str = DEFAULT_SOURCE,
    prefix: str = DEFAULT_PREFIX,
    dedupe: bool = True,
) -> DataFrame:
    """Accepted polls wrapped as Bronze envelopes, one row per poll.

    Columns: ``poll_id``, ``object_key``, ``source``, ``ingestion_timestamp``
    (ISO-8601 UTC text), ``raw_payload`` (VARIANT holding the untouched body).
    The key uses the capture second; the run time stands in when it is missing,
    moved on by a second whenever the poll ids have used up all tags.
    """
    polls = accepted(responses)
    if dedupe:
        polls = distinct_polls(polls)
    later = F.timestamp_add("SECOND", F.floor(F.col("poll_id") / TAGS).cast("int"), F.current_timestamp())
    stamp = F.coalesce(F.col("fetched_at"), later)
    return polls.select(
        "poll_id",
        object_key(prefix, stamp, F.col("poll_id")).alias("object_key"),
        F.lit(source).alias("source"),
        iso_timestamp(F.col("fetched_at")).alias("ingestion_timestamp"),
        F.try_parse_json(F.col("body")).alias("raw_payload"),
    )
