"""Time column functions: ISO-8601 text in and out, UTC dates and labels.

Text rendering uses the session time zone, which ``tidemark.session.prepare``
pins to UTC; parsing and dates do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an optional fraction of up to six digits and a
# mandatory offset (+hh:mm, -hh:mm or Z).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000

# Different six-digit tags of object names.
TAGS = 1 << 24


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_exact_time(text: Column | str) -> Column:
    """ISO-8601 text with an offset -> UTC instant; NULL for anything else, never an error."""
    text = _as_column(text)
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_as_column(ts))
    # The day's start is an exact multiple, so rounding repairs the division of far-off instants.
    start = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = F.round(start / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_timestamp(ts: Column | str) -> Column:
    """Instant -> ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``; a zero fraction is left out."""
    text = F.date_format(_as_column(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.regexp_replace(text, r"\.000000\+", "+")


def timestamp_label(ts: Column | str) -> Column:
    """Instant -> ``yyyy-MM-dd HH:mm:ss`` with the fraction cut off (not rounded)."""
    return F.date_format(_as_column(ts), "yyyy-MM-dd HH:mm:ss")


def object_key(prefix: str, ts: Column, poll_id: Column) -> Column:
    """Bronze object name ``<prefix>/prices_<yyyyMMdd_HHmmss>_<6 hex>.json``.

    The six characters are the poll id's low 24 bits, mixed one to one, so a
    retried task or a rerun names the same poll the same way, and polls of one
    second share a name only if their ids differ by a multiple of 16,777,216.
    """
    mixed = F.pmod(F.pmod(poll_id, F.lit(TAGS)) * 0x9E3779B1, F.lit(TAGS))
    tag = F.lpad(F.lower(F.hex(mixed)), 6, "0")
    stamp = F.date_format(ts, "yyyyMMdd_HHmmss")
    return F.concat(F.lit(prefix.rstrip("/") + "/prices_"), stamp, F.lit("_"), tag, F.lit(".json"))
