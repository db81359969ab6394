"""JSON column functions: strict parsing of response bodies and Bronze envelopes.

All of them are native Spark expressions, so they run inside whole-stage code
generation on the executors.

The parse rules:

* A text is accepted only when it holds exactly one complete JSON object
  (outer white space allowed).  Wrapped in ``[`` ``]``, such a text is an
  array of length one; truncated text, trailing content and second documents
  fail that test, which only tokenises and builds no values.
* Prices and volumes are read as doubles only from JSON numbers.  Non-numeric
  tokens are switched off, so a string such as ``"NaN"`` becomes NULL instead
  of a floating-point NaN; a string, boolean, array or null leaf is NULL while
  the rest of the document survives.
* A quote map whose values are not all objects would fail as a whole; then a
  second, per-entry parse (evaluated only for those rows) keeps every entry
  that is an object and gives NULL for the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import ENVELOPE, QUOTE, QUOTES

# Reader options: no NaN/Infinity tokens, so only true JSON numbers become doubles.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_WHITESPACE = " \t\r\n"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_single_object(text: Column) -> Column:
    """NULL-free test that ``text`` is exactly one complete JSON object.

    ``json_array_length`` tokenises the wrapped text without building values,
    so the check is much cheaper than a typed parse.  A text that closes the
    array early has length one in the first wrapping, but not two in the second.
    The tokeniser takes single quotes, so texts with any are parsed strictly too.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    whole = ~text.contains("]") | followed
    strict = ~text.contains("'") | F.try_parse_json(text).isNotNull()
    starts_object = F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")
    return F.coalesce(starts_object & alone & whole & strict, F.lit(False))


def _single_object(text: Column, schema: T.DataType) -> Column:
    """``text`` parsed with ``schema`` when it is exactly one JSON object, else NULL."""
    return F.from_json(F.when(_is_single_object(text), text), schema, STRICT)


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object; False otherwise (never NULL)."""
    return _is_single_object(_as_column(text))


def _quotes_per_entry(payload_text: Column) -> Column:
    """Quote map parsed entry by entry; entries that are not objects become NULL."""
    return F.transform_values(
        payload_text, lambda _k, v: F.when(v.startswith("{"), F.from_json(v, QUOTE, STRICT))
    )


def parse_quotes(body: Column | str) -> Column:
    """Response body -> ``map<asset, struct<usd, usd_24h_vol>>``; NULL unless one JSON object."""
    body = _as_column(body)
    fast = _single_object(body, QUOTES)
    raw = _single_object(body, T.MapType(T.StringType(), T.StringType()))
    return F.coalesce(fast, _quotes_per_entry(raw))


_ENVELOPE_TEXT = T.StructType(
    [T.StructField("raw_payload", T.MapType(T.StringType(), T.StringType()))]
)


def parse_envelope(text: Column | str) -> Column:
    """Envelope text -> ``struct<source, ingestion_timestamp, raw_payload>``.

    A text that is not one JSON object gives a struct whose fields are all NULL.
    """
    text = _as_column(text)
    env = _single_object(text, ENVELOPE)
    payload = F.coalesce(
        env.getField("raw_payload"),
        F.when(env.isNotNull(), _quotes_per_entry(_single_object(text, _ENVELOPE_TEXT).getField("raw_payload"))),
    )
    return F.struct(
        env.getField("source").alias("source"),
        env.getField("ingestion_timestamp").alias("ingestion_timestamp"),
        payload.alias("raw_payload"),
    )
