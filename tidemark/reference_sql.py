"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

The tables ``bronze_objects``, ``quote_responses`` and ``legacy_snapshots`` are
expected as views under those names.  Times are returned as UTC wall-clock
timestamps.  Each constant is named for what it computes.
"""

from __future__ import annotations

ASSETS = ("bitcoin", "ethereum", "solana")

# An ISO-8601 instant with an optional fraction of up to six digits and an offset.
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _leaf(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN {_NUMBER_TYPES} "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END"
    )


def _measures(doc: str, root: str) -> str:
    cols = []
    for a in ASSETS:
        cols.append(f"{_leaf(doc, f'{root}.{a}.usd')} AS {a}_price")
        cols.append(f"{_leaf(doc, f'{root}.{a}.usd_24h_vol')} AS {a}_vol")
    return ",\n       ".join(cols)


_MEASURES = ", ".join(f"{a}_price, {a}_vol" for a in ASSETS)
_TIE_DESC = ", ".join(["exact_time DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in _MEASURES.split(", ")])
_TIE_ASC = ", ".join(["exact_time ASC NULLS FIRST"] + [f"{c} ASC NULLS FIRST" for c in _MEASURES.split(", ")])

# Silver: one row per non-empty .json object; malformed content gives an all-NULL row.
SILVER_FROM_OBJECTS = f"""
SELECT json_extract_string(doc, '$.ingestion_timestamp') AS ingestion_timestamp,
       json_extract_string(doc, '$.source') AS source,
       {_measures('doc', '$.raw_payload')}
FROM (
  SELECT CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content::JSON END AS doc
  FROM bronze_objects
  WHERE object_key LIKE '%.json' AND length(content) > 0
)
"""

# Gold: parsed UTC time, UTC date, measures and the left-to-right total volume.
GOLD_FROM_OBJECTS = f"""
SELECT exact_time, CAST(exact_time AS DATE) AS date_jour, {_MEASURES},
       bitcoin_vol + ethereum_vol + solana_vol AS total_market_volume_top3
FROM (
  SELECT CASE WHEN regexp_full_match(ingestion_timestamp, '{_ISO}')
              THEN TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS exact_time,
         {_MEASURES}
  FROM ({SILVER_FROM_OBJECTS})
)
"""

LATEST_SNAPSHOT = f"""
SELECT exact_time, {_MEASURES} FROM ({GOLD_FROM_OBJECTS})
WHERE exact_time IS NOT NULL ORDER BY {_TIE_DESC} LIMIT 1
"""


def _first_latest_kpis(gold: str) -> str:
    per_asset = " UNION ALL ".join(
        f"SELECT '{a}' AS asset, l.{a}_price AS latest_price, f.{a}_price AS first_price, "
        f"l.{a}_vol AS latest_vol, n.n AS n_snapshots FROM l, f, n"
        for a in ASSETS
    )
    return f"""
WITH g AS ({gold}),
l AS (SELECT * FROM g WHERE exact_time IS NOT NULL ORDER BY {_TIE_DESC} LIMIT 1),
f AS (SELECT * FROM g WHERE exact_time IS NOT NULL ORDER BY {_TIE_ASC} LIMIT 1),
n AS (SELECT count(*) AS n FROM g)
SELECT asset, latest_price, first_price,
       CASE WHEN first_price IS NULL OR latest_price IS NULL THEN NULL
            WHEN first_price = 0 THEN 0.0
            ELSE (latest_price - first_price) / first_price * 100 END AS change_pct,
       latest_vol, n_snapshots
FROM ({per_asset})
"""


def _volume_label(v: str) -> str:
    return f"""CASE WHEN {v} IS NULL THEN NULL
     WHEN {v} >= 1e9 THEN '$' || format('{{:.2f}}', {v} / 1e9) || 'B'
     WHEN {v} >= 1e6 THEN '$' || format('{{:.2f}}', {v} / 1e6) || 'M'
     WHEN {v} >= 1e3 THEN '$' || format('{{:.2f}}', {v} / 1e3) || 'K'
     ELSE '$' || format('{{:.2f}}', {v}) END"""


def _price_label(v: str) -> str:
    return f"CASE WHEN {v} IS NOT NULL THEN '$' || format('{{:,.2f}}', {v}) END"


def _labelled_kpis(gold: str) -> str:
    return f"""
SELECT asset, latest_price, first_price, change_pct, latest_vol, n_snapshots,
       {_price_label('latest_price')} AS price_label,
       CASE WHEN change_pct >= 0 THEN 'up' WHEN change_pct < 0 THEN 'down' END AS change_direction,
       CASE WHEN change_pct IS NOT NULL THEN
            (CASE WHEN change_pct >= 0 THEN '▲' ELSE '▼' END) || ' ' || format('{{:.2f}}', abs(change_pct)) || '%'
       END AS change_label,
       {_volume_label('latest_vol')} AS vol_label
FROM ({_first_latest_kpis(gold)})
WHERE n_snapshots > 0
"""


MARKET_KPIS = _labelled_kpis(GOLD_FROM_OBJECTS)

PRICE_CHANGE_PCT = f"""
SELECT asset, first_price, latest_price, change_pct FROM ({_first_latest_kpis(GOLD_FROM_OBJECTS)})
WHERE EXISTS (SELECT 1 FROM ({GOLD_FROM_OBJECTS}) WHERE exact_time IS NOT NULL)
"""

FIRST_PRICE = " UNION ALL ".join(
    f"SELECT '{a}' AS asset, exact_time AS first_time, {a}_price AS first_price FROM "
    f"(SELECT * FROM ({GOLD_FROM_OBJECTS}) WHERE exact_time IS NOT NULL ORDER BY {_TIE_ASC} LIMIT 1)"
    for a in ASSETS
)

PRICE_EXTREMES = " UNION ALL ".join(
    f"SELECT '{a}' AS asset, max({a}_price) AS max_price, min({a}_price) * 0.998 AS range_min, "
    f"max({a}_price) * 1.002 AS range_max FROM ({GOLD_FROM_OBJECTS})"
    for a in ASSETS
)
MAX_PRICE = f"SELECT asset, max_price FROM ({PRICE_EXTREMES})"
PADDED_PRICE_RANGE = f"SELECT asset, range_min, range_max FROM ({PRICE_EXTREMES})"

TOTAL_VOLUME = f"""
SELECT bitcoin_vol, ethereum_vol, solana_vol, bitcoin_vol + ethereum_vol + solana_vol AS total
FROM ({SILVER_FROM_OBJECTS})
"""

PRICE_PCT_OF_MAX = " UNION ALL ".join(
    f"""SELECT exact_time, '{a}' AS asset, {a}_price AS price,
       CASE WHEN m.top IS NULL OR m.top = 0 OR {a}_price IS NULL THEN NULL
            ELSE least({a}_price / m.top * 100, 100) END AS pct_of_max
FROM ({GOLD_FROM_OBJECTS}) g, (SELECT max({a}_price) AS top FROM ({GOLD_FROM_OBJECTS})) m"""
    for a in ASSETS
)

RECENT_SNAPSHOTS = f"""
SELECT CAST(row_number() OVER (ORDER BY {_TIE_DESC}) AS INTEGER) AS rank, *
FROM (SELECT * FROM ({GOLD_FROM_OBJECTS}) WHERE exact_time IS NOT NULL ORDER BY {_TIE_DESC} LIMIT 10)
"""

SNAPSHOT_DATE = f"""
SELECT DISTINCT exact_time, CAST(exact_time AS DATE) AS date_jour
FROM ({GOLD_FROM_OBJECTS}) WHERE exact_time IS NOT NULL
"""

TIMESTAMP_LABEL = f"""
SELECT DISTINCT exact_time, strftime(exact_time, '%Y-%m-%d %H:%M:%S') AS time_label
FROM ({GOLD_FROM_OBJECTS}) WHERE exact_time IS NOT NULL
"""

FORMAT_PRICE = f"""
SELECT DISTINCT value, {_price_label('value')} AS label FROM (
  {" UNION ALL ".join(f"SELECT {a}_price AS value FROM ({GOLD_FROM_OBJECTS})" for a in ASSETS)}
) WHERE value IS NOT NULL
"""

FORMAT_VOLUME = f"""
SELECT DISTINCT value, {_volume_label('value')} AS label FROM (
  {" UNION ALL ".join(f"SELECT {a}_vol AS value FROM ({GOLD_FROM_OBJECTS})" for a in ASSETS)}
) WHERE value IS NOT NULL
"""

# Responses accepted for Bronze: status 200 and a body that is one JSON object.
_ACCEPTED_WHERE = (
    "coalesce(CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
)

RESPONSE_STATUS_FILTER = f"SELECT * FROM quote_responses WHERE {_ACCEPTED_WHERE}"

REJECTED_RESPONSES = f"""
SELECT poll_id, any_value(feed) AS feed, any_value(status_code) AS status_code,
  any_value(CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'status'
       WHEN body IS NULL OR trim(body, ' \t\r\n') = '' THEN 'no_body'
       ELSE 'not_json' END) AS reason
FROM quote_responses
WHERE NOT {_ACCEPTED_WHERE}
GROUP BY poll_id
"""

ISO_TIMESTAMP = """
SELECT poll_id, any_value(CASE WHEN fetched_at IS NULL THEN NULL
       WHEN microsecond(fetched_at) % 1000000 = 0
         THEN strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00'
       ELSE strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END) AS iso
FROM quote_responses GROUP BY poll_id
"""

ASSET_CHANGE_SUMMARY = f"""
SELECT asset, first_price, latest_price, change_pct, latest_vol, n_snapshots FROM ({_first_latest_kpis(f'''
  SELECT fetched_at AT TIME ZONE 'UTC' AS exact_time, {_measures('body::JSON', '$')}
  FROM (SELECT poll_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
        FROM quote_responses WHERE {_ACCEPTED_WHERE} GROUP BY poll_id)
''')}) WHERE n_snapshots > 0
"""

_LEGACY_AS_GOLD = f"""
SELECT exact_time AT TIME ZONE 'UTC' AS exact_time, date_jour,
       CAST(bitcoin_price AS DOUBLE) AS bitcoin_price, bitcoin_vol,
       CAST(ethereum_price AS DOUBLE) AS ethereum_price, ethereum_vol,
       CAST(NULL AS DOUBLE) AS solana_price, CAST(NULL AS DOUBLE) AS solana_vol,
       CAST(NULL AS DOUBLE) AS total_market_volume_top3
FROM legacy_snapshots
"""

UNION_SNAPSHOTS = f"{_LEGACY_AS_GOLD} UNION ALL {GOLD_FROM_OBJECTS}"

LEGACY_UNION_KPIS = _labelled_kpis(UNION_SNAPSHOTS)

ALL_ASSET_KPIS = f"""
WITH env AS (
  SELECT CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content::JSON END AS doc
  FROM bronze_objects WHERE object_key LIKE '%.json' AND length(content) > 0
), timed AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(doc, '$.ingestion_timestamp'), '{_ISO}')
              THEN TRY_CAST(json_extract_string(doc, '$.ingestion_timestamp') AS TIMESTAMPTZ) END AS t,
         json_extract(doc, '$.raw_payload') AS p
  FROM env
), quotes AS (
  SELECT t, k AS asset, json_extract(p, '$."' || k || '"') AS q
  FROM (SELECT t, p, unnest(json_keys(p)) AS k FROM timed WHERE t IS NOT NULL AND json_type(p) = 'OBJECT')
), typed AS (
  SELECT asset, t, {_leaf('q', '$.usd')} AS usd, {_leaf('q', '$.usd_24h_vol')} AS vol FROM quotes
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY t DESC, usd DESC NULLS LAST, vol DESC NULLS LAST) AS rl,
            row_number() OVER (PARTITION BY asset ORDER BY t ASC, usd ASC NULLS FIRST, vol ASC NULLS FIRST) AS rf,
            count(*) OVER (PARTITION BY asset) AS n
  FROM typed
)
SELECT l.asset, l.n AS n_quotes, f.usd AS first_price, l.usd AS latest_price,
       CASE WHEN f.usd IS NULL OR l.usd IS NULL THEN NULL WHEN f.usd = 0 THEN 0.0
            ELSE (l.usd - f.usd) / f.usd * 100 END AS change_pct,
       l.vol AS latest_vol
FROM ranked l JOIN ranked f ON l.asset = f.asset AND l.rl = 1 AND f.rf = 1
"""
