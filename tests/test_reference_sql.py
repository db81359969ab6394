"""Each job equals its DuckDB reference SQL, on the small tables and on the odd ones."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tidemark import jobs
from tidemark import reference_sql as ref

CASES = [
    (jobs.gold_summary, ref.GOLD_FROM_OBJECTS),
    (jobs.silver_flatten, ref.SILVER_FROM_OBJECTS),
    (jobs.latest_snapshot, ref.LATEST_SNAPSHOT),
    (jobs.first_price, ref.FIRST_PRICE),
    (jobs.price_change_pct, ref.PRICE_CHANGE_PCT),
    (jobs.market_kpis, ref.MARKET_KPIS),
    (jobs.max_price, ref.MAX_PRICE),
    (jobs.padded_price_range, ref.PADDED_PRICE_RANGE),
    (jobs.total_volumes, ref.TOTAL_VOLUME),
    (jobs.price_pct_of_max, ref.PRICE_PCT_OF_MAX),
    (jobs.recent_snapshots, ref.RECENT_SNAPSHOTS),
    (jobs.snapshot_date, ref.SNAPSHOT_DATE),
    (jobs.timestamp_labels, ref.TIMESTAMP_LABEL),
    (jobs.format_prices, ref.FORMAT_PRICE),
    (jobs.format_volumes, ref.FORMAT_VOLUME),
    (jobs.response_status_filter, ref.RESPONSE_STATUS_FILTER),
    (jobs.rejected_responses, ref.REJECTED_RESPONSES),
    (jobs.iso_timestamps, ref.ISO_TIMESTAMP),
    (jobs.asset_change_summary, ref.ASSET_CHANGE_SUMMARY),
    (jobs.union_with_legacy, ref.UNION_SNAPSHOTS),
    (jobs.legacy_union_kpis, ref.LEGACY_UNION_KPIS),
    (jobs.all_asset_kpis, ref.ALL_ASSET_KPIS),
]


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), run_sql(tables_dir, sql))


QUOTE_ENTRIES = """
SELECT poll_id, k AS asset,
  CASE WHEN json_type(q, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN TRY_CAST(json_extract_string(q, '$.usd') AS DOUBLE) END AS usd
FROM (
  SELECT poll_id, k, json_extract(b, '$."' || k || '"') AS q
  FROM (SELECT poll_id, b, unnest(json_keys(b)) AS k
        FROM (SELECT poll_id, CASE WHEN json_valid(body) THEN body END::JSON AS b FROM quote_responses)
        WHERE json_type(b) = 'OBJECT')
)
"""


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_parsed_quote_maps_match(spark, request, tables):
    from pyspark.sql import functions as F

    tables_dir = request.getfixturevalue(tables)
    parsed = jobs.parse_quote_json(spark, tables_dir)
    entries = parsed.select("poll_id", F.explode("quotes").alias("asset", "q")).select(
        "poll_id", "asset", F.col("q.usd").alias("usd")
    )
    assert_same_rows(entries, run_sql(tables_dir, QUOTE_ENTRIES))
