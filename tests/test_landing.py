"""Landed envelopes and dated Gold on small made-up tables."""

import datetime as dt
import glob
import json

from tidemark import jobs
from tidemark.plans.medallion import land_responses
from tidemark.sources.bronze import read_bronze

RESPONSES = "poll_id long, feed string, fetched_at timestamp, status_code int, content_type string, body string"
NOON = dt.datetime(2025, 3, 1, 12)
# Made-up captured responses; only polls 1 and 2 are fit for Bronze.
ROWS = [
    (1, "f", NOON, 200, "json", '{"bitcoin": {"usd": 1.50, "usd_24h_vol": 2}, "other": {"usd": "x"}}'),
    (2, "f", None, 200, "json", "\n{}"),
    (3, "f", NOON, 500, "html", "<html>"),
    (4, "f", NOON, 200, "json", '{"bitcoin": '),
]


def test_serialized_envelope(spark, tmp_path):
    spark.createDataFrame(ROWS, RESPONSES).write.parquet(str(tmp_path / "quote_responses.parquet"))
    found = {r.poll_id: json.loads(r.envelope_json) for r in jobs.serialize_envelope(spark, str(tmp_path)).collect()}
    assert found.keys() == {1, 2}
    assert found[1]["raw_payload"] == json.loads(ROWS[0][5]) and found[2]["raw_payload"] == {}
    assert found[1]["ingestion_timestamp"] == "2025-03-01T12:00:00+00:00" and not found[2].get("ingestion_timestamp")
    assert found[1]["source"] == found[2]["source"] != ""


def test_landing_leaves_earlier_files_alone(spark, tmp_path):
    earlier = tmp_path / "market_data" / "a.json"
    earlier.parent.mkdir()
    earlier.write_text('{"source": "old", "ingestion_timestamp": "2025-01-01T00:00:00Z", "raw_payload": {}}')
    table = spark.createDataFrame(ROWS, RESPONSES)
    land_responses(spark, table.where("poll_id != 2"), str(tmp_path))
    files = {f: open(f).read() for f in glob.glob(f"{tmp_path}/**/*.json", recursive=True)}
    land_responses(spark, table, str(tmp_path))
    assert all(open(f).read() == text for f, text in files.items())
    found = read_bronze(spark, str(tmp_path)).collect()
    assert sorted(str(r.ingestion_timestamp) for r in found) == ["2025-01-01T00:00:00Z", "2025-03-01T12:00:00+00:00", "None"]
    assert [r.raw_payload["bitcoin"].usd for r in found if r.raw_payload] == [1.5]


def test_dated_gold_counts_rows_per_day(spark, tmp_path):
    line = '{"source": "s", "ingestion_timestamp": "%s", "raw_payload": {"bitcoin": {"usd": 1}}}'
    times = ["2025-03-01T23:59:59Z", "2025-03-01T23:59:59-01:00", "2025-03-02T00:00:00Z", "bad"]
    rows = [(f"{i}.json", NOON, line % t) for i, t in enumerate(times)]
    objects = spark.createDataFrame(rows, "object_key string, last_modified timestamp, content string")
    objects.write.parquet(str(tmp_path / "bronze_objects.parquet"))
    found = {tuple(r) for r in jobs.partitioned_gold_rebuild(spark, str(tmp_path)).collect()}
    assert found == {(dt.date(2025, 3, 1), 1), (dt.date(2025, 3, 2), 2), (None, 1)}


def test_ledger_of_runs_whose_ids_lie_far_apart(spark, tmp_path):
    far = 4 * 10**15
    bodies = [(i, "f", NOON, 200, "json", "{}") for i in (1, 5, 6, far, far + 9, far + 10)]
    spark.createDataFrame([*bodies, (far + 5, "f", NOON, 500, "html", "")], RESPONSES).write.parquet(str(tmp_path / "quote_responses.parquet"))
    runs = [(1, NOON, 2, 5), (2, NOON, far, far + 9), (3, NOON, 5, far), (4, NOON, 9, 8)]
    spark.createDataFrame(runs, "run_id long, started_at timestamp, first_poll_id long, last_poll_id long").write.parquet(
        str(tmp_path / "landing_runs.parquet")
    )
    found = {r.run_id: tuple(r)[2:8] for r in jobs.bronze_landing_ledger(spark, str(tmp_path)).collect()}
    assert found == {
        1: (1, 0, 0, 1, 5, 5),
        2: (3, 1, 0, 2, far, far + 9),
        3: (3, 0, 2, 1, 6, 6),
        4: (0, 0, 0, 0, None, None),
    }
