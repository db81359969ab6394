"""Compaction and the landing ledger on small made-up tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.plans.compaction import compact_bronze, compact_gold
from tidemark.plans.ledger import land_runs
from tidemark.schemas import GOLD
from tidemark.sources.bronze import read_bronze
from tidemark.sources.versions import live_folder


def _files_by_date(spark, folder, reader):
    files = reader(folder).select("date_jour", F.col("_metadata.file_path").alias("file")).distinct()
    return sorted((str(r.date_jour), r["count"]) for r in files.groupBy("date_jour").count().collect())


def test_gold_compaction_keeps_rows_in_one_file_per_date(spark, tmp_path):
    root = str(tmp_path / "gold")
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [(noon + dt.timedelta(days=i % 3), (noon + dt.timedelta(days=i % 3)).date(), *[float(i % 5)] * 7) for i in range(30)]
    rows += [(None,) * 9] * 4 + rows[:2]
    table = spark.createDataFrame(rows, GOLD)
    for _ in range(2):
        table.repartition(5).write.mode("append").parquet(live_folder(spark, root))
    before = sorted(map(str, spark.read.parquet(live_folder(spark, root)).collect()))
    read = spark.read.schema(GOLD).parquet
    for _ in range(2):
        assert sorted(map(str, compact_gold(spark, root).collect())) == before
        files = _files_by_date(spark, live_folder(spark, root), read)
        assert files == [("2025-03-01", 1), ("2025-03-02", 1), ("2025-03-03", 1), ("None", 1)]
    assert sorted(map(str, compact_gold(spark, root, target_bytes=400).collect())) == before
    assert all(n > 1 for _, n in _files_by_date(spark, live_folder(spark, root), read))


def test_bronze_compaction_keeps_every_record(spark, tmp_path):
    # Broken and repeated lines are made up for this test.
    root = str(tmp_path / "bronze")
    good = '{"source": "a", "ingestion_timestamp": "2025-03-01T23:30:00-01:00", "raw_payload": {"bitcoin": {"usd": 1}}}'
    note = '{"note": "é x\ry", "ingestion_timestamp": "2025-03-01T01:00:00Z"}'
    lines = [good, good + "\r", f"\t{note} ", " \t\r", "", '{"source":', '{"ingestion_timestamp": "bad"}']
    for part in (lines[:3], lines[3:]):
        spark.createDataFrame([(line,) for line in part], "value string").write.mode("append").text(live_folder(spark, root))
    columns = ("source", "ingestion_timestamp", "raw_payload")
    silver = lambda: sorted(map(str, read_bronze(spark, live_folder(spark, root)).select(*columns).collect()))
    before = silver()
    day = dt.date(2025, 3, 2)
    wanted = [(day, good), (day, good), (None, lines[5]), (None, lines[6])]
    for _ in range(2):
        found = [tuple(r) for r in compact_bronze(spark, root).collect()]
        assert sorted(found, key=str) == sorted([*wanted, (None, note)], key=str)
        assert silver() == before


def test_ledger_equals_runs_one_after_another(spark, tmp_path):
    rng = random.Random(6)
    polls = {i: rng.random() < 0.8 for i in range(5000, 9000) if i % 7}
    runs, at = [], 4990
    for run in range(1, 60):
        first = at - rng.choice((0, 0, 0, 300, 5000))
        last = at + rng.randrange(90)
        runs.append((run, None, first, last if run % 9 else first - 1))
        at = last + rng.choice((1, 1, 1, 20))
    runs.append((60, None, 8990, 10**12))
    rows = [(i, "f", None, 200, "json", '{"bitcoin": {"usd": 1}}' if ok else "<html>") for i, ok in polls.items()]
    schema = "poll_id long, feed string, fetched_at timestamp, status_code int, content_type string, body string"
    responses = spark.createDataFrame(rows + rows[:50], schema)
    table = spark.createDataFrame(runs, "run_id long, started_at timestamp, first_poll_id long, last_poll_id long")
    folders = [str(tmp_path / name) for name in ("bronze", "ledger", "landed")]
    ledger = land_runs(spark, table, responses, *folders).orderBy("run_id").collect()
    landed = set()
    for (run, _, first, last), row in zip(runs, ledger, strict=True):
        handed = [i for i in polls if first <= i <= last]
        good = [i for i in handed if polls[i]]
        new = [i for i in good if i not in landed]
        landed.update(new)
        counts = (run, None, len(handed), len(handed) - len(good), len(good) - len(new), len(new))
        assert tuple(row)[:8] == (*counts, min(new, default=None), max(new, default=None))
        assert (1 if new else 0) <= row.n_files <= len(new)
    files = spark.read.parquet(folders[2])
    assert {r.poll_id for r in files.collect()} == landed
    assert files.groupBy("file").agg(F.count_distinct("run_id").alias("n")).where("n > 1").count() == 0
