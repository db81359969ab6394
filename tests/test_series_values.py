"""Series, counts and scans with hand-written expected values."""

import datetime as dt
import os
import tempfile

from tidemark import jobs
from tidemark.operators import kpis, series
from tidemark.schemas import GOLD, gold_schema
from tidemark.sources.parquet import overwrite_table, read_gold

NOON, ONE = dt.datetime(2025, 5, 1, 12), dt.datetime(2025, 5, 1, 13)
ASSETS = ("alpha", "beta")


def gold_rows(spark):
    rows = [(ONE, None, 2.0, 20.0, None, 5.0, None), (NOON, None, 1.0, None, 7.0, 4.0, None), (None,) * 7]
    return spark.createDataFrame(rows, gold_schema(ASSETS))


def test_price_history_and_volume_comparison(spark):
    gold = gold_rows(spark)
    prices = {tuple(r) for r in series.price_history(gold, ASSETS).collect()}
    assert prices == {(ONE, "alpha", 2.0), (ONE, "beta", None), (NOON, "alpha", 1.0), (NOON, "beta", 7.0), (None, "alpha", None), (None, "beta", None)}
    volumes = {tuple(r) for r in series.volume_comparison(gold, ASSETS).collect()}
    assert volumes == {(ONE, "alpha", 20.0), (ONE, "beta", 5.0), (NOON, "alpha", None), (NOON, "beta", 4.0), (None, "alpha", None), (None, "beta", None)}
    assert series.price_history(gold.limit(1), ASSETS).count() == 0
    assert series.volume_comparison(gold.drop("beta_vol"), ASSETS).count() == 0


def test_dataset_stats(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "gold")
    gold_rows(spark).unionByName(gold_rows(spark)).repartition(1).write.parquet(folder)
    gold_rows(spark).repartition(1).write.mode("append").parquet(folder)
    assert [tuple(r) for r in kpis.dataset_stats(read_gold(spark, folder, ASSETS)).collect()] == [(9, 2)]


def test_gold_scan_of_absent_and_empty_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    for path in (folder, os.path.join(folder, "absent")):
        found = read_gold(spark, path)
        assert found.count() == 0 and found.schema.names == GOLD.names and [f.dataType for f in found.schema] == [f.dataType for f in GOLD]


def test_other_assets(spark, sf_small):
    bronze = jobs.bronze(spark, sf_small)
    others = ["dogecoin", *(r[0] for r in bronze.selectExpr("explode(map_keys(raw_payload))").distinct().orderBy("col").limit(1).collect())]
    found = jobs.silver_flatten(spark, sf_small, others)
    assert found.columns == ["ingestion_timestamp", "source", *(f"{a}_{x}" for a in others for x in ("price", "vol"))]
    prices = sorted(r[0] for r in found.select(f"{others[1]}_price").dropna().collect())
    assert prices and prices == sorted(r[0] for r in bronze.selectExpr(f"raw_payload['{others[1]}'].usd AS usd").dropna().collect())
    assert jobs.time_ordered_series(spark, sf_small, others).count() == found.count()


def test_absent_columns(spark):
    gold = gold_rows(spark).drop("alpha_price", "beta_vol")
    ordered = series.time_ordered_series(gold).orderBy("pos").collect()
    assert [(r.pos, r.exact_time, r.beta_price) for r in ordered] == [(1, NOON, 7.0), (2, ONE, None), (3, None, None)]
    report = series.recent_snapshots_report(gold, ASSETS).orderBy("rank").collect()
    assert [tuple(r)[2:] for r in report] == [
        ("$0.00", "0.0", None, None, "$20.00", "$0.00"), ("$0.00", "0.0", "$7.00", "100.0", None, "$0.00"),
    ]


def test_many_equal_rows_spread_over_tasks(spark):
    gold = spark.range(0, 20000, 1, 4).selectExpr("CAST(NULL AS TIMESTAMP) exact_time", "CAST(NULL AS DATE) date_jour", "CAST(NULL AS DOUBLE) a_price")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "gold")
    # Spark would join partitions this small.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        overwrite_table(gold, folder, ["date_jour"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = spark.read.parquet(folder).selectExpr("_metadata.file_path AS f").groupBy("f").count().collect()
    assert sum(r[1] for r in rows) == 20000 and max(r[1] for r in rows) < 10000
    assert series.time_ordered_series(gold).selectExpr("max(pos)", "count(DISTINCT pos)").first() == (20000, 20000)
