"""Physical plans: native expressions only, top-k without a full sort, pushdown to Parquet."""

import os
import tempfile

from tidemark import jobs
from tidemark.operators import series
from tidemark.sources.parquet import overwrite_table, read_gold
from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_headline_plans(spark, sf_small):
    for job in (jobs.market_kpis, jobs.all_asset_kpis, jobs.price_pct_of_max, jobs.recent_snapshots_report):
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_recent_snapshots_is_a_top_k(spark, sf_small):
    plan = _plan(jobs.recent_snapshots(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_gold_scan_prunes_and_pushes_filters(spark, sf_small):
    gold_dir = os.path.join(tempfile.mkdtemp(prefix="run-"), "gold")
    overwrite_table(jobs.gold(spark, sf_small), gold_dir)
    q = read_gold(spark, gold_dir).where(F.col("exact_time") > F.lit("2025-06-01").cast("timestamp")).select("bitcoin_price")
    plan = _plan(q)
    assert "PushedFilters: [IsNotNull(exact_time), GreaterThan(exact_time" in plan
    assert "ReadSchema: struct<exact_time:timestamp,bitcoin_price:double>" in plan


def test_kpis_do_not_shuffle_rows(spark, sf_small):
    plan = _plan(series.recent_snapshots(jobs.gold(spark, sf_small)))
    # Only the final single-row/ten-row exchanges may appear.
    assert "hashpartitioning" not in plan


def test_payloads_are_not_sorted_before_copies_are_removed(spark, sf_small):
    plan = _plan(jobs.payload_schemas(spark, sf_small))
    assert "Sort" not in plan[plan.rindex("hashpartitioning(poll_id") :]
