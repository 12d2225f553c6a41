"""Plan shapes that matter at scale: pruned scans and a shared shuffle."""

from __future__ import annotations

import re

from quarry.operators import baskets as B
from quarry.plans import basket_jobs as bj
from quarry.plans import road_reports as rr


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_report_scan_reads_only_its_column(spark, sf001):
    plan = _final_plan(rr.incidents_by_organization(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(re.fullmatch(r"organization_name#\d+", cols) for cols in scans)
    assert "partial_count" in plan  # map-side partial aggregation before the shuffle


def test_completion_shuffles_the_baskets_once(spark, sf001):
    basket_df = bj.invoice_baskets(spark, sf001)
    rules = B.mine(basket_df, bj.SUPPORT).rules(bj.CONFIDENCE)
    plan = _final_plan(B.complete(basket_df, rules, "invoice_no"))
    lines = [line for line in plan.splitlines() if "Exchange hashpartitioning(_key" in line]
    fresh = [line for line in lines if "ReusedExchange" not in line]
    assert len(fresh) == 1  # the second branch reads the same shuffle output
    assert "BroadcastHashJoin" in plan
