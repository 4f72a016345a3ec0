"""Physical plans stay JVM-side and never pair every row with every row."""

import uuid

import pytest

from revcycle import jobs
from revcycle.operators.enrich import attach_eligibility
from revcycle.operators.fact import attach_member_version
from revcycle.plans.warehouse import Warehouse, checkpoint_root
from revcycle.sources.tables import read_feeds

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("layer", ["eligibility_snapshot", "enriched_claim_lines", "claim_line_fact"])
def test_build_layers_have_no_cartesian_join_or_python(spark, sf001, layer):
    wh = Warehouse(spark, read_feeds(spark, sf001))  # lazy: the whole lineage is in one plan
    plan = _plan(getattr(wh, layer))
    assert not [f for f in FORBIDDEN if f in plan], plan


@pytest.mark.parametrize("name", ["kpi_payer_performance", "kpi_eligibility_gaps", "kpi_days_to_payment",
                                  "quality_report", "charge_outliers_by_code", "member_months"])
def test_reports_have_no_cartesian_join_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_latest_per_key_limits_before_the_shuffle(spark, sf001):
    wh = Warehouse(spark, read_feeds(spark, sf001))
    plan = wh.latest_claim_headers._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_marts_join_without_a_window_after_it_or_a_second_scan(spark, sf001):
    """A hot member's lines can be split over tasks, and no input is read twice for rows without a member."""
    stored = Warehouse(spark, read_feeds(spark, sf001), store=f"{checkpoint_root(spark)}/plans-{uuid.uuid4().hex}")
    enriched, dimension = stored.enriched_claim_lines, stored.member_dimension
    plan = _plan(attach_member_version(enriched.drop("e_sk"), dimension))
    assert "Window" not in plan and plan.count("FileScan") == 2, plan
    plan = _plan(attach_eligibility(enriched.drop("plan_id", "product_type", "coverage_start", "coverage_end"),
                                    stored.eligibility_history))
    assert "Window" not in plan and plan.count("FileScan") == 2, plan
    assert "_key_deal" in next(line for line in plan.splitlines() if "Join" in line), plan
