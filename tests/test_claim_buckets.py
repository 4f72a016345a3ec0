"""Stored claim layers are dealt by claim once; what is built on them moves no claim rows again."""

import datetime as _dt
import re
import uuid

import pytest

from revcycle.functions.joins import join_line_facts
from revcycle.operators.fact import attach_version_by_claim, claim_line_fact, overlay_latest_remit
from revcycle.plans.layers import LOOKUPS, publish_layers
from revcycle.plans.warehouse import Warehouse, checkpoint_root
from revcycle.schemas import business_schema
from revcycle.sources.tables import read_feeds


@pytest.fixture
def stored(spark, sf001, monkeypatch):
    monkeypatch.setattr("revcycle.plans.warehouse.BUCKET_ROWS", 4_000)  # several buckets from a small table
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    yield Warehouse(spark, read_feeds(spark, sf001), store=f"{checkpoint_root(spark)}/buckets-{uuid.uuid4().hex}")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_latest_views_totals_and_remits_need_no_shuffle(stored):
    overlaid = overlay_latest_remit(stored.enriched_claim_lines, stored.latest_remits)
    for df in (stored.latest_claim_headers, stored.latest_claim_lines, stored.latest_remits, overlaid):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan


def test_published_latest_views_need_no_shuffle(spark, sf001, stored, tmp_path):
    files = {"provider_lookup": f"{tmp_path}/providers.csv", "payer_lookup": f"{tmp_path}/payers.csv"}
    for feed in LOOKUPS.values():
        (tmp_path / f"{feed}.csv").write_text(",".join(business_schema(feed).fieldNames()) + "\n")
    prefix = f"t{uuid.uuid4().hex[:8]}_"
    publish_layers(spark, sf001, files, f"{tmp_path}/store", prefix)
    for view in ("latest_claim_headers", "latest_claim_lines", "latest_remits"):
        df = spark.table(f"{prefix}intermediate.{view}")
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
        assert df.count() == getattr(stored, view).count() > 0


def test_earlier_state_shares_the_claim_histories(spark, stored):
    """Tables as of a load time equal those built from the rows loaded by then, without another shuffle of claim rows."""
    closing = _dt.datetime(2024, 7, 1)
    earlier = stored.loaded_before(closing, f"{stored.store}-earlier")
    alone = Warehouse(spark, stored.feeds.loaded_before(closing))
    for name in ("claim_header_history", "claim_line_history", "remit_history", "claim_line_fact"):
        own, expected = getattr(earlier, name), getattr(alone, name)
        assert 0 < own.count() < getattr(stored, name).count()
        assert own.exceptAll(expected).isEmpty() and expected.exceptAll(own).isEmpty(), name
    for df in (earlier.latest_claim_headers, earlier.latest_claim_lines, earlier.latest_remits):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan


def test_only_visits_move_to_the_members(stored):
    """The fact deals out no column of a line but those that pick its member version."""
    fact = claim_line_fact(stored.enriched_claim_lines, stored.latest_remits, stored.member_dimension)
    formatted = fact.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", fact._jdf.queryExecution().explainString(formatted))
    assert moved and not [columns for columns in moved if "cpt_code" in columns or "line_num" in columns], moved


def test_versions_by_claim_follow_each_line(spark):
    lines = spark.createDataFrame(
        [("a", 1, "m", "2024-01-05"), ("a", 2, "m", "2024-01-05"), ("a", 3, "m", "2024-03-05"), ("a", 4, None, "2024-01-05"),
         ("b", 1, "m", None), ("c", 1, "n", "2024-01-05")], "claim_id string, line_num int, member_id string, day string")
    lines = lines.selectExpr("claim_id", "line_num", "member_id", "'p' payer_id", "'q' plan_id", "cast(day AS timestamp_ntz) service_from")
    dimension = spark.createDataFrame(
        [("old", "2024-01-01", "2024-01-31", 1), ("moved", "2024-01-01", "2024-01-31", 2), ("new", "2024-03-01", "2024-12-31", 3)],
        "e_sk string, start string, end string, scd_valid_from int")
    dimension = dimension.selectExpr("'m' member_id", "'p' payer_id", "'q' plan_id", "e_sk", "scd_valid_from",
                                     "cast(start AS date) cov_valid_from", "cast(end AS date) cov_valid_to")
    found = {ambiguous: sorted((r.claim_id, r.line_num, r.e_sk or "") for r in attach_version_by_claim(lines, dimension, ambiguous).collect())
             for ambiguous in ("pick", "keep")}
    without = [("a", 4, ""), ("b", 1, ""), ("c", 1, "")]
    assert found["pick"] == [("a", 1, "moved"), ("a", 2, "moved"), ("a", 3, "new"), *without]
    assert found["keep"] == [("a", 1, "moved"), ("a", 1, "old"), ("a", 2, "moved"), ("a", 2, "old"), ("a", 3, "new"), *without]


def test_line_facts_match_on_claim_and_line(spark):
    lines = spark.createDataFrame([("a", 1), ("a", 2), ("a", None), (None, 1), ("b", 1)], "claim_id string, line_num long")
    facts = spark.createDataFrame([("a", 1, 10), ("a", None, 20), (None, 1, 30), ("b", 2, 40)],
                                  "claim_id string, line_num long, paid int")
    rows = {(r.claim_id, r.line_num): r.paid for r in join_line_facts(lines, facts).collect()}
    assert rows == {("a", 1): 10, ("a", 2): None, ("a", None): None, (None, 1): None, ("b", 1): None}
