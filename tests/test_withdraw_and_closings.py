"""Withdrawn files, rows with old load times, deliveries of files, and reports that compare two states of the books."""

import datetime as dt
import json
import uuid

import pytest

from revcycle.operators.coverage import retroactive_coverage_changes
from revcycle.operators.receivables import payment_restatement
from revcycle.plans.warehouse import checkpoint_root
from tests.rows import D, raw
from tests.test_daily_and_layers import same


def folder(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


LINE = "claim_id string, line_num long, member_id string, payer_id string, service_from timestamp_ntz, claim_status string, " \
       "billed_amount decimal(38,2), paid_amount_final decimal(38,2)"


def line(claim, payer="P", served=dt.datetime(2024, 3, 10), paid=None, number=1, member="M"):
    return claim, number, member, payer, served, "Paid", D(10), None if paid is None else D(paid)


def test_restated_payments_add_up(spark):
    may = dt.datetime(2024, 5, 2)
    before = spark.createDataFrame([line("same", paid=1), line("changed", paid=5), line("moved", paid=7), line("undated", served=None, number=None)], LINE)
    after = spark.createDataFrame([line("same", paid=1), line("changed", paid=3), line("moved", "Q", may, paid=8), line("new", paid=4),
                                   line("undated", served=None, number=None, paid=6)], LINE)
    march, q_may = dt.date(2024, 3, 1), dt.date(2024, 5, 1)
    result = {(r.payer_id, r.service_month): tuple(map(int, r[2:])) for r in payment_restatement(before, after).collect()}
    assert result == {("P", march): (13, 4, -2, -7, 8), ("Q", q_may): (0, 0, 0, 8, 8), ("P", None): (0, 0, 6, 0, 6)}
    assert payment_restatement(before.limit(0), after.limit(0)).count() == 0


def test_coverage_gained_and_lost_after_the_day_of_service(spark):
    def period(member, end, loaded, start=dt.date(2024, 1, 1), plan=None):
        return {"member_id": member, "payer_id": "P", "plan_id": plan, "coverage_start": start, "coverage_end": end, "_ingested_at": loaded}

    served_on, later = dt.datetime(2024, 3, 10, 23, 59), dt.datetime(2024, 4, 1)
    ended = dt.date(2024, 2, 1)
    periods = raw(spark, "eligibility", [
        period("lost", None, served_on), period("lost", ended, later), period("lost", ended, later + dt.timedelta(1)),
        period("gained", ended, served_on), period("gained", dt.date(2024, 3, 10), later),
        period("next day", None, dt.datetime(2024, 3, 11)),
        period("other plan", None, served_on), period("other plan", ended, later), period("other plan", None, later, plan="L"),
        period("repeated", None, served_on), period("repeated", None, later)])
    members = ["lost", "gained", "next day", "other plan", "repeated", "unknown", None]
    lines = spark.createDataFrame([line(str(m), member=m) for m in members] + [line("undated", member="lost", served=None)], LINE)
    result = {r.claim_id: r.change for r in retroactive_coverage_changes(lines, periods).collect()}
    assert result == {"lost": "lost", "gained": "gained", "next day": "gained"}
