"""Coverage analyses: gaps, member-months, lines that another payer covers, and coverage that changed afterwards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.joins import join_candidates
from revcycle.functions.measures import MONEY, rounded_ratio
from revcycle.functions.ordering import latest_per_key
from revcycle.schemas import OPEN_COVERAGE_END


def _usable(history: DataFrame) -> DataFrame:
    return history.where(F.col("member_id").isNotNull() & F.col("payer_id").isNotNull()
                         & F.col("coverage_start").isNotNull())


def coverage_gaps_by_member(history: DataFrame) -> DataFrame:
    """Gaps between merged coverage spans per (member, payer), all plans together.

    Periods that overlap or touch merge; a gap starts where a period begins
    more than one day after the furthest end seen so far.
    """
    h = _usable(history).select("member_id", "payer_id", "coverage_start", "coverage_end")
    w = (Window.partitionBy("member_id", "payer_id").orderBy("coverage_start", "coverage_end")
         .rowsBetween(Window.unboundedPreceding, -1))
    h = h.withColumn("_reach", F.max("coverage_end").over(w))
    gap = F.datediff("coverage_start", "_reach") > 1
    return h.where(F.col("_reach").isNotNull() & gap).select(
        "member_id", "payer_id", F.date_add("_reach", 1).alias("gap_start"),
        F.date_sub("coverage_start", 1).alias("gap_end"),
        (F.datediff("coverage_start", "_reach") - 1).cast("int").alias("gap_days"))


def member_months(history: DataFrame, first_month: _dt.date = _dt.date(2022, 1, 1),
                  last_month: _dt.date = _dt.date(2024, 12, 1)) -> DataFrame:
    """Distinct covered members per calendar month, payer and product type.

    Each coverage row expands to the months it touches within the window
    (at most the window's length), then members are counted per month.
    """
    lo_bound, hi_bound = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    h = _usable(history).where(F.col("coverage_start") <= F.col("coverage_end"))
    h = h.select("member_id", "payer_id", "product_type",
                 F.greatest(F.trunc("coverage_start", "month"), lo_bound).alias("_from"),
                 F.least(F.trunc("coverage_end", "month"), hi_bound).alias("_to"))
    h = h.where(F.col("_to").isNotNull() & (F.col("_from") <= F.col("_to")))
    months = h.select("member_id", "payer_id", "product_type",
                      F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("month"))
    return (months.distinct().groupBy("month", "payer_id", "product_type")
            .agg(F.count(F.lit(1)).alias("member_months")))


def pmpm_by_payer_product(fact: DataFrame, months: DataFrame) -> DataFrame:
    """Final paid per member per month, per payer and product type."""
    spend = (fact.select(F.trunc("service_from", "month").alias("month"), "payer_id", "product_type",
                         "paid_amount_final")
             .where(F.col("month").isNotNull() & F.col("payer_id").isNotNull() & F.col("product_type").isNotNull())
             .groupBy("month", "payer_id", "product_type")
             .agg(F.sum("paid_amount_final").cast(MONEY).alias("_paid")))
    keys = ["month", "payer_id", "product_type"]
    df = months.join(spend, [months[k].eqNullSafe(spend[k]) for k in keys], "left")
    paid = F.coalesce(F.col("_paid"), F.lit(0).cast(MONEY))
    return df.select(*[months[k] for k in keys], "member_months", paid.cast(MONEY).alias("total_paid"),
                     rounded_ratio(paid, F.col("member_months")).alias("pmpm"))


def other_payer_coverage(fact: DataFrame, raw_eligibility: DataFrame) -> DataFrame:
    """Lines whose payer didn't cover the member on the day of service, with each payer that did.

    Of a coverage period that was delivered several times, the latest delivery counts.
    A member's periods join as one array, so no line is multiplied before the answer.
    """
    known = raw_eligibility.where(F.col("member_id").isNotNull() & F.col("payer_id").isNotNull() & F.col("coverage_start").isNotNull())
    periods = latest_per_key(known, ["member_id", "payer_id", "plan_id", "coverage_start"], [
        ("_ingested_at", "desc_nulls_last"), ("source_file", "desc_nulls_last"), ("coverage_end", "desc_nulls_first")])
    periods = periods.select("member_id", F.col("payer_id").alias("_payer"), F.col("coverage_start").alias("_from"),
                             F.coalesce("coverage_end", F.lit(OPEN_COVERAGE_END)).alias("_to"))
    lines = fact.where(F.col("member_id").isNotNull() & F.col("service_from").isNotNull()
                       & ~F.col("claim_status").eqNullSafe("Voided")).select(
        "claim_id", "line_num", "member_id", "payer_id", F.to_date("service_from").alias("service_date"), "billed_amount", "paid_amount_final")
    lines = join_candidates(lines, periods, ["member_id"], ["_payer", "_from", "_to"], "_periods", ["claim_id", "line_num"])
    day = F.col("service_date")
    payers = F.array_distinct(F.transform(F.filter("_periods", lambda p: (p["_from"] <= day) & (day <= p["_to"])), lambda p: p["_payer"]))
    return (lines.withColumn("_payers", payers)
            .where(~F.coalesce(F.array_contains("_payers", F.col("payer_id")), F.lit(False)))
            .select("claim_id", "line_num", F.explode("_payers").alias("covering_payer_id"), "member_id", "payer_id", "service_date",
                    "billed_amount", "paid_amount_final"))


def retroactive_coverage_changes(fact: DataFrame, raw_eligibility: DataFrame) -> DataFrame:
    """Lines whose coverage was gained or lost after the day of service.

    'gained': covered by what is known now, but not by what was known at the end of the
    day of service, so a denial can be billed again.  'lost': the reverse, so a payment
    is at risk.  A coverage period (member, payer, plan, start) may be delivered with
    another end at any time; each end counts from its load until that of the next one.
    Deliveries that repeat the end drop out before the join.
    """
    period = ["member_id", "payer_id", "plan_id", "coverage_start"]
    loads = latest_per_key(_usable(raw_eligibility).select(*period, "coverage_end", "_ingested_at", "source_file"),
                           [*period, "_ingested_at"], [("source_file", "desc_nulls_last"), ("coverage_end", "desc_nulls_first")])
    by_load = Window.partitionBy(*period).orderBy("_ingested_at")
    ends = loads.withColumn("_to", F.coalesce("coverage_end", F.lit(OPEN_COVERAGE_END)))
    ends = ends.withColumn("_known", F.lag("_to").over(by_load)).where(~F.col("_to").eqNullSafe(F.col("_known")))
    ends = ends.select("member_id", "payer_id", F.col("coverage_start").alias("_from"), "_to", F.col("_ingested_at").alias("_since"),
                       F.lead("_ingested_at").over(by_load).alias("_until"))
    lines = fact.where(F.col("member_id").isNotNull() & F.col("payer_id").isNotNull() & F.col("service_from").isNotNull()).select(
        "claim_id", "line_num", "member_id", "payer_id", F.to_date("service_from").alias("service_date"), "claim_status",
        "billed_amount", "paid_amount_final")
    lines = join_candidates(lines, ends, ["member_id", "payer_id"], ["_from", "_to", "_since", "_until"], "_ends", ["claim_id", "line_num"])
    day = F.col("service_date")
    next_day = F.date_add(day, 1).cast("timestamp_ntz")
    covering = F.filter(F.coalesce("_ends", F.array()), lambda e: (e["_from"] <= day) & (day <= e["_to"]))
    lines = lines.withColumn("_ends", covering).withColumns({
        "_now": F.exists("_ends", lambda e: e["_until"].isNull()),
        "_then": F.exists("_ends", lambda e: (e["_since"] < next_day) & (e["_until"].isNull() | (e["_until"] >= next_day)))})
    return lines.where(F.col("_now") != F.col("_then")).select(
        "claim_id", "line_num", "member_id", "payer_id", "service_date", F.when(F.col("_now"), "gained").otherwise("lost").alias("change"),
        "claim_status", "billed_amount", "paid_amount_final")
