"""What payers still owe and have paid: open lines at past month ends, an estimate of payments to come, and restated payments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.measures import MONEY
from revcycle.functions.ordering import OrderItem, latest_per_key, order_columns
from revcycle.operators.latest import HEADER_ORDER, LINE_ORDER

_LINE_AT_CLOSING = f"struct<payer_id: string, service_month: date, paid: {MONEY}>"
_RESTATED = ("paid_before", "from_new_lines", "from_changes", "from_moves", "paid_after")


def month_number(day: Column) -> Column:
    """Months since year 0, so that differences count months."""
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def monthly_states(history: DataFrame, keys: list[str], order: list[OrderItem]) -> DataFrame:
    """The latest row per key as of each month end at which it changed: adds from_month and until_month.

    A row counts from the month it was loaded in.  ``until_month``, when another row
    took its place, is NULL for the last one.  Rows that were never the latest at a
    month end drop out, so each month's state is read off one pass.
    """
    loaded = history.withColumn("from_month", month_number(F.col("_ingested_at")))
    winners = latest_per_key(loaded, [*keys, "from_month"], order)
    best = Window.partitionBy(*keys).orderBy(*order_columns(history, keys, order))
    by_month = Window.partitionBy(*keys).orderBy("from_month")
    ranked = winners.withColumn("_place", F.row_number().over(best))
    before = F.min("_place").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    took_over = ranked.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_place") < F.col("_before")))
    return took_over.withColumn("until_month", F.lead("from_month").over(by_month)).drop("_place", "_before")


def receivables_aging(header_history: DataFrame, line_history: DataFrame, raw_remits: DataFrame,
                      first: _dt.date = _dt.date(2022, 1, 1), last: _dt.date = _dt.date(2025, 6, 1)) -> DataFrame:
    """Lines without an answer at each month end from ``first`` to ``last``, by payer and age, as the books stood then.

    A line is open while no remit for it has been loaded, its own paid amount is NULL
    and its claim isn't voided.  Every version of a line and its header holds for a
    range of months, so later loads never change an earlier month.  Lines that are open
    over the same months are summed before they are spread over these months.
    """
    lines = monthly_states(line_history.drop("claim_line_sk"), ["claim_id", "line_num"], LINE_ORDER)
    lines = lines.where(F.col("claim_id").isNotNull() & F.col("paid_amount").isNull()).select(
        "claim_id", "line_num", "charge_amount", "from_month", "until_month")
    headers = monthly_states(header_history.drop("claim_header_sk"), ["claim_id"], HEADER_ORDER)
    headers = headers.where(~F.col("claim_status").eqNullSafe("Voided")).select(
        "claim_id", "payer_id", F.to_date("service_from").alias("served"),
        F.col("from_month").alias("_header_from"), F.col("until_month").alias("_header_until"))
    answered = raw_remits.groupBy("claim_id", "line_num").agg(F.min(month_number(F.col("_ingested_at"))).alias("_answered"))
    start, end = (month_number(F.lit(day)) for day in (first, last))
    spans = (lines.join(headers, "claim_id").join(answered, ["claim_id", "line_num"], "left")
             .withColumn("since", F.greatest("from_month", "_header_from", start))
             .withColumn("until", F.least("until_month", "_header_until", "_answered", end + 1))
             .where(F.col("since") < F.col("until"))
             .groupBy("payer_id", "served", "since", "until")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("charge_amount", F.lit(0).cast(MONEY))).alias("amount")))
    month_end = F.last_day(_first_day(F.col("month")))
    age = F.datediff("month_end", "served")
    bucket = (F.when(age.isNull(), "unknown").when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
              .when(age <= 120, "91-120").otherwise("over 120"))
    return (spans.withColumn("month", F.explode(F.sequence("since", F.col("until") - 1))).withColumn("month_end", month_end)
            .groupBy("month_end", "payer_id", bucket.alias("age_bucket"))
            .agg(F.sum("lines").alias("open_lines"), F.sum("amount").cast(MONEY).alias("open_amount")))


def unpaid_claims_estimate(fact: DataFrame, raw_remits: DataFrame, valuation: _dt.date = _dt.date(2024, 12, 1)) -> DataFrame:
    """What payers will still pay per service month, from how the payments of earlier months developed.

    The chain-ladder method: payments form a triangle of service month by lag in
    months.  The growth from one lag to the next, over all months that have reached
    it by the ``valuation`` month, carries the younger months on to their final total.
    Each remit counts once.  After the first aggregation the data has a row per service
    month and lag.
    """
    order = [("_ingested_at", "desc_nulls_last"), ("source_file", "desc_nulls_last")]
    paid = latest_per_key(raw_remits.where(F.col("remit_id").isNotNull() & F.col("remit_dt").isNotNull()), ["remit_id"], order)
    served = fact.where(F.col("service_from").isNotNull()).select("claim_id", "line_num", month_number(F.col("service_from")).alias("month"))
    now = month_number(F.lit(valuation))
    cells = (paid.join(served, ["claim_id", "line_num"]).where(F.col("month") <= now)
             .groupBy("month", F.greatest(month_number(F.col("remit_dt")) - F.col("month"), F.lit(0)).alias("lag"),
                      (month_number(F.col("remit_dt")) > now).alias("later"))
             .agg(F.sum(F.coalesce("paid_amount", F.lit(0).cast(MONEY))).alias("paid")))
    months = cells.groupBy("month").agg(F.sum(F.when(F.col("later"), F.col("paid")).otherwise(0)).cast(MONEY).alias("paid_since"))
    by_lag = Window.partitionBy("month").orderBy("lag")
    triangle = (months.select("month", F.explode(F.sequence(F.lit(0), now - F.col("month"))).alias("lag"))
                .join(cells.where(~F.col("later")).drop("later"), ["month", "lag"], "left")
                .withColumn("total", F.sum(F.coalesce("paid", F.lit(0).cast(MONEY))).over(by_lag))
                .withColumn("next_total", F.lead("total").over(by_lag)))
    sums = triangle.groupBy("lag").agg(F.sum(F.when(F.col("next_total").isNotNull(), F.col("total"))).cast("double").alias("base"),
                                       F.sum("next_total").cast("double").alias("grown"))
    growth = F.when(F.col("base") != 0, F.col("grown") / F.col("base")).otherwise(1.0)
    older = Window.orderBy(F.desc("lag")).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per lag
    factors = sums.select("lag", F.product(growth).over(older).alias("growth"))
    newest = triangle.where(F.col("next_total").isNull()).select("month", "lag", F.col("total").cast(MONEY).alias("paid_to_date"))
    estimate = F.col("paid_to_date").cast("double") * F.col("growth")
    return newest.join(factors, "lag").join(months, "month").select(
        _first_day(F.col("month")).alias("service_month"), "paid_to_date", estimate.alias("estimated_total"),
        (estimate - F.col("paid_to_date").cast("double")).alias("estimated_unpaid"), "paid_since")


def payment_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Why payments per payer and service month differ between the claim-line facts of two closings.

    ``paid_before`` and the three parts add up to ``paid_after``: lines that are new,
    lines paid otherwise, and lines that moved in from, or out to, another payer or
    month.  Both facts meet in one grouping by line, so a NULL line number is a value.
    """
    def closing(fact: DataFrame, own: str, other: str) -> DataFrame:
        line = F.struct("payer_id", F.trunc("service_from", "month").alias("service_month"),
                        F.coalesce("paid_amount_final", F.lit(0).cast(MONEY)).alias("paid"))
        return fact.select("claim_id", "line_num", line.alias(own)).withColumn(other, F.lit(None).cast(_LINE_AT_CLOSING))

    lines = closing(before, "old", "new").unionByName(closing(after, "new", "old")).groupBy("claim_id", "line_num").agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    old, new = F.col("old.paid"), F.col("new.paid")
    moved = ~F.struct("old.payer_id", "old.service_month").eqNullSafe(F.struct("new.payer_id", "new.service_month"))

    def share(group: str, **amounts: Column) -> Column:
        parts = [amounts.get(c, F.lit(0)).cast(MONEY).alias(c) for c in _RESTATED]
        return F.struct(F.col(f"{group}.payer_id").alias("payer_id"), F.col(f"{group}.service_month").alias("service_month"), *parts)

    shares = (F.when(F.col("old").isNull(), F.array(share("new", from_new_lines=new, paid_after=new)))
              .when(F.col("new").isNull(), F.array(share("old", paid_before=old, from_changes=-old)))
              .when(moved, F.array(share("old", paid_before=old, from_moves=-old), share("new", from_moves=new, paid_after=new)))
              .otherwise(F.array(share("new", paid_before=old, from_changes=new - old, paid_after=new))))
    return (lines.select(F.inline(shares)).groupBy("payer_id", "service_month")
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in _RESTATED]))
