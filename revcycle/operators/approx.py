"""Approximate aggregates for dashboards at large scale.

Each is one aggregation with fixed-size partial state per group: a
HyperLogLog++ sketch for distinct members, a quantile summary for lag
percentiles, so no group's values are ever held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.operators.reports import payment_lags

# Relative standard deviation of the distinct-member sketch (about 1 %).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy of the group's count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_by_payer(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per payer: exact line count and an HLL++ estimate of distinct members."""
    return fact.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_members"))


def approx_days_to_payment_percentiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payer: remitted lines and approximate 50th, 90th and 99th percentile lags."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = payment_lags(fact, "payer_id").groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("lines_remitted"), q.alias("_q"))
    return agg.select("payer_id", "lines_remitted", *[F.col("_q")[i].cast("double").alias(name) for i, name in
                                                      enumerate(("p50_days", "p90_days", "p99_days"))])


def approx_top_cpt_codes(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Procedure codes holding at least ``share`` of all lines, with their line counts.

    One pass: a grouped count that combines on the map side, so the shuffle
    carries one row per code and task; the share test runs on that small
    result.
    """
    counts = fact.groupBy("cpt_code").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("_total", total)
            .where(F.col("cpt_code").isNotNull() & (F.col("_n") >= F.col("_total") * F.lit(share)))
            .select("cpt_code", F.col("_n").cast("double").alias("estimated_lines")))
