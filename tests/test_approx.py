"""Approximate aggregates stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from revcycle import jobs


def test_distinct_members_within_five_percent(spark, sf001):
    fact = jobs.claim_line_fact(spark, sf001)
    exact = {r[0]: r[1] for r in fact.groupBy("payer_id").agg(F.count_distinct("member_id")).collect()}
    for r in jobs.approx_distinct_members_by_payer(spark, sf001).collect():
        assert abs(r["approx_members"] - exact[r["payer_id"]]) <= 0.05 * exact[r["payer_id"]]


def test_lag_percentiles_within_rank_error(spark, sf001):
    fact = jobs.claim_line_fact(spark, sf001)
    lags = (fact.where(F.col("service_from").isNotNull() & F.col("last_remit_dt_final").isNotNull())
            .select("payer_id", F.datediff("last_remit_dt_final", F.to_date("service_from")).alias("lag")))
    by_payer = {}
    for r in lags.collect():
        by_payer.setdefault(r["payer_id"], []).append(r["lag"])
    for r in jobs.approx_days_to_payment_percentiles(spark, sf001).collect():
        values = sorted(by_payer[r["payer_id"]])
        n = len(values)
        assert r["lines_remitted"] == n
        for p, name in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            lo = values[max(0, math.floor((p - 0.01) * (n - 1)))]
            hi = values[min(n - 1, math.ceil((p + 0.01) * (n - 1)))]
            assert lo <= r[name] <= hi


def test_heavy_hitter_codes(spark, sf001):
    fact = jobs.claim_line_fact(spark, sf001)
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("cpt_code").count().collect() if r[0] is not None}
    got = {r["cpt_code"]: r["estimated_lines"] for r in jobs.approx_top_cpt_codes(spark, sf001).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(v - exact[c]) <= 0.001 * n for c, v in got.items())
