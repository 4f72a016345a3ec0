"""KPIs and analyses over the claim-line fact and the member dimension.

Each report is one aggregation (partial aggregation before the shuffle,
final after it) over a pruned scan of the stored fact; joins to the
dimension use its version key.  Orders are total: after the measure, ties
are settled by the group keys ascending.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.joins import lookup_join
from revcycle.functions.measures import (MONEY, days_between, denied_by_status_or_code, pct,
                                         service_month, status_denied)
from revcycle.operators.percentiles import exact_percentiles


def _sum_money(c: str, alias: str):
    return F.sum(c).cast(MONEY).alias(alias)


def _lines():
    return F.count(F.lit(1))


def order_report(df: DataFrame, by: list) -> DataFrame:
    """Order a report by explicit sort columns (NULL order always spelled out)."""
    return df.orderBy(*by)


def top_k(df: DataFrame, by: list, k: int = 20) -> DataFrame:
    """First ``k`` rows under a total order (a top-k sort, not a full sort)."""
    return df.orderBy(*by).limit(k)


def kpi_denial_rate(fact: DataFrame) -> DataFrame:
    """Share of lines denied by status or by a final denial code."""
    agg = fact.agg(F.count_if(denied_by_status_or_code()).alias("denied_lines"), _lines().alias("total_lines"))
    return agg.select(pct(F.col("denied_lines"), F.col("total_lines")).alias("denial_rate_pct"),
                      "denied_lines", "total_lines")


def kpi_paid_to_billed(fact: DataFrame) -> DataFrame:
    """Total billed, total final paid and their ratio."""
    agg = fact.agg(_sum_money("billed_amount", "total_billed"), _sum_money("paid_amount_final", "total_paid"))
    return agg.select("total_billed", "total_paid",
                      pct(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_pct"))


def kpi_payer_performance(fact: DataFrame) -> DataFrame:
    """Per payer: billed, paid, ratio, status-denial rate, lines; worst rate first."""
    agg = fact.groupBy("payer_id").agg(
        _sum_money("billed_amount", "total_billed"), _sum_money("paid_amount_final", "total_paid"),
        F.count_if(status_denied()).alias("_denied"), _lines().alias("claim_lines"))
    out = agg.select("payer_id", "total_billed", "total_paid",
                     pct(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_pct"),
                     pct(F.col("_denied"), F.col("claim_lines")).alias("denial_rate_pct"), "claim_lines")
    return order_report(out, [F.col("denial_rate_pct").desc_nulls_first(), F.col("payer_id").asc_nulls_first()])


def fact_with_member(fact: DataFrame, dimension: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Inner star join of fact lines to their dimension version on e_sk."""
    d = dimension.select("e_sk", *[F.col(c).alias(f"dim_{c}") for c in dim_cols])
    return fact.where(F.col("e_sk").isNotNull()).join(d, "e_sk", "inner")


def kpi_paid_by_eligibility_status(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Paid and lines by whether the matched member version is the current one."""
    per_version = fact.groupBy("e_sk").agg(_sum_money("paid_amount_final", "paid"), _lines().alias("lines"))
    df = fact_with_member(per_version, dimension, ["is_current"])
    status = F.when(F.col("dim_is_current"), F.lit("Active")).otherwise(F.lit("Inactive"))
    return df.groupBy(status.alias("eligibility_status")).agg(
        _sum_money("paid", "total_paid"), F.sum("lines").alias("claim_lines"))


def kpi_product_type(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Billed, paid and ratio per product type of the matched member version."""
    per_version = fact.groupBy("e_sk").agg(
        _sum_money("billed_amount", "billed"), _sum_money("paid_amount_final", "paid"), _lines().alias("lines"))
    df = fact_with_member(per_version, dimension, ["product_type"])
    agg = df.groupBy(F.col("dim_product_type").alias("product_type")).agg(
        _sum_money("billed", "total_billed"), _sum_money("paid", "total_paid"), F.sum("lines").alias("claim_lines"))
    out = agg.select("product_type", "total_billed", "total_paid",
                     pct(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_pct"), "claim_lines")
    return order_report(out, [F.col("paid_to_billed_pct").desc_nulls_first(), F.col("product_type").asc_nulls_first()])


def kpi_high_cost_members(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` members with the highest final paid, with distinct claims and lines."""
    agg = fact.groupBy("member_id").agg(
        _sum_money("paid_amount_final", "total_paid"), F.count_distinct("claim_id").alias("claims_count"),
        _lines().alias("claim_lines"))
    return top_k(agg, [F.col("total_paid").desc_nulls_first(), F.col("member_id").asc_nulls_first()], k)


def kpi_paid_by_specialty(fact: DataFrame) -> DataFrame:
    """Final paid and lines per provider specialty as stored, highest paid first."""
    agg = fact.groupBy("provider_specialty").agg(_sum_money("paid_amount_final", "total_paid"),
                                                 _lines().alias("claim_lines"))
    return order_report(agg, [F.col("total_paid").desc_nulls_first(), F.col("provider_specialty").asc_nulls_first()])


def kpi_denials_by_specialty(fact: DataFrame) -> DataFrame:
    """Status-denial rate and lines per provider specialty, highest rate first."""
    agg = fact.groupBy("provider_specialty").agg(F.count_if(status_denied()).alias("_denied"),
                                                 _lines().alias("claim_lines"))
    out = agg.select("provider_specialty", pct(F.col("_denied"), F.col("claim_lines")).alias("denial_rate_pct"),
                     "claim_lines")
    return order_report(out, [F.col("denial_rate_pct").desc_nulls_first(), F.col("provider_specialty").asc_nulls_first()])


def kpi_code_utilization(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (CPT, ICD) pairs with the highest final paid."""
    agg = fact.groupBy("cpt_code", "icd_code").agg(_lines().alias("line_count"),
                                                   _sum_money("paid_amount_final", "total_paid"))
    return top_k(agg, [F.col("total_paid").desc_nulls_first(), F.col("cpt_code").asc_nulls_first(),
                       F.col("icd_code").asc_nulls_first()], k)


def kpi_monthly_paid(fact: DataFrame) -> DataFrame:
    """Monthly billed, paid, ratio and lines by month of service."""
    agg = fact.groupBy(service_month().alias("service_month")).agg(
        _sum_money("billed_amount", "total_billed"), _sum_money("paid_amount_final", "total_paid"),
        _lines().alias("claim_lines"))
    out = agg.select("service_month", "total_billed", "total_paid",
                     pct(F.col("total_paid"), F.col("total_billed")).alias("paid_to_billed_pct"), "claim_lines")
    return order_report(out, [F.col("service_month").asc_nulls_last()])


def kpi_monthly_denials(fact: DataFrame) -> DataFrame:
    """Monthly status-denied lines, all lines and denial rate."""
    agg = fact.groupBy(service_month().alias("service_month")).agg(
        F.count_if(status_denied()).alias("denied_lines"), _lines().alias("total_lines"))
    out = agg.select("service_month", "denied_lines", "total_lines",
                     pct(F.col("denied_lines"), F.col("total_lines")).alias("denial_rate_pct"))
    return order_report(out, [F.col("service_month").asc_nulls_last()])


def payment_lags(fact: DataFrame, *keep: str) -> DataFrame:
    """Calendar days from the date of service to the final remit date, where both exist."""
    return (fact.where(F.col("service_from").isNotNull() & F.col("last_remit_dt_final").isNotNull())
            .select(*keep, days_between(F.col("service_from"), F.col("last_remit_dt_final")).alias("lag")))


def kpi_days_to_payment(fact: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of days to payment over all lines."""
    q = exact_percentiles(payment_lags(fact), [], "lag", {"p50_days_to_payment": 0.5, "p90_days_to_payment": 0.9},
                          mean_as="avg_days_to_payment")
    return q.select("avg_days_to_payment", "p50_days_to_payment", "p90_days_to_payment")


def kpi_eligibility_mismatch(fact: DataFrame) -> DataFrame:
    """Share and count of lines that match no member version."""
    agg = fact.agg(F.count_if(F.col("e_sk").isNull()).alias("lines_no_eligibility_match"),
                   _lines().alias("total_lines"))
    return agg.select(pct(F.col("lines_no_eligibility_match"), F.col("total_lines")).alias("pct_eligibility_mismatch"),
                      "lines_no_eligibility_match", "total_lines")


def coverage_spans(dimension: DataFrame) -> DataFrame:
    """Distinct coverage ranges per member key."""
    return dimension.select("member_id", "payer_id", "plan_id", "cov_valid_from", "cov_valid_to").distinct()


def classify_coverage_gap(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Label each unmatched line: service before coverage, after coverage, or no matching keys.

    The two correlated EXISTS tests reduce to comparing the service date with
    the latest start and the earliest end per member key, so one grouped
    dimension (one row per key) and one left join replace two semi joins.
    """
    keys = ["member_id", "payer_id", "plan_id"]
    bounds = coverage_spans(dimension).where(F.col("member_id").isNotNull() & F.col("payer_id").isNotNull()
                             & F.col("plan_id").isNotNull()).groupBy(*keys).agg(
        F.max("cov_valid_from").alias("_max_from"), F.min("cov_valid_to").alias("_min_to"))
    lines = fact.where(F.col("e_sk").isNull()).select(*keys, F.to_date("service_from").alias("_day"))
    df = lines.join(bounds, keys, "left")
    reason = (F.when(F.col("_max_from") > F.col("_day"), F.lit("service_before_coverage"))
              .when(F.col("_min_to") < F.col("_day"), F.lit("service_after_coverage"))
              .otherwise(F.lit("no_matching_keys")))
    return df.withColumn("mismatch_reason", reason)


def kpi_eligibility_gaps(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Unmatched lines per mismatch reason, most lines first."""
    agg = classify_coverage_gap(fact, dimension).groupBy("mismatch_reason").agg(_lines().alias("lines"))
    return order_report(agg, [F.col("lines").desc(), F.col("mismatch_reason").asc()])


# Analyses the pipeline's tables were built to answer.

def top_denial_codes(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` final denial codes with the most lines, with billed amounts."""
    agg = fact.where(F.col("latest_denial_code_final").isNotNull()).groupBy("latest_denial_code_final").agg(
        _lines().alias("lines"), _sum_money("billed_amount", "total_billed"))
    return top_k(agg, [F.col("lines").desc(), F.col("latest_denial_code_final").asc()], k)


def billed_allowed_paid(fact: DataFrame) -> DataFrame:
    """Per payer: billed, allowed and paid with allowed/billed and paid/allowed ratios."""
    agg = fact.groupBy("payer_id").agg(
        _sum_money("billed_amount", "total_billed"), _sum_money("allowed_amount_final", "total_allowed"),
        _sum_money("paid_amount_final", "total_paid"))
    out = agg.select("payer_id", "total_billed", "total_allowed", "total_paid",
                     pct(F.col("total_allowed"), F.col("total_billed")).alias("allowed_to_billed_pct"),
                     pct(F.col("total_paid"), F.col("total_allowed")).alias("paid_to_allowed_pct"))
    return order_report(out, [F.col("payer_id").asc_nulls_first()])


def utilization_by_specialty(fact: DataFrame) -> DataFrame:
    """Lines, units and final paid per specialty, CPT and ICD code."""
    return fact.groupBy("provider_specialty", "cpt_code", "icd_code").agg(
        _lines().alias("lines"), F.sum("units").alias("units"), _sum_money("paid_amount_final", "total_paid"))


def active_members(dimension: DataFrame, as_of: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    """Distinct members whose current version covers ``as_of``, per payer, plan, product."""
    day = F.lit(as_of).cast("date")
    d = dimension.where(F.col("is_current") & (F.col("cov_valid_from") <= day) & (day <= F.col("cov_valid_to"))
                        & F.col("member_id").isNotNull())
    return d.groupBy("payer_id", "plan_id", "product_type").agg(F.count_distinct("member_id").alias("active_members"))


def claim_lifecycle(fact: DataFrame) -> DataFrame:
    """Lines and amounts per stage: billed, paid, denied or adjudicated."""
    stage = (F.when(F.col("last_remit_dt_final").isNull(), F.lit("billed"))
             .when(F.col("paid_amount_final") > 0, F.lit("paid"))
             .when(denied_by_status_or_code(), F.lit("denied"))
             .otherwise(F.lit("adjudicated")))
    return fact.groupBy(stage.alias("stage")).agg(
        _lines().alias("lines"), _sum_money("billed_amount", "total_billed"),
        _sum_money("paid_amount_final", "total_paid"))


def denial_rate_by_payer_month(fact: DataFrame) -> DataFrame:
    """Monthly status-denial trend per payer."""
    agg = fact.groupBy("payer_id", service_month().alias("service_month")).agg(
        F.count_if(status_denied()).alias("denied_lines"), _lines().alias("total_lines"))
    out = agg.select("payer_id", "service_month", "denied_lines", "total_lines",
                     pct(F.col("denied_lines"), F.col("total_lines")).alias("denial_rate_pct"))
    return order_report(out, [F.col("payer_id").asc_nulls_first(), F.col("service_month").asc_nulls_first()])


def payment_lag_by_payer(fact: DataFrame) -> DataFrame:
    """Per payer: remitted lines, mean, median and 90th percentile of days to payment."""
    lags = payment_lags(fact, "payer_id")
    stats = exact_percentiles(lags, ["payer_id"], "lag", {"p50_days": 0.5, "p90_days": 0.9},
                              count_as="lines_remitted", mean_as="avg_days")
    return stats.select("payer_id", "lines_remitted", "avg_days", "p50_days", "p90_days")


def provider_scorecard(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Per billing provider: claims, lines, billed, paid, denial rate, mean days to payment."""
    lag = days_between(F.col("service_from"), F.col("last_remit_dt_final"))
    agg = fact.groupBy("provider_id").agg(
        F.count_distinct("claim_id").alias("claims"), _lines().alias("lines"),
        _sum_money("billed_amount", "total_billed"), _sum_money("paid_amount_final", "total_paid"),
        F.count_if(status_denied()).alias("_denied"), F.avg(lag).alias("avg_days_to_payment"))
    spec = providers.select("provider_id", F.col("specialty").alias("provider_specialty"))
    out = lookup_join(agg, spec, "provider_id", "left")
    return out.select("provider_id", "provider_specialty", "claims", "lines", "total_billed", "total_paid",
                      pct(F.col("_denied"), F.col("lines")).alias("denial_rate_pct"), "avg_days_to_payment")


def patient_responsibility_by_member(enriched: DataFrame) -> DataFrame:
    """Estimated patient balances per member from enriched lines."""
    pr = F.col("patient_responsibility_est")
    return enriched.groupBy("member_id").agg(
        _lines().alias("lines"), F.sum(pr).cast(MONEY).alias("total_patient_responsibility"),
        F.count_if(pr > 0).alias("lines_with_balance"), F.count_if(pr.isNull()).alias("lines_unknown"))


def allowed_variance_by_code(fact: DataFrame) -> DataFrame:
    """Spread of final allowed amounts per procedure code."""
    a = fact.where(F.col("allowed_amount_final").isNotNull()).select("cpt_code", "allowed_amount_final")
    stats = a.groupBy("cpt_code").agg(
        _lines().alias("lines"), F.min("allowed_amount_final").alias("min_allowed"),
        F.max("allowed_amount_final").alias("max_allowed"),
        F.avg(F.col("allowed_amount_final").cast("double")).alias("mean_allowed"),
        F.stddev_samp(F.col("allowed_amount_final").cast("double")).alias("stddev_allowed"))
    med = exact_percentiles(a, ["cpt_code"], "allowed_amount_final", {"median_allowed": 0.5})
    return stats.join(med, stats["cpt_code"].eqNullSafe(med["cpt_code"])).select(
        stats["cpt_code"], "lines", "min_allowed", "max_allowed", "mean_allowed", "stddev_allowed", "median_allowed")


def charge_outliers_by_code(fact: DataFrame, p: float = 0.99, min_lines: int = 100) -> DataFrame:
    """Lines billed above their procedure code's 99th percentile (codes with >= 100 lines)."""
    b = fact.where(F.col("cpt_code").isNotNull() & F.col("billed_amount").isNotNull()).select(
        "claim_id", "line_num", "cpt_code", "billed_amount")
    q = exact_percentiles(b, ["cpt_code"], "billed_amount", {"code_p99": p}, count_as="code_lines")
    q = q.where(F.col("code_lines") >= min_lines)
    return (b.join(q, "cpt_code").where(F.col("billed_amount").cast("double") > F.col("code_p99"))
            .select("claim_id", "line_num", "cpt_code", "billed_amount", "code_p99", "code_lines"))


def monthly_paid_trend(fact: DataFrame, origin: _dt.date = _dt.date(2022, 1, 1)) -> DataFrame:
    """Least-squares line through monthly final paid (x = months since ``origin``)."""
    m = kpi_monthly_paid(fact).where(F.col("service_month").isNotNull() & F.col("total_paid").isNotNull())
    pts = m.select(F.months_between(F.to_date("service_month"), F.lit(origin)).cast("double").alias("x"),
                   F.col("total_paid").cast("double").alias("y"))
    s = pts.agg(F.count(F.lit(1)).alias("months"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"), F.covar_pop("x", "y").alias("cxy"))
    ok = (F.col("months") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    intercept = F.when(ok, F.col("my") - slope * F.col("mx"))
    r2 = F.when(ok & (F.col("vy") > 0), (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return s.select("months", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r_squared"))


def denial_hot_spots(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` combinations of payer, provider, procedure and diagnosis with the most denials beyond the overall rate.

    A combination fixes one to four of the columns and leaves the others NULL.  Lines
    are counted per full combination first, so the cube works on counts.  The excess is
    ranked as a whole number: the exact excess times the number of all lines.
    """
    columns = ["payer_id", "provider_id", "cpt_code", "icd_code"]
    counts = fact.groupBy(*columns).agg(_lines().alias("n"), F.count_if(denied_by_status_or_code()).alias("d"))
    total = counts.agg(F.sum("n"), F.sum("d")).first()
    lines, denied = total[0] or 1, total[1] or 0
    fixed = F.lit(False)
    usable = F.lit(True)
    for c in columns:
        fixed = fixed | (F.col(f"_open_{c}") == 0)
        usable = usable & ((F.col(f"_open_{c}") == 1) | F.col(c).isNotNull())
    spots = counts.cube(*columns).agg(F.sum("n").alias("lines"), F.sum("d").alias("denied_lines"),
                                      *[F.grouping(c).alias(f"_open_{c}") for c in columns]).where(fixed & usable)
    big = "decimal(38,0)"
    exact = (F.col("denied_lines").cast("decimal(19,0)") * F.lit(lines).cast("decimal(18,0)")
             - F.col("lines").cast("decimal(19,0)") * F.lit(denied).cast("decimal(18,0)")).cast(big)
    spots = spots.withColumn("_excess", exact).where(F.col("_excess") > 0)
    top = spots.orderBy(F.desc("_excess"), *[F.col(c).asc_nulls_first() for c in columns]).limit(k)
    return top.select(*columns, "lines", "denied_lines", (F.col("_excess").cast("double") / F.lit(float(lines))).alias("excess_denied"))
