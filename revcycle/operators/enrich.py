"""The enriched claim-line table: each current line with its header, plan
coverage, remit totals, provider attributes and derived measures.

Join order follows the partitioning: latest lines and remit totals that are both
dealt by claim join without a new shuffle; eligibility is
joined to the headers, which are fewer and narrower than the lines, as one array
of plans per (member, payer), so no header is multiplied; the header join keeps
the lines where they are if they are dealt by claim; the provider lookup is
broadcast after a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.joins import join_candidates, join_line_facts, lookup_join
from revcycle.functions.measures import MONEY
from revcycle.functions.times import moment
from revcycle.schemas import LINE_KEY, MISSING_LOAD_TIME

ENRICHED_COLUMNS = (
    "claim_id", "line_num", "member_id", "payer_id", "provider_id", "provider_npi",
    "provider_taxonomy", "provider_specialty", "cpt_code", "icd_code", "modifier1", "modifier2",
    "modifier3", "modifier4", "revenue_code", "pos_code", "rendering_npi", "claim_type",
    "claim_status", "service_from", "service_to", "plan_id", "product_type", "coverage_start",
    "coverage_end", "in_coverage_at_service", "units", "line_charge_amount", "allowed_amount",
    "paid_amount", "adjustment_amount", "latest_denial_code", "last_remit_dt",
    "patient_responsibility_est", "denial_flag", "source_filename", "_ingested_at_hwm",
)
# In order of preference among the plans of one payer.
_PLAN_FIELDS = ("_elig_ingested_at", "coverage_start", "plan_id", "product_type", "coverage_end")


def provider_lookup(providers: DataFrame) -> DataFrame:
    """Provider attributes keyed by provider_id (active_flag is not used)."""
    return providers.select("provider_id", F.col("npi").alias("provider_npi"),
                            F.col("taxonomy").alias("provider_taxonomy"),
                            F.col("specialty").alias("provider_specialty"))


def attach_eligibility(lines: DataFrame, elig_latest: DataFrame, ambiguous: str = "pick",
                       spread: Sequence[str] = LINE_KEY) -> DataFrame:
    """Attach plan and coverage from latest eligibility by (member_id, payer_id).

    Several plans of one payer can match.  ``ambiguous="pick"`` keeps one:
    the plan covering the service date, then the latest load, the latest
    coverage start, the greatest plan_id.  ``"keep"`` returns every match.
    Rows without a member are dealt over the tasks by ``spread``.
    """
    e = elig_latest.withColumnRenamed("_ingested_at", "_elig_ingested_at")
    df = join_candidates(lines, e, ["member_id", "payer_id"], _PLAN_FIELDS, "_plans", spread)
    if ambiguous == "pick":
        day = F.to_date("service_from")
        covering = F.filter("_plans", lambda p: (p["coverage_start"] <= day) & (day <= p["coverage_end"]))
        plan = F.coalesce(F.get(covering, F.lit(0)), F.get("_plans", F.lit(0)))
    else:
        plan = F.explode_outer("_plans")
    return df.withColumn("_plan", plan).select(*lines.columns, "_plan.*")


def enrich_claim_lines(lines_latest: DataFrame, headers_latest: DataFrame, elig_latest: DataFrame,
                       totals: DataFrame, providers: DataFrame, ambiguous: str = "pick") -> DataFrame:
    """Build the 37-column enriched line table from the latest views and lookups."""
    lines = lines_latest.select(
        "claim_id", "line_num", "cpt_code", "icd_code", "modifier1", "modifier2", "modifier3",
        "modifier4", "revenue_code", "pos_code", "rendering_npi", "units",
        F.col("charge_amount").alias("line_charge_amount"),
        F.col("allowed_amount").alias("_line_allowed"), F.col("paid_amount").alias("_line_paid"),
        "source_filename", F.col("_ingested_at").alias("_line_ingested_at"))
    lines = lines.where(F.col("claim_id").isNotNull())
    t = totals.select("claim_id", "line_num", "allowed_amount_sum", "paid_amount_sum", "adj_amount_sum",
                      "latest_denial_code", "last_remit_dt")
    lines = join_line_facts(lines, t)
    h = headers_latest.select("claim_id", "member_id", "payer_id", "provider_id", "claim_type",
                              "claim_status", "service_from", "service_to",
                              F.col("_ingested_at").alias("_hdr_ingested_at"))
    df = lines.join(attach_eligibility(h, elig_latest, ambiguous, ["claim_id"]), "claim_id", "inner")
    df = lookup_join(df, provider_lookup(providers), "provider_id", "left")

    start = F.col("coverage_start").cast("timestamp_ntz")
    end = F.col("coverage_end").cast("timestamp_ntz")
    in_cov = F.when((F.col("service_from") >= start) & (F.col("service_from") <= end), 1).otherwise(0)
    allowed = F.coalesce("allowed_amount_sum", "_line_allowed")
    paid = F.coalesce("paid_amount_sum", "_line_paid")
    diff = allowed - paid
    resp = F.when(diff < 0, F.lit(0).cast(MONEY)).otherwise(diff)
    code = F.col("latest_denial_code")
    denial = F.when((paid == 0) & code.isNotNull() & (code != ""), 1).otherwise(0)
    floor = moment(MISSING_LOAD_TIME)
    hwm = F.greatest(F.coalesce("_line_ingested_at", floor), F.coalesce("_hdr_ingested_at", floor),
                     F.coalesce("_elig_ingested_at", floor))
    return df.select(
        *[c for c in ENRICHED_COLUMNS[:25]],
        in_cov.cast("int").alias("in_coverage_at_service"), "units", "line_charge_amount",
        allowed.cast(MONEY).alias("allowed_amount"), paid.cast(MONEY).alias("paid_amount"),
        F.coalesce("adj_amount_sum", F.lit(0).cast(MONEY)).cast(MONEY).alias("adjustment_amount"),
        "latest_denial_code", "last_remit_dt", resp.cast(MONEY).alias("patient_responsibility_est"),
        denial.cast("int").alias("denial_flag"), "source_filename", hwm.alias("_ingested_at_hwm"))
