"""The claim-line fact: enriched lines with claim-side amounts, final amounts
from the latest remit, and the member-dimension version in force on the
date of service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.joins import join_candidates, join_line_facts
from revcycle.schemas import LINE_KEY, MEMBER_KEY

FACT_COLUMNS = (
    "claim_id", "line_num", "member_id", "payer_id", "provider_id", "provider_npi",
    "provider_taxonomy", "provider_specialty", "cpt_code", "icd_code", "modifier1", "modifier2",
    "modifier3", "modifier4", "revenue_code", "pos_code", "rendering_npi", "claim_type",
    "claim_status", "service_from", "service_to", "units", "billed_amount",
    "allowed_amount_claim", "paid_amount_claim", "adjustment_amount_claim",
    "latest_denial_code_claim", "last_remit_dt_claim", "in_coverage_at_service", "plan_id",
    "product_type", "coverage_start", "coverage_end", "source_filename", "_ingested_at_hwm",
    "allowed_amount_final", "paid_amount_final", "adjustment_amount_final",
    "latest_denial_code_final", "last_remit_dt_final", "e_sk",
)
_CLAIM_SIDE = {
    "allowed_amount": "allowed_amount_claim",
    "paid_amount": "paid_amount_claim",
    "adjustment_amount": "adjustment_amount_claim",
    "latest_denial_code": "latest_denial_code_claim",
    "last_remit_dt": "last_remit_dt_claim",
}
# final column <- (latest remit column, claim-side fallback)
_FINAL = {
    "allowed_amount_final": ("allowed_amount", "allowed_amount_claim"),
    "paid_amount_final": ("paid_amount", "paid_amount_claim"),
    "adjustment_amount_final": ("adj_amount", "adjustment_amount_claim"),
    "latest_denial_code_final": ("denial_code", "latest_denial_code_claim"),
    "last_remit_dt_final": ("remit_dt", "last_remit_dt_claim"),
}


def overlay_latest_remit(enriched: DataFrame, remits_latest: DataFrame) -> DataFrame:
    """Rename claim-side columns and add the five ``*_final`` columns.

    Each final value is the latest remit's, falling back to the claim-side
    value when the remit value is NULL or the line has no remit.
    """
    df = enriched.drop("patient_responsibility_est", "denial_flag").withColumnRenamed(
        "line_charge_amount", "billed_amount")
    for old, new in _CLAIM_SIDE.items():
        df = df.withColumnRenamed(old, new)
    r = remits_latest.select("claim_id", "line_num", *[F.col(src).alias(f"_r_{src}") for src, _ in _FINAL.values()])
    df = join_line_facts(df, r)
    for final, (src, fallback) in _FINAL.items():
        df = df.withColumn(final, F.coalesce(F.col(f"_r_{src}"), F.col(fallback)))
    return df.drop(*[f"_r_{src}" for src, _ in _FINAL.values()])


def attach_member_version(df: DataFrame, dimension: DataFrame, ambiguous: str = "pick",
                          spread: Sequence[str] = LINE_KEY) -> DataFrame:
    """Add ``e_sk``: the dimension version whose coverage contains the service date.

    An interval join: equality on member, payer and plan with the service
    date inside [cov_valid_from, cov_valid_to].  When several versions match
    (an address change keeps the coverage), ``"pick"`` keeps the one with the
    greatest scd_valid_from; ``"keep"`` returns them all.  Rows without a
    member are dealt over the tasks by ``spread``.
    """
    df = join_candidates(df, dimension, MEMBER_KEY, ["scd_valid_from", "e_sk", "cov_valid_from", "cov_valid_to"],
                         "_versions", spread)
    day = F.to_date("service_from")
    in_force = F.filter("_versions", lambda v: (v["cov_valid_from"] <= day) & (day <= v["cov_valid_to"]))
    version = F.get(in_force, F.lit(0)) if ambiguous == "pick" else F.explode_outer(in_force)
    return df.withColumn("_version", version).withColumn("e_sk", F.col("_version.e_sk")).drop("_version", "_versions")


def attach_version_by_claim(lines: DataFrame, dimension: DataFrame, ambiguous: str = "pick") -> DataFrame:
    """Like ``attach_member_version``, but looks a version up once per claim instead of once per line.

    All lines of a claim share its member, plan and service date.  Only these few
    columns move to the members and back, so lines that are dealt by claim stay where
    they are.  Lines must have a claim_id, as enriched lines do.
    """
    visit = [*MEMBER_KEY, "service_from"]
    found = attach_member_version(lines.select("claim_id", *visit).distinct(), dimension, ambiguous, ["claim_id"])
    found = found.where(F.col("e_sk").isNotNull()).withColumnsRenamed({c: f"_of_{c}" for c in ("claim_id", *visit)})
    match = F.col("claim_id") == F.col("_of_claim_id")
    for c in visit:  # compared within the claim: as join keys they would deal the lines again
        match = match & F.col(c).between(F.col(f"_of_{c}"), F.col(f"_of_{c}"))
    return lines.join(found, match, "left").drop("_of_claim_id", *[f"_of_{c}" for c in visit])


def claim_line_fact(enriched: DataFrame, remits_latest: DataFrame, dimension: DataFrame,
                    ambiguous: str = "pick") -> DataFrame:
    """Build the 41-column claim-line fact; (claim_id, line_num) stays unique."""
    df = attach_version_by_claim(enriched, dimension, ambiguous)
    df = overlay_latest_remit(df, remits_latest)
    return df.select(*FACT_COLUMNS)
