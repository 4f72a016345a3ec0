"""The full build: every layer from the raw feeds, written in order, then the data tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from revcycle.operators import quality
from revcycle.plans.warehouse import DEFAULT_AS_OF, Warehouse
from revcycle.sources.tables import read_feeds

STORED_LAYERS = (
    "claim_header_history", "claim_line_history", "remit_history", "eligibility_history",
    "remit_line_totals", "eligibility_snapshot", "member_dimension", "enriched_claim_lines",
    "claim_line_fact",
)
BUILD_COLUMNS = ("claim_id", "line_num", "member_id", "payer_id", "claim_status", "service_from",
                 "billed_amount", "paid_amount_final", "latest_denial_code_final", "last_remit_dt_final", "e_sk")


def relations(wh: Warehouse) -> dict[str, DataFrame]:
    """The relations the declared data tests read."""
    return {
        "stage_eligibility": wh.staged_eligibility,
        "staged_claim_headers": wh.staged_claim_headers,
        "staged_claim_lines": wh.staged_claim_lines,
        "staged_remits": wh.staged_remits,
        "eligibility_history": wh.eligibility_history,
        "latest_eligibility": wh.latest_eligibility,
        "claim_header_history": wh.claim_header_history,
        "latest_claim_headers": wh.latest_claim_headers,
        "claim_line_history": wh.claim_line_history,
        "latest_claim_lines": wh.latest_claim_lines,
        "remit_history": wh.remit_history,
        "latest_remits": wh.latest_remits,
        "remit_line_totals": wh.remit_line_totals,
        "claim_line_fact": wh.claim_line_fact,
    }


def full_refresh_build(spark: SparkSession, raw_root: str, out_root: str,
                       as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build and write every layer under ``out_root``; store the data-test report.

    Layers are written in dependency order and each later layer reads the
    stored tables.  Test violations are recorded, never raised.  Returns the
    stored fact.
    """
    wh = Warehouse(spark, read_feeds(spark, raw_root), as_of, store=out_root)
    for layer in STORED_LAYERS:
        getattr(wh, layer)
    quality.quality_report(relations(wh)).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/quality_report")
    return wh.claim_line_fact.select(*BUILD_COLUMNS)
