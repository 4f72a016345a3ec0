"""Latest state per business key, chosen from the stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revcycle.functions.ordering import latest_per_key

HEADER_ORDER = [("updated_at", "desc_nulls_first"), ("_ingested_at", "desc_nulls_last"),
                ("source_filename", "desc_nulls_last")]
LINE_ORDER = [("_ingested_at", "desc_nulls_last"), ("source_filename", "desc_nulls_last")]
REMIT_ORDER = [("remit_dt", "desc_nulls_last"), ("_ingested_at", "desc_nulls_last"),
               ("source_filename", "desc_nulls_last"), ("remit_id", "desc_nulls_last")]
ELIGIBILITY_ORDER = [("_ingested_at", "desc_nulls_last"), ("source_filename", "desc_nulls_last"),
                     ("coverage_start", "desc_nulls_last")]


def latest_claim_headers(history: DataFrame) -> DataFrame:
    """One header per claim_id: greatest updated_at (NULL counts as newest), then latest load.

    An older version loaded after a newer one does not win.
    """
    return latest_per_key(history.drop("claim_header_sk"), ["claim_id"], HEADER_ORDER)


def latest_claim_lines(history: DataFrame) -> DataFrame:
    """One line per (claim_id, line_num): the most recently loaded version."""
    return latest_per_key(history.drop("claim_line_sk"), ["claim_id", "line_num"], LINE_ORDER)


def latest_remits(history: DataFrame) -> DataFrame:
    """One remit per line: greatest remit date (NULL last), then latest load, file, remit_id."""
    return latest_per_key(history.drop("remit_sk"), ["claim_id", "line_num"], REMIT_ORDER)


def latest_eligibility(history: DataFrame) -> DataFrame:
    """One eligibility row per (member, payer, plan); earlier coverage periods drop out."""
    return latest_per_key(history, ["member_id", "payer_id", "plan_id"], ELIGIBILITY_ORDER)
