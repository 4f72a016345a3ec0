"""Append-only version histories of headers, lines and remits, and the
merged eligibility history.

A version is a tuple of business columns compared null-safely.  A history
stores one row per version; a later batch appends only versions not stored
yet, found with a null-safe anti join (a NULL never blocks other inserts,
unlike ``NOT IN``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.functions.joins import semi_join
from revcycle.functions.keys import version_hash
from revcycle.functions.ordering import OrderItem, latest_per_key
from revcycle.operators.incremental import newer_than_watermark, upsert
from revcycle.schemas import OPEN_COVERAGE_END, raw_schema

HEADER_VERSION = ("claim_id", "claim_status", "total_charge", "updated_at")
LINE_VERSION = ("claim_id", "line_num", "paid_amount", "charge_amount", "_ingested_at")
REMIT_VERSION = ("remit_id", "claim_id", "line_num", "remit_dt", "paid_amount",
                 "allowed_amount", "adj_amount", "_ingested_at")
ELIGIBILITY_KEY = ("member_id", "payer_id", "plan_id", "coverage_start", "source_filename")

REMIT_HISTORY_COLUMNS = (
    "remit_id", "claim_id", "line_num", "paid_amount", "allowed_amount", "adj_amount",
    "denial_code", "remit_dt", "group_code", "remark_code", "reason_description",
    "billed_amount", "payment_id", "payment_method", "payment_dt",
    "payer_claim_control_number", "trace_number", "source_filename", "_ingested_at",
)
ELIGIBILITY_HISTORY_COLUMNS = (
    "member_id", "payer_id", "plan_id", "plan_name", "product_type", "coverage_start",
    "coverage_end", "is_active", "member_group_id", "subscriber_id", "metal_tier", "dob",
    "gender", "address_zip", "state", "source_filename", "_ingested_at",
)


def unseen_versions(batch: DataFrame, history: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Batch rows whose version is not stored yet (null-safe anti join)."""
    stored = history.select(*[F.col(c).alias(f"_h_{c}") for c in cols])
    cond = None
    for c in cols:
        e = batch[c].eqNullSafe(stored[f"_h_{c}"])
        cond = e if cond is None else cond & e
    return batch.join(stored, cond, "left_anti")


def _append_versions(previous: DataFrame | None, staged: DataFrame, version: Sequence[str],
                     order: Sequence[OrderItem], sk_name: str, required: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    batch = staged.select(*columns) if columns else staged
    batch = latest_per_key(batch, version, order)
    batch = batch.withColumn(sk_name, version_hash(batch, version, required))
    if previous is None:
        return batch
    # Only the batch's own keys are compared, so a stored history isn't shuffled for a small batch.
    return unseen_versions(batch, semi_join(previous, batch.select(version[0]), version[:1]), version)


def claim_header_history(previous: DataFrame | None, staged: DataFrame) -> DataFrame:
    """New header versions (all versions on a first run).

    Version: claim_id, claim_status, total_charge, updated_at.  Per version the
    earliest load wins, then the greatest file, then the other columns.
    Returns the rows to append; ``previous`` is the stored history or None.
    """
    order = [("_ingested_at", "asc_nulls_last"), ("source_filename", "desc_nulls_last")]
    return _append_versions(previous, staged, HEADER_VERSION, order, "claim_header_sk", ("claim_id",))


def claim_line_history(previous: DataFrame | None, staged: DataFrame) -> DataFrame:
    """New line versions; every re-delivery (new load time) is a version."""
    order = [("source_filename", "desc_nulls_last")]
    return _append_versions(previous, staged, LINE_VERSION, order, "claim_line_sk", ("claim_id",))


def remit_history(previous: DataFrame | None, staged: DataFrame) -> DataFrame:
    """New remit versions; a remit re-delivered in a later load is a second row.

    The columns follow the feed: those it gained come last, those it lost are
    missing.  A lost column that tells versions apart stays, as NULL.  Append the
    rows to a stored history of other columns with ``incremental.append_synced``.
    """
    types = {f.name: f.dataType for f in raw_schema("remits").fields}
    for lost in set(REMIT_VERSION) - set(staged.columns):
        staged = staged.withColumn(lost, F.lit(None).cast(types[lost]))
    if previous is not None:
        for lost in set(REMIT_VERSION) - set(previous.columns):
            previous = previous.withColumn(lost, F.lit(None).cast(types[lost]))
    columns = [c for c in REMIT_HISTORY_COLUMNS if c in staged.columns]
    columns += [c for c in staged.columns if c not in columns]
    order = [("source_filename", "desc_nulls_last")]
    return _append_versions(previous, staged, REMIT_VERSION, order, "remit_sk", (), columns=columns)


def normalize_coverage(staged: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open coverage ends become 9999-12-31; ``is_active`` flags coverage on ``as_of``."""
    end = F.coalesce(F.col("coverage_end"), F.lit(OPEN_COVERAGE_END))
    day = F.lit(as_of).cast("date")
    active = F.when((F.col("coverage_start") <= day) & (day <= end), 1).otherwise(0)
    return staged.withColumn("coverage_end", end).withColumn("is_active", active.cast("int"))


def eligibility_history(previous: DataFrame | None, staged: DataFrame, as_of: _dt.date) -> DataFrame:
    """Merge staged eligibility into the eligibility history.

    Later runs take only rows loaded strictly after the stored watermark.  One
    row per (member, payer, plan, coverage start, file), NULLs equal; the
    latest load wins, then the other columns descending.  Returns the whole
    next state of the table.
    """
    batch = staged if previous is None else newer_than_watermark(staged, previous, "_ingested_at")
    batch = normalize_coverage(batch, as_of).select(*ELIGIBILITY_HISTORY_COLUMNS)
    batch = latest_per_key(batch, ELIGIBILITY_KEY, [("_ingested_at", "desc_nulls_last")])
    if previous is None:
        return batch
    return upsert(previous.select(*ELIGIBILITY_HISTORY_COLUMNS), batch, ELIGIBILITY_KEY, null_safe=True)
