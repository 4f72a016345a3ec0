"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw feeds under ``root`` (``<root>/<feed>.parquet``) and
returns a DataFrame.  Jobs over the same folder share one ``Warehouse`` per
Spark application, so the layered build runs once and later jobs read its
stored tables.
"""

from __future__ import annotations

import datetime as _dt
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.times import moment
from revcycle.operators import (coverage, deidentify, encounters, history, incremental, latest, lifecycle, quality,
                                receivables, remits, reports, staging)
from revcycle.plans import withdraw
from revcycle.plans.build import relations
from revcycle.plans.daily import DailyTables
from revcycle.plans.warehouse import Warehouse, warehouse_for
from revcycle.sources.deliveries import load_delivery
from revcycle.sources.tables import publish_table, read_feeds

LOAD_SPLIT = _dt.datetime(2024, 1, 1)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return warehouse_for(spark, root)


# Staging, histories and latest views.

def stage_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).staged_eligibility


def eligibility_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).eligibility_history


def claim_header_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).claim_header_history


def claim_line_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).claim_line_history


def remit_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).remit_history


def latest_claim_headers(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).latest_claim_headers


def latest_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).latest_claim_lines


def latest_remits(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).latest_remits


def latest_eligibility(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).latest_eligibility


def remit_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).remit_line_totals


def eligibility_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).eligibility_snapshot


def member_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).member_dimension


def enrich_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).enriched_claim_lines


def claim_line_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).claim_line_fact


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    f = read_feeds(spark, root)
    return quality.load_counts(f.eligibility, f.claim_headers, f.claim_lines, f.remits)


# KPIs.

def kpi_denial_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_denial_rate(_wh(spark, root).claim_line_fact)


def kpi_paid_to_billed(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_paid_to_billed(_wh(spark, root).claim_line_fact)


def kpi_payer_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_payer_performance(_wh(spark, root).claim_line_fact)


def kpi_paid_by_eligibility_status(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.kpi_paid_by_eligibility_status(wh.claim_line_fact, wh.member_dimension)


def kpi_product_type(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.kpi_product_type(wh.claim_line_fact, wh.member_dimension)


def kpi_high_cost_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_high_cost_members(_wh(spark, root).claim_line_fact)


def kpi_paid_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_paid_by_specialty(_wh(spark, root).claim_line_fact)


def kpi_denials_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_denials_by_specialty(_wh(spark, root).claim_line_fact)


def kpi_code_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_code_utilization(_wh(spark, root).claim_line_fact)


def kpi_monthly_paid(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_monthly_paid(_wh(spark, root).claim_line_fact)


def kpi_monthly_denials(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_monthly_denials(_wh(spark, root).claim_line_fact)


def kpi_days_to_payment(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_days_to_payment(_wh(spark, root).claim_line_fact)


def kpi_eligibility_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_eligibility_mismatch(_wh(spark, root).claim_line_fact)


def kpi_eligibility_gaps(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.kpi_eligibility_gaps(wh.claim_line_fact, wh.member_dimension)


# Analyses over the fact, dimension and histories.

def top_denial_codes(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_denial_codes(_wh(spark, root).claim_line_fact)


def billed_allowed_paid(spark: SparkSession, root: str) -> DataFrame:
    return reports.billed_allowed_paid(_wh(spark, root).claim_line_fact)


def utilization_by_specialty(spark: SparkSession, root: str) -> DataFrame:
    return reports.utilization_by_specialty(_wh(spark, root).claim_line_fact)


def active_members(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2024, 6, 30)) -> DataFrame:
    return reports.active_members(_wh(spark, root).member_dimension, as_of)


def claim_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return reports.claim_lifecycle(_wh(spark, root).claim_line_fact)


def claim_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.claim_status_transitions(_wh(spark, root).claim_header_history)


def overturned_denials(spark: SparkSession, root: str) -> DataFrame:
    return remits.overturned_denials(_wh(spark, root).remit_history)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return remits.payment_reconciliation(read_feeds(spark, root).remits)


def claim_headers_as_of(spark: SparkSession, root: str,
                        as_of_load: _dt.datetime = _dt.datetime(2024, 1, 1)) -> DataFrame:
    df = lifecycle.claim_headers_as_of(_wh(spark, root).claim_header_history, as_of_load)
    return df.select("claim_id", "member_id", "payer_id", "claim_status", "total_charge", "updated_at",
                     "source_filename", "_ingested_at")


def coverage_gaps_by_member(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_gaps_by_member(_wh(spark, root).eligibility_history)


def member_months(spark: SparkSession, root: str) -> DataFrame:
    return coverage.member_months(_wh(spark, root).eligibility_history)


def pmpm_by_payer_product(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return coverage.pmpm_by_payer_product(wh.claim_line_fact, coverage.member_months(wh.eligibility_history))


def denial_rate_by_payer_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_rate_by_payer_month(_wh(spark, root).claim_line_fact)


def payment_lag_by_payer(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_lag_by_payer(_wh(spark, root).claim_line_fact)


def provider_scorecard(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.provider_scorecard(wh.claim_line_fact, wh.feeds.providers)


def patient_responsibility_by_member(spark: SparkSession, root: str) -> DataFrame:
    return reports.patient_responsibility_by_member(_wh(spark, root).enriched_claim_lines)


def allowed_variance_by_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.allowed_variance_by_code(_wh(spark, root).claim_line_fact)


def charge_outliers_by_code(spark: SparkSession, root: str) -> DataFrame:
    return reports.charge_outliers_by_code(_wh(spark, root).claim_line_fact)


def monthly_paid_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_paid_trend(_wh(spark, root).claim_line_fact)


def redelivered_remits(spark: SparkSession, root: str) -> DataFrame:
    return remits.redelivered_remits(_wh(spark, root).remit_history)


def remit_reversals(spark: SparkSession, root: str) -> DataFrame:
    return remits.remit_reversals(_wh(spark, root).remit_history)


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    f = read_feeds(spark, root)
    return lifecycle.late_arriving_lines(f.claim_lines, f.claim_headers)


def late_header_versions(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.late_header_versions(_wh(spark, root).claim_header_history)


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return receivables.receivables_aging(wh.claim_header_history, wh.claim_line_history, wh.feeds.remits)


def unpaid_claims_estimate(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return receivables.unpaid_claims_estimate(wh.claim_line_fact, wh.feeds.remits)


def other_payer_coverage(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return coverage.other_payer_coverage(wh.claim_line_fact, wh.feeds.eligibility)


def retroactive_coverage_changes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return coverage.retroactive_coverage_changes(wh.claim_line_fact, wh.feeds.eligibility)


def payment_restatement(spark: SparkSession, root: str, first: _dt.datetime = _dt.datetime(2024, 7, 1),
                        second: _dt.datetime = _dt.datetime(2025, 1, 1)) -> DataFrame:
    """Payments as reported at the ``first`` and the ``second`` closing, each over the rows loaded before it.

    Both closings share the claim histories of the later one.
    """
    loaded = Warehouse(spark, read_feeds(spark, root).loaded_before(max(first, second)), store=_scratch(spark, "histories"))
    before, after = (loaded.loaded_before(closing, _scratch(spark, "closing")).claim_line_fact for closing in (first, second))
    return receivables.payment_restatement(before, after)


def denial_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    return reports.denial_hot_spots(_wh(spark, root).claim_line_fact)


def hospital_readmissions(spark: SparkSession, root: str) -> DataFrame:
    return encounters.hospital_readmissions(_wh(spark, root).latest_claim_headers)


def repeated_services(spark: SparkSession, root: str) -> DataFrame:
    return encounters.repeated_services(_wh(spark, root).claim_line_fact)


def deidentified_claim_lines(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """The de-identified fact, stored as a table of its own.

    Without a ``secret`` each extract gets a new random one, so keys link no two extracts.
    """
    wh = _wh(spark, root)
    lines = deidentify.deidentified_claim_lines(wh.claim_line_fact, wh.member_dimension, secret or secrets.token_bytes(32))
    return spark.read.parquet(publish_table(lines, _scratch(spark, "deidentified")))


# Data tests and reconciliation.

def check_denied_without_code(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_denied_without_code(_wh(spark, root).claim_line_fact)


def check_coverage_flag(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_coverage_flag(_wh(spark, root).claim_line_fact)


def check_remit_alignment(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_remit_alignment(_wh(spark, root).claim_line_fact)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per declared test; each run's report is stored in a folder of its own."""
    report = quality.quality_report(relations(_wh(spark, root)))
    return spark.read.parquet(publish_table(report, _scratch(spark, "quality-report")))


def duplicate_key_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_values(relations(_wh(spark, root)))


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    raw = {"claims_header": wh.feeds.claim_headers, "claims_line": wh.feeds.claim_lines,
           "eligibility": wh.feeds.eligibility, "remits": wh.feeds.remits}
    inter = {"claims_header": wh.claim_header_history, "claims_line": wh.claim_line_history,
             "eligibility": wh.eligibility_history, "remits": wh.remit_history}
    final = {"claims_header": wh.latest_claim_headers, "claims_line": wh.enriched_claim_lines,
             "eligibility": wh.latest_eligibility, "remits": wh.latest_remits}
    return quality.reconcile_layers(raw, inter, final)


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.referential_orphans(wh.latest_claim_headers, wh.latest_claim_lines, wh.latest_remits,
                                       wh.feeds.eligibility, wh.feeds.providers, wh.feeds.payers)


# Incremental operators replayed over the load history.

def upsert_by_key(spark: SparkSession, root: str, split: _dt.datetime = LOAD_SPLIT) -> DataFrame:
    """Merge the latest lines loaded from ``split`` on into those loaded before it."""
    lines = staging.stage_claim_lines(read_feeds(spark, root).claim_lines)
    cut = F.col("_ingested_at") < moment(split)
    previous = latest.latest_claim_lines(history.claim_line_history(None, lines.where(cut)))
    batch = latest.latest_claim_lines(history.claim_line_history(None, lines.where(~cut)))
    merged = incremental.upsert(previous, batch, ["claim_id", "line_num"], check_unique=True)
    return merged.select("claim_id", "line_num", "cpt_code", "units", "charge_amount", "allowed_amount",
                         "paid_amount", "source_filename", "_ingested_at")


def watermark_filter(spark: SparkSession, root: str, split: _dt.datetime = LOAD_SPLIT) -> DataFrame:
    """Eligibility rows loaded strictly after the high-water mark of rows stored before ``split``."""
    elig = read_feeds(spark, root).eligibility
    stored = elig.where(F.col("_ingested_at") < moment(split))
    return incremental.newer_than_watermark(elig, stored, "_ingested_at").select(
        "member_id", "plan_id", "payer_id", "coverage_start", "coverage_end", "source_file", "_ingested_at")


# Composed plans: full build and incremental refresh.

REFRESH_SINCE = _dt.datetime(2024, 7, 1)
ALL_DATES = 1_000_000


def _scratch(spark: SparkSession, tag: str) -> str:
    import uuid
    from revcycle.plans.warehouse import checkpoint_root
    base = checkpoint_root(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    return f"{base.rstrip('/')}/{tag}-{uuid.uuid4().hex[:12]}"


def full_refresh_build(spark: SparkSession, root: str) -> DataFrame:
    """Build every layer from the raw tables into a new folder and return the stored fact."""
    from revcycle.plans.build import full_refresh_build as build
    return build(spark, root, _scratch(spark, "build"))


def _run_twice(spark: SparkSession, root: str, since: _dt.datetime) -> DailyTables:
    """Daily tables built from the loads before ``since``, then brought up to date with all later loads in one run."""
    feeds, store = read_feeds(spark, root), _scratch(spark, "daily")
    DailyTables(spark, feeds.loaded_before(since), store).run(ALL_DATES, test=False)
    tables = DailyTables(spark, feeds, store)
    tables.run(ALL_DATES, test=False)
    return tables


def refresh_enriched_incremental(spark: SparkSession, root: str,
                                 since: _dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Enriched lines as of ``since``, refreshed with every later load."""
    return _run_twice(spark, root, since).table("enriched_claim_lines").select(
        "claim_id", "line_num", "member_id", "payer_id", "plan_id", "allowed_amount", "paid_amount",
        "adjustment_amount", "latest_denial_code", "last_remit_dt", "denial_flag", "_ingested_at_hwm")


def refresh_fact_incremental(spark: SparkSession, root: str, since: _dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Claim-line fact as of ``since``, refreshed with every later load."""
    return _run_twice(spark, root, since).table("claim_line_fact").select(
        "claim_id", "line_num", "member_id", "payer_id", "plan_id", "claim_status", "billed_amount",
        "paid_amount_claim", "paid_amount_final", "latest_denial_code_final", "last_remit_dt_final", "e_sk")


def daily_incremental_run(spark: SparkSession, root: str, single_days: int = 2) -> DataFrame:
    """The fact after the daily job has taken every load date, the last ``single_days`` in a run each.

    A new store catches up on all earlier dates in its first run.
    """
    tables = DailyTables(spark, read_feeds(spark, root), _scratch(spark, "daily"))
    tables.run(max(1, len(tables.next_dates(ALL_DATES)) - single_days))
    while tables.run():
        pass
    return tables.table("claim_line_fact").select(
        "claim_id", "line_num", "member_id", "payer_id", "plan_id", "claim_status", "billed_amount", "paid_amount_final",
        "latest_denial_code_final", "last_remit_dt_final", "e_sk")


WITHDRAWN_LOADS = (_dt.datetime(2024, 3, 1), _dt.datetime(2024, 4, 1))


def withdraw_files(spark: SparkSession, root: str, files: DataFrame | None = None) -> DataFrame:
    """The fact after ``files`` (a column source_file) have been taken out of every stored table.

    By default all files with a row loaded in March 2024.
    """
    wh = _wh(spark, root)
    if files is None:
        since, until = map(moment, WITHDRAWN_LOADS)
        loads = wh.feeds.where((F.col("_ingested_at") >= since) & (F.col("_ingested_at") < until))
        files = (loads.eligibility.select("source_file").union(loads.claim_headers.select("source_file"))
                 .union(loads.claim_lines.select("source_file")).union(loads.remits.select("source_file")).distinct())
    return withdraw.withdraw_files(wh, files, _scratch(spark, "withdrawn")).claim_line_fact.select(
        "claim_id", "line_num", "member_id", "payer_id", "plan_id", "claim_status", "billed_amount", "paid_amount_final",
        "latest_denial_code_final", "last_remit_dt_final", "source_filename", "e_sk")


def deliveries_to_reports(spark: SparkSession, root: str, deliveries: Sequence[str]) -> DataFrame:
    """Load each folder of delivered files into the raw tables below ``root``, and report payer performance after each.

    The tables of providers and payers must be there already.
    """
    reported = None
    for number, delivery in enumerate(deliveries, 1):
        load_delivery(spark, delivery, root)
        report = kpi_payer_performance(spark, root).select(F.lit(number).alias("delivery"), "*")
        report = spark.read.parquet(publish_table(report, _scratch(spark, "payer-performance")))
        reported = report if reported is None else reported.unionByName(report)
    return reported


# Approximate aggregates.

def approx_distinct_members_by_payer(spark: SparkSession, root: str) -> DataFrame:
    from revcycle.operators import approx
    return approx.approx_distinct_members_by_payer(_wh(spark, root).claim_line_fact)


def approx_days_to_payment_percentiles(spark: SparkSession, root: str) -> DataFrame:
    from revcycle.operators import approx
    return approx.approx_days_to_payment_percentiles(_wh(spark, root).claim_line_fact)


def approx_top_cpt_codes(spark: SparkSession, root: str) -> DataFrame:
    from revcycle.operators import approx
    return approx.approx_top_cpt_codes(_wh(spark, root).claim_line_fact)


def denial_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Denial probability per fact line from a model trained on earlier service dates."""
    from revcycle.operators import propensity
    return propensity.denial_propensity_model(_wh(spark, root).claim_line_fact)
