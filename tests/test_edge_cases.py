"""Hand-built inputs with literal expected results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revcycle.functions.keys import version_hash
from revcycle.functions.measures import pct, rounded_ratio
from revcycle.operators import (coverage, enrich, fact, history, incremental, latest, remits, reports,
                                snapshot, staging)
from revcycle.operators.percentiles import exact_percentiles
from tests.rows import D, T0, raw


def test_pct_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 5), (-1, 8)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [D("12.50"), D("33.33"), D("66.67"), D("0.00"), None, None, D("-12.50")]
    money = spark.createDataFrame([(D("0.05"), D("0.10"))], "a decimal(38,2), b decimal(38,2)")
    assert money.select(rounded_ratio(F.col("a"), F.col("b"))).first()[0] == D("0.50")


def test_null_updated_at_is_the_latest_header(spark):
    h = raw(spark, "claim_headers", [
        dict(claim_id="C1", claim_status="Paid", updated_at=dt.datetime(2024, 1, 5)),
        dict(claim_id="C1", claim_status="Pending", updated_at=None),
    ])
    hist = history.claim_header_history(None, staging.stage_claim_headers(h))
    assert hist.count() == 2
    assert latest.latest_claim_headers(hist).first()["claim_status"] == "Pending"


def test_older_header_version_loaded_later_does_not_win(spark):
    h = raw(spark, "claim_headers", [
        dict(claim_id="C1", claim_status="Paid", updated_at=dt.datetime(2024, 1, 9), _ingested_at=T0),
        dict(claim_id="C1", claim_status="Pending", updated_at=dt.datetime(2024, 1, 2),
             _ingested_at=T0 + dt.timedelta(days=3)),
    ])
    hist = history.claim_header_history(None, staging.stage_claim_headers(h))
    assert latest.latest_claim_headers(hist).first()["claim_status"] == "Paid"


def test_change_outside_the_version_adds_no_header_version(spark):
    first = raw(spark, "claim_headers", [dict(claim_id="C1", claim_status="Paid", provider_id="P1",
                                              total_charge=D("10.00"), updated_at=dt.datetime(2024, 1, 2))])
    again = raw(spark, "claim_headers", [dict(claim_id="C1", claim_status="Paid", provider_id="P2",
                                              total_charge=D("10.00"), updated_at=dt.datetime(2024, 1, 2),
                                              _ingested_at=T0 + dt.timedelta(days=1))])
    stored = history.claim_header_history(None, staging.stage_claim_headers(first))
    assert history.claim_header_history(stored, staging.stage_claim_headers(again)).count() == 0


def test_stored_null_claim_does_not_block_new_versions(spark):
    stored = history.claim_header_history(None, staging.stage_claim_headers(
        raw(spark, "claim_headers", [dict(claim_id=None, claim_status="Paid")])))
    assert stored.first()["claim_header_sk"] is None
    new = history.claim_header_history(stored, staging.stage_claim_headers(
        raw(spark, "claim_headers", [dict(claim_id="C9", claim_status="Paid")])))
    assert [r["claim_id"] for r in new.collect()] == ["C9"]


def test_line_keys_without_separator_collide_but_both_rows_stay(spark):
    lines = raw(spark, "claim_lines", [dict(claim_id="C1", line_num=11, charge_amount=D("5.00")),
                                       dict(claim_id="C11", line_num=1, charge_amount=D("5.00"))])
    hist = history.claim_line_history(None, staging.stage_claim_lines(lines)).collect()
    assert len(hist) == 2 and hist[0]["claim_line_sk"] == hist[1]["claim_line_sk"]


def test_version_hash_text_forms(spark):
    df = spark.createDataFrame([("C1", D("1.50"), dt.datetime(2024, 1, 2, 3, 4, 5))],
                               "c string, m decimal(38,2), t timestamp_ntz")
    import hashlib
    expected = hashlib.md5(b"C11.502024-01-02 03:04:05.000").hexdigest()
    assert df.select(version_hash(df, ["c", "m", "t"])).first()[0] == expected


def _remit_rows(spark, rows):
    return staging.stage_remits(raw(spark, "remits", rows))


def test_sums_cover_all_remits_and_final_is_the_latest(spark):
    r = _remit_rows(spark, [
        dict(remit_id="R1", claim_id="C1", line_num=1, paid_amount=D("60.00"), remit_dt=dt.date(2024, 1, 10)),
        dict(remit_id="R2", claim_id="C1", line_num=1, paid_amount=D("20.00"), remit_dt=dt.date(2024, 1, 20)),
    ])
    hist = history.remit_history(None, r)
    t = remits.remit_line_totals(hist).first()
    assert t["paid_amount_sum"] == D("80.00") and t["last_remit_dt"] == dt.date(2024, 1, 20)
    assert latest.latest_remits(hist).first()["paid_amount"] == D("20.00")


def test_redelivered_remit_is_summed_twice(spark):
    r = _remit_rows(spark, [
        dict(remit_id="R1", claim_id="C1", line_num=1, paid_amount=D("60.00"), remit_dt=dt.date(2024, 1, 10)),
        dict(remit_id="R1", claim_id="C1", line_num=1, paid_amount=D("60.00"), remit_dt=dt.date(2024, 1, 10),
             _ingested_at=T0 + dt.timedelta(days=2), source_file="remits/g.csv"),
    ])
    hist = history.remit_history(None, r)
    assert hist.count() == 2
    assert remits.remit_line_totals(hist).first()["paid_amount_sum"] == D("120.00")
    red = remits.redelivered_remits(hist).first()
    assert (red["deliveries"], red["paid_total"], red["excess_paid"]) == (2, D("120.00"), D("60.00"))


def test_latest_denial_code_is_the_latest_remits_even_when_null(spark):
    r = _remit_rows(spark, [
        dict(remit_id="R1", claim_id="C1", line_num=1, paid_amount=D("0.00"), denial_code="CO45",
             remit_dt=dt.date(2024, 1, 10)),
        dict(remit_id="R2", claim_id="C1", line_num=1, paid_amount=D("30.00"), denial_code=None,
             remit_dt=dt.date(2024, 2, 10)),
        dict(remit_id="R3", claim_id="C1", line_num=1, paid_amount=D("5.00"), denial_code="X", remit_dt=None),
    ])
    hist = history.remit_history(None, r)
    assert remits.remit_line_totals(hist).first()["latest_denial_code"] is None
    assert latest.latest_remits(hist).first()["remit_id"] == "R2"
    o = remits.overturned_denials(hist).first()
    assert (o["denied_dt"], o["paid_dt"], o["days_to_overturn"], o["paid_after"]) == (
        dt.date(2024, 1, 10), dt.date(2024, 2, 10), 31, D("30.00"))


def test_remit_tie_goes_to_the_greater_file(spark):
    r = _remit_rows(spark, [
        dict(remit_id="R1", claim_id="C1", line_num=1, paid_amount=D("1.00"), denial_code="A",
             remit_dt=dt.date(2024, 1, 10), source_file="remits/a.csv"),
        dict(remit_id="R2", claim_id="C1", line_num=1, paid_amount=D("2.00"), denial_code="B",
             remit_dt=dt.date(2024, 1, 10), source_file="remits/b.csv"),
    ])
    hist = history.remit_history(None, r)
    assert latest.latest_remits(hist).first()["remit_id"] == "R2"
    assert remits.remit_line_totals(hist).first()["latest_denial_code"] == "B"


def _snap(spark, rows):
    return snapshot.eligibility_snapshot(staging.stage_eligibility(raw(spark, "eligibility", rows)))


def test_snapshot_opens_versions_only_on_tracked_changes(spark):
    base = dict(member_id="M1", payer_id="P1", plan_id="L1", coverage_start=dt.date(2023, 1, 1),
                address_zip="11111")
    def day(n):
        return dt.datetime(2024, 1, n, 4, 0)
    rows = [
        {**base, "_ingested_at": day(1), "source_file": "e/1.csv"},
        {**base, "_ingested_at": day(2), "source_file": "e/2.csv"},                 # unchanged re-send
        {**base, "address_zip": "22222", "_ingested_at": day(3), "source_file": "e/3.csv"},
        {**base, "address_zip": "22222", "coverage_end": dt.date(2024, 6, 30),
         "_ingested_at": day(4), "source_file": "e/4.csv"},                          # end filled in
        {**base, "member_id": "M2", "_ingested_at": day(1)},
    ]
    snap = _snap(spark, rows).where("member_id = 'M1'").orderBy("valid_from").collect()
    assert [r["valid_from"] for r in snap] == [day(1), day(3), day(4)]
    assert [r["valid_to"] for r in snap] == [day(3), day(4), None]
    assert snap[0]["source_filename"] == "e/1.csv"
    dim = snapshot.member_dimension(_snap(spark, rows)).where("member_id = 'M1'").collect()
    assert sum(r["is_current"] for r in dim) == 1
    assert {r["scd_valid_to"] for r in dim if r["is_current"]} == {dt.datetime(9999, 12, 31)}


def test_snapshot_batch_by_batch_equals_replay(spark):
    base = dict(member_id=None, payer_id="P1", plan_id="L1", coverage_start=dt.date(2023, 1, 1))
    b1 = [{**base, "_ingested_at": dt.datetime(2024, 1, 1, 4)}]
    b2 = [{**base, "_ingested_at": dt.datetime(2024, 1, 2, 4)}]
    b3 = [{**base, "state": "NY", "_ingested_at": dt.datetime(2024, 1, 3, 4)}]
    s = None
    for rows in (b1, b2, b3):
        s = snapshot.apply_snapshot_batch(s, staging.stage_eligibility(raw(spark, "eligibility", rows)))
    replay = _snap(spark, b1 + b2 + b3)
    cols = ["member_id", "state", "valid_from", "valid_to"]
    assert sorted(s.select(cols).collect(), key=str) == sorted(replay.select(cols).collect(), key=str)
    assert s.count() == 2


def _fact_inputs(spark, elig_rows, header_extra=None):
    lines = staging.stage_claim_lines(raw(spark, "claim_lines", [
        dict(claim_id="C1", line_num=1, charge_amount=D("100.00"), allowed_amount=D("80.00"),
             paid_amount=D("60.00"))]))
    hdr = dict(claim_id="C1", member_id="M1", payer_id="P1", claim_status="Denied",
               service_from=dt.datetime(2024, 1, 31, 10, 0), updated_at=dt.datetime(2024, 2, 1))
    hdr.update(header_extra or {})
    headers = staging.stage_claim_headers(raw(spark, "claim_headers", [hdr]))
    elig = staging.stage_eligibility(raw(spark, "eligibility", elig_rows))
    lh = latest.latest_claim_lines(history.claim_line_history(None, lines))
    hh = latest.latest_claim_headers(history.claim_header_history(None, headers))
    eh = latest.latest_eligibility(history.eligibility_history(None, elig, dt.date(2025, 7, 1)))
    rh = history.remit_history(None, staging.stage_remits(raw(spark, "remits", [
        dict(remit_id="R0", claim_id="OTHER", line_num=1)])))
    prov = raw(spark, "providers", [dict(provider_id="PX", active_flag=1)])
    enriched = enrich.enrich_claim_lines(lh, hh, eh, remits.remit_line_totals(rh), prov)
    dim = snapshot.member_dimension(snapshot.eligibility_snapshot(elig))
    return enriched, fact.claim_line_fact(enriched, latest.latest_remits(rh), dim)


def test_line_without_remit_keeps_its_own_amounts(spark):
    e = [dict(member_id="M1", payer_id="P1", plan_id="L1", coverage_start=dt.date(2024, 1, 1),
              coverage_end=dt.date(2024, 1, 31))]
    enriched, f = _fact_inputs(spark, e)
    row = enriched.first()
    assert (row["allowed_amount"], row["paid_amount"], row["adjustment_amount"]) == (D("80.00"), D("60.00"), D("0.00"))
    assert row["patient_responsibility_est"] == D("20.00") and row["last_remit_dt"] is None
    # Coverage ends Jan 31; service at 10:00 that day is outside the timestamp range but inside the date range.
    assert row["in_coverage_at_service"] == 0
    frow = f.first()
    assert frow["e_sk"] is not None and frow["paid_amount_final"] == D("60.00")
    from revcycle.operators.quality import check_denied_without_code
    assert check_denied_without_code(f).count() == 1


def test_two_plans_of_one_payer_give_one_line(spark):
    e = [dict(member_id="M1", payer_id="P1", plan_id=p, coverage_start=dt.date(2024, 1, 1)) for p in ("L1", "L2")]
    enriched, f = _fact_inputs(spark, e)
    assert enriched.count() == 1 and enriched.first()["plan_id"] == "L2"
    assert f.count() == 1


def test_percentiles_and_lag_in_calendar_days(spark):
    df = spark.createDataFrame([(1, v) for v in (0, 1, 2, 3)], "g int, v int")
    q = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).first()
    assert q["p50"] == pytest.approx(1.5) and q["p90"] == pytest.approx(2.7)
    lag = spark.createDataFrame([(dt.datetime(2024, 1, 2, 23), dt.date(2024, 1, 3))],
                                "service_from timestamp_ntz, last_remit_dt_final date")
    assert reports.payment_lags(lag).first()["lag"] == 1


def test_empty_fact_gives_zero_counts_and_null_rates(spark, sf001):
    from revcycle import jobs
    empty = jobs.claim_line_fact(spark, sf001).limit(0)
    assert tuple(reports.kpi_denial_rate(empty).first()) == (None, 0, 0)
    assert tuple(reports.kpi_paid_to_billed(empty).first()) == (None, None, None)
    assert reports.kpi_days_to_payment(empty).count() == 1


def test_watermark_skips_rows_at_the_mark(spark):
    stored = raw(spark, "eligibility", [dict(member_id="M1", _ingested_at=T0)])
    batch = raw(spark, "eligibility", [dict(member_id="M1", _ingested_at=T0),
                                       dict(member_id="M2", _ingested_at=T0 + dt.timedelta(seconds=1))])
    assert [r["member_id"] for r in incremental.newer_than_watermark(batch, stored).collect()] == ["M2"]


def test_sync_columns_follows_the_batch(spark):
    prev = spark.createDataFrame([(1, "a")], "k int, old string")
    batch = spark.createDataFrame([(2, 3.5)], "k long, new double")
    out = incremental.append_synced(prev, batch)
    assert out.columns == ["k", "new"] and sorted(out.collect()) == [(1, None), (2, 3.5)]


def test_upsert_keeps_null_keys_and_rejects_repeated_keys(spark):
    prev = spark.createDataFrame([("C1", 1, "old"), (None, 1, "p")], "claim_id string, line_num long, v string")
    batch = spark.createDataFrame([("C1", 1, "new"), (None, 1, "b")], "claim_id string, line_num long, v string")
    out = incremental.upsert(prev, batch, ["claim_id", "line_num"], check_unique=True)
    assert sorted(out.collect(), key=str) == sorted([("C1", 1, "new"), (None, 1, "p"), (None, 1, "b")], key=str)
    dup = batch.unionByName(batch.limit(1))
    with pytest.raises(Exception):
        incremental.upsert(prev, dup, ["claim_id", "line_num"], check_unique=True).collect()


def test_coverage_gaps_merge_touching_periods(spark):
    h = spark.createDataFrame([
        ("M1", "P1", dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
        ("M1", "P1", dt.date(2024, 2, 1), dt.date(2024, 3, 31)),   # touches: no gap
        ("M1", "P1", dt.date(2024, 5, 1), dt.date(9999, 12, 31)),  # gap April
        ("M1", "P1", dt.date(2024, 6, 1), dt.date(2024, 6, 30)),   # inside the open span
    ], "member_id string, payer_id string, coverage_start date, coverage_end date")
    gaps = coverage.coverage_gaps_by_member(h).collect()
    assert [(g["gap_start"], g["gap_end"], g["gap_days"]) for g in gaps] == [
        (dt.date(2024, 4, 1), dt.date(2024, 4, 30), 30)]
