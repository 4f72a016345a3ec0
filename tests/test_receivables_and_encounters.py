"""Hand-worked cases of open receivables, payment run-off, hospital stays, repeated services and de-identification."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from revcycle.operators import deidentify, encounters, history, receivables, staging
from tests.rows import D, raw

DAY = dt.date


def at(year, month, day, hour=3):
    return dt.datetime(year, month, day, hour)


def test_later_loads_leave_earlier_month_ends(spark):
    headers = [{"claim_id": c, "payer_id": "P", "claim_status": s, "service_from": at(2024, 1, 10), "updated_at": u, "_ingested_at": t}
               for c, s, u, t in (("a", "Submitted", at(2024, 1, 11), at(2024, 1, 12)), ("a", "Voided", at(2024, 3, 1), at(2024, 3, 2)),
                                  ("a", "Paid", at(2024, 2, 1), at(2024, 4, 2)),  # an older version that came late
                                  ("b", "Submitted", at(2024, 1, 11), at(2024, 1, 12)))]
    lines = [{"claim_id": c, "line_num": 1, "charge_amount": D(n), "paid_amount": p, "_ingested_at": t}
             for c, n, p, t in (("a", 10, None, at(2024, 1, 12)), ("b", 20, None, at(2024, 1, 12)), ("b", 25, None, at(2024, 2, 29, 23)))]
    paid = [{"remit_id": "r", "claim_id": "b", "line_num": 1, "_ingested_at": at(2024, 4, 30)}]

    def aging(until):
        feeds = [[r for r in rows if r["_ingested_at"] < until] for rows in (headers, lines, paid)]
        found = receivables.receivables_aging(
            history.claim_header_history(None, staging.stage_claim_headers(raw(spark, "claim_headers", feeds[0]))),
            history.claim_line_history(None, staging.stage_claim_lines(raw(spark, "claim_lines", feeds[1]))),
            raw(spark, "remits", feeds[2]), DAY(2024, 1, 1), DAY(2024, 5, 1))
        return {(r.month_end, r.age_bucket, r.open_lines, int(r.open_amount)) for r in found.collect()}

    january, february, march = (DAY(2024, 1, 31), "0-30", 2, 30), (DAY(2024, 2, 29), "31-60", 2, 35), (DAY(2024, 3, 31), "61-90", 1, 25)
    assert aging(at(2025, 1, 1)) == {january, february, march}
    assert {r for r in aging(at(2024, 3, 1)) if r[0] <= DAY(2024, 2, 29)} == {january, february}


def test_run_off_of_a_small_triangle(spark):
    fact = spark.createDataFrame([(f"c{m}", 1, at(2024, m, 5)) for m in (1, 2, 3)], "claim_id string, line_num long, service_from timestamp_ntz")
    payments = [(1, 1, 100), (1, 2, 50), (1, 3, 15), (2, 2, 200), (2, 3, 100), (3, 3, 80), (3, 4, 33), (2, 1, 0)]
    remits = [{"remit_id": f"r{k}", "claim_id": f"c{s}", "line_num": 1, "remit_dt": DAY(2024, r, 9), "paid_amount": D(p)}
              for k, (s, r, p) in enumerate(payments)]
    remits += [{**remits[0], "_ingested_at": at(2023, 1, 1), "paid_amount": D(999)}, {"remit_id": "lost", "claim_id": "x", "remit_dt": DAY(2024, 1, 1)}]
    rows = receivables.unpaid_claims_estimate(fact, raw(spark, "remits", remits), DAY(2024, 3, 1)).collect()
    found = {r.service_month.month: (int(r.paid_to_date), r.estimated_total, int(r.paid_since)) for r in rows}
    # Lag 0 to 1 grows by (150 + 300) / (100 + 200), lag 1 to 2 by 165 / 150.
    assert found == {1: (165, 165.0, 0), 2: (300, pytest.approx(330), 0), 3: (80, pytest.approx(80 * 1.5 * 1.1), 33)}


def test_chains_of_claims_are_one_stay(spark):
    def claim(member, first, last, **more):
        return {"claim_id": f"{member}{first}{last}", "member_id": member, "claim_type": "institutional", "place_of_service": "21",
                "service_from": at(2024, *first, 23), "service_to": at(2024, *last, 1), "total_charge": D(1), **more}

    headers = [claim("M", (1, 1), (1, 9)), claim("M", (1, 2), (1, 3)), claim("M", (1, 9), (1, 12)), claim("M", (1, 13), (1, 14)),
               claim("M", (2, 13), (2, 13)), claim("M", (3, 30), (4, 1), total_charge=None), claim("M", (1, 14), (2, 13), claim_status="Voided"),
               claim("M", (1, 12), (1, 11)), claim("M", (1, 12), (1, 13), place_of_service="11"), claim(None, (1, 1), (1, 2))]
    rows = encounters.hospital_readmissions(raw(spark, "claim_headers", headers)).orderBy("admitted_on").collect()
    assert [(r.admitted_on, r.discharged_on, r.claims, r.days_to_next, r.readmitted_30d) for r in rows] == [
        (DAY(2024, 1, 1), DAY(2024, 1, 12), 3, 1, True), (DAY(2024, 1, 13), DAY(2024, 1, 14), 1, 30, True),
        (DAY(2024, 2, 13), DAY(2024, 2, 13), 1, 46, False), (DAY(2024, 3, 30), DAY(2024, 4, 1), 1, None, False)]


FACT = ("claim_id string, line_num long, member_id string, provider_id string, cpt_code string, service_from timestamp_ntz, claim_status string, "
        "modifier1 string, modifier2 string, modifier3 string, modifier4 string, billed_amount decimal(38,2), paid_amount_final decimal(38,2)")


def test_modifiers_are_compared_as_sets(spark):
    def line(claim, modifiers, paid, status="Paid", member="M"):
        return (claim, 1, member, "A", "99213", at(2024, 1, 1), status, *modifiers, D(10), paid)

    lines = [line("a", ["25", None, "LT", None], D(4)), line("b", ["LT", "25", "25", None], D(6)), line("b", [None, None, "25", "LT"], None),
             line("c", ["25", None, None, None], D(9)), line("d", ["76", "25", "LT", None], D(9)), line("e", ["25", "LT", None, None], D(9), "Voided"),
             line("f", [None] * 4, D(-5), None, "N"), line("g", [None] * 4, D(-7), None, "N")]
    rows = encounters.repeated_services(spark.createDataFrame(lines, FACT)).collect()
    assert {(r.member_id, r.modifiers, r.lines, r.claims, int(r.paid_total), int(r.excess_paid)) for r in rows} == {
        ("M", "25,LT", 3, 2, 10, 4), ("N", "", 2, 2, -12, -7)}


def test_keys_need_the_secret_and_places_are_coarse(spark):
    """All persons are made up for the test."""
    secret, day = b"made up for the test", at(2023, 2, 28)
    people = [("1", DAY(1960, 2, 29), "27601-1234", 62, "276"), ("2", DAY(1900, 1, 1), "0361", None, None), ("3", DAY(1920, 1, 1), "03601", 90, "000"),
              ("4", DAY(2023, 3, 1), None, None, None), ("5", None, "x7601", None, None)]
    dimension = spark.createDataFrame([(k, born, "F", "NC", zipped) for k, born, zipped, _, _ in people],
                                      "e_sk string, dob date, gender string, state string, address_zip string")
    fact = spark.createDataFrame([(k, 1, k, "P", "HMO", "x", day, "c", "i", "Paid", D(1), D(1), k) for k, *_ in people] + [
        (None, 1, None, "P", "HMO", "x", None, "c", "i", "Paid", D(1), D(1), None)],
        "claim_id string, line_num long, member_id string, payer_id string, product_type string, provider_specialty string, service_from timestamp_ntz, "
        "cpt_code string, icd_code string, claim_status string, billed_amount decimal(38,2), paid_amount_final decimal(38,2), e_sk string")
    rows = {r.claim_key: r for r in deidentify.deidentified_claim_lines(fact, dimension, secret).collect()}
    for k, _, _, age, area in people:
        row = rows[hmac.new(secret, f"claim:{k}".encode(), hashlib.sha256).hexdigest()]
        assert row.member_key == hmac.new(secret, f"member:{k}".encode(), hashlib.sha256).hexdigest()
        assert (row.age, row.zip3, row.service_year) == (age, area, 2023)
    assert rows[None].member_key is None and rows[None].age is None and len(rows) == 6
    long = b"k" * 100
    assert spark.range(1).select(deidentify.keyed_hash(F.lit("é"), long)).first()[0] == hmac.new(
        long, "é".encode(), hashlib.sha256).hexdigest()
    with pytest.raises(ValueError):
        deidentify.deidentified_claim_lines(fact, dimension, b"short")
