"""The denial model: held-out accuracy on built rows with a known signal, and sane scores on the fact."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revcycle import jobs
from revcycle.operators.propensity import denial_propensity_model, holdout_auc

FACT_COLS = ("claim_id string, line_num bigint, service_from timestamp_ntz, cpt_code string, icd_code string, "
             "provider_specialty string, payer_id string, product_type string, claim_type string, pos_code string, "
             "in_coverage_at_service int, units bigint, billed_amount decimal(38,2), claim_status string, "
             "latest_denial_code_final string")


def test_model_learns_a_planted_signal(spark):
    # Made-up lines for the test: code 99999 is denied most of the time, other codes rarely.
    rows = []
    for i in range(2000):
        code = "99999" if i % 4 == 0 else f"1000{i % 7}"
        denied = (code == "99999") != (i % 10 == 3)
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 360)
        rows.append((f"C{i}", 1, day, code, "A00", "Cardiology", f"PAY{i % 3}", "HMO", "professional", "11",
                     1, 1, Decimal("100.00"), "Denied" if denied else "Paid", None))
    fact = spark.createDataFrame(rows, FACT_COLS)
    scored = denial_propensity_model(fact, cutoff=dt.date(2024, 10, 1))
    assert scored.where(F.col("split") == "holdout").count() > 0
    # 10 % of labels are flipped, so the best possible AUC here is about 0.857.
    assert holdout_auc(scored) > 0.8


def test_scores_every_fact_line_with_calibrated_probabilities(spark, sf001):
    scored = jobs.denial_propensity_model(spark, sf001)
    fact = jobs.claim_line_fact(spark, sf001)
    assert scored.count() == fact.count()
    held = scored.where(F.col("split") == "holdout").agg(F.avg("denial_probability"), F.avg("denied")).first()
    assert 0.0 <= held[0] <= 1.0 and abs(held[0] - held[1]) < 0.1
