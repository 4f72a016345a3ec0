"""Loads and streams take every file, and results do not depend on the time zone."""

import datetime as dt
import os

import pytest

from revcycle import schemas
from revcycle.functions.times import moment, timestamp_text
from revcycle.operators import incremental, propensity, quality
from revcycle.streaming import feeds, ingest
from tests.rows import T0, raw

GAP = dt.datetime(2024, 3, 10, 2, 30)  # no such local time in New York


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_moments_keep_their_wall_clock_time(new_york):
    row = new_york.range(1).select(moment(GAP).alias("at"), timestamp_text(moment(GAP)).alias("text")).first()
    assert (row["at"], row["text"]) == (GAP, "2024-03-10 02:30:00.000")


def test_watermark_in_another_zone(new_york):
    stored = raw(new_york, "payers", [{"payer_id": "a", "_ingested_at": GAP}])
    batch = raw(new_york, "payers", [{"payer_id": str(m), "_ingested_at": GAP + dt.timedelta(minutes=m)} for m in (-1, 0, 1)])
    assert [r.payer_id for r in incremental.newer_than_watermark(batch, stored).collect()] == ["1"]


def _payers(folder, name, lines, age_days=0):
    path = folder / "payer_master" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("payer_id,payer_name,payer_group\n" + lines)
    if age_days:
        then = dt.datetime.now().timestamp() - 86400 * age_days
        os.utime(path, (then, then))


def test_stream_takes_old_and_nested_files(spark, tmp_path):
    landing, table, progress = tmp_path / "in", f"{tmp_path}/table", f"{tmp_path}/progress"
    _payers(landing, "a.csv", "P1,One,Commercial\n")
    ingest.ingest_new_files(spark, "payers", str(landing), table, progress, T0)
    _payers(landing, "2024/01/02/b.csv", "P2,Two,Medicare\n", age_days=60)
    _payers(landing, "2024/c.csv", "P3,Three,Medicaid\n", age_days=3)
    for _ in range(2):
        ingest.ingest_new_files(spark, "payers", str(landing), table, progress, T0)
    assert sorted(r.payer_id for r in spark.read.parquet(table).collect()) == ["P1", "P2", "P3"]


def test_unreadable_history_is_an_error(spark, tmp_path):
    assert feeds._stored_before(spark, f"{tmp_path}/none", 1) is None
    (tmp_path / "bad" / "_batch=0").mkdir(parents=True)
    (tmp_path / "bad" / "_batch=0" / "x.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        feeds._stored_before(spark, f"{tmp_path}/bad", 1).count()


def test_checks_that_must_fire(spark):
    day = dt.date(2024, 5, 1)
    rows = [("in", day, None, 1), ("early", day + dt.timedelta(1), None, 1), ("late", day - dt.timedelta(9), day - dt.timedelta(1), 1),
            ("no start", None, day - dt.timedelta(1), 1), ("unflagged", day + dt.timedelta(1), None, 0)]
    fact = spark.createDataFrame([(c, 1, dt.datetime(2024, 5, 1), a, b, f) for c, a, b, f in rows],
                                 "claim_id string, line_num long, service_from timestamp_ntz, coverage_start date, coverage_end date, in_coverage_at_service int")
    assert {r.claim_id for r in quality.check_coverage_flag(fact).collect()} == {"early", "late"}
    remits = spark.createDataFrame([("bare", 1, day, None, None, None), ("paid", 1, day, None, 0, None), ("none", 1, None, None, None, None)],
                                   "claim_id string, line_num long, last_remit_dt_final date, allowed_amount_final int, paid_amount_final int, adjustment_amount_final int")
    assert [r.claim_id for r in quality.check_remit_alignment(remits).collect()] == ["bare"]
