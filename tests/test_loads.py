"""Records over several lines, columns that come and go, and layers that follow new loads."""

import datetime as dt
import json

import pytest

from revcycle import jobs
from revcycle.operators import history, incremental, staging
from revcycle.schemas import FEEDS
from tests.rows import D, T0, raw


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")


def _headers(*names):
    return [{"claim_id": n, "claim_status": "Paid", "updated_at": "2024-01-02 03:04:05", "total_charge": "n/a"} for n in names]


def test_remit_history_follows_the_feed(spark):
    def staged(rows):
        return staging.stage_remits(raw(spark, "remits", rows))

    stored = history.remit_history(None, staged([{"remit_id": "r1", "paid_amount": D(1), "trace_number": "t"}]))
    batch = staged([{"remit_id": "r1", "paid_amount": D(1)}, {"remit_id": "r2"}]).drop("trace_number", "adj_amount")
    new = history.remit_history(stored, batch.withColumn("channel", batch["remit_id"]))
    assert [(r.remit_id, r.channel, r.adj_amount) for r in new.collect()] == [("r2", "r2", None)]
    rows = {r.remit_id: r for r in incremental.append_synced(stored, new).collect()}
    assert rows["r1"].channel is None and rows["r2"].channel == "r2" and "trace_number" not in rows["r1"]


def test_reports_follow_new_loads(spark, tmp_path):
    root = str(tmp_path / "new tables")

    def load(feed, rows):
        raw(spark, feed, rows).write.mode("append").parquet(f"{root}/{feed}.parquet")

    for feed in FEEDS:
        spark.createDataFrame([], raw(spark, feed, []).schema).write.parquet(f"{root}/{feed}.parquet")
    load("claim_headers", [{"claim_id": "c", "payer_id": "p", "claim_status": "Paid"}])
    load("claim_lines", [{"claim_id": "c", "line_num": 1, "charge_amount": D(10)}])
    assert jobs.kpi_paid_to_billed(spark, root).first().total_billed == 10
    assert jobs.latest_remits(spark, root).count() == 0
    later = T0 + dt.timedelta(days=1)
    load("claim_lines", [{"claim_id": "c", "line_num": 2, "charge_amount": D(5), "_ingested_at": later}])
    load("remits", [{"remit_id": "r", "claim_id": "c", "line_num": 1, "paid_amount": D(4), "_ingested_at": later}])
    assert jobs.latest_remits(spark, root).count() == 1
    row = jobs.kpi_paid_to_billed(spark, root).first()
    assert (row.total_billed, row.total_paid) == (15, 4)
    assert jobs.warehouse_for(spark, root) is jobs.warehouse_for(spark, root)
