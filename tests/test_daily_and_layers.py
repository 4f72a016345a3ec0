"""The daily job over stored tables, and named tables and views."""

import datetime as dt
import random
import uuid

import pytest

from revcycle.operators import quality
from revcycle.plans import daily
from revcycle.plans.daily import DailyTables
from revcycle.plans.layers import publish_layers
from revcycle.plans.warehouse import Warehouse, checkpoint_root
from revcycle.schemas import FEEDS
from revcycle.sources.tables import Feeds
from tests.rows import D, raw


def made_up_feeds(spark, days):
    """A few claims of a few members; every day brings new versions of some of them."""
    pick = random.Random(11)
    rows = {feed: [] for feed in FEEDS}
    rows["providers"] = [{"provider_id": p, "specialty": p.lower()} for p in ("A", "B")]
    for day in range(days):
        for hour in (3, 9):
            at = {"_ingested_at": dt.datetime(2024, 1, 1 + day, hour), "source_file": f"f{day}.{hour}"}
            for _ in range(2):
                claim, member = pick.choice("uvwxyz"), pick.choice(["M1", "M2", None])
                rows["claim_headers"].append({"claim_id": claim, "member_id": member, "payer_id": "P", "provider_id": pick.choice("AB"),
                                              "claim_status": pick.choice(["Paid", "Denied"]), "service_from": dt.datetime(2023, 6, 1),
                                              "updated_at": dt.datetime(2024, 1, pick.randrange(1, 20)), **at})
                rows["claim_lines"].append({"claim_id": claim, "line_num": pick.randrange(2), "charge_amount": D(pick.randrange(99)), **at})
                rows["remits"].append({"remit_id": pick.choice("rst"), "claim_id": claim, "line_num": pick.randrange(2),
                                       "paid_amount": D(pick.randrange(9)), "remit_dt": dt.date(2024, 1, pick.randrange(1, 20)), **at})
            rows["eligibility"].append({"member_id": member, "payer_id": "P", "plan_id": pick.choice("LM"), "state": pick.choice(["ny", "nj"]),
                                        "coverage_start": dt.date(2023, 1, 1), **at})
    return Feeds(**{feed: raw(spark, feed, own) for feed, own in rows.items()})


def same(a, b):
    return sorted(map(str, a.select(b.columns).collect())) == sorted(map(str, b.collect()))


def test_daily_runs_equal_a_rebuild_after_a_stop(spark, monkeypatch):
    feeds = made_up_feeds(spark, 4)
    tables = DailyTables(spark, feeds, f"{checkpoint_root(spark)}/daily-{uuid.uuid4().hex}")
    monkeypatch.setattr(daily, "COMPACT_RUNS", 2)
    assert tables.table("claim_line_fact") is None
    assert len(tables.run(2)) == 2

    def stop(_):
        raise RuntimeError("stopped")

    before = tables.table("claim_line_fact").collect()
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(quality, "quality_report", stop)
        tables.run()
    assert tables.table("claim_line_fact").collect() == before
    assert [tables.run(test=d == 4) for d in (3, 4)] == [[dt.date(2024, 1, d)] for d in (3, 4)]
    assert tables.run() == [] and len(tables.ledger()) == 4
    rebuilt = Warehouse(spark, feeds)
    for name in ("claim_header_history", "claim_line_history", "remit_history", "eligibility_snapshot", "enriched_claim_lines",
                 "claim_line_fact"):
        assert same(tables.table(name), getattr(rebuilt, name)), name
    assert tables.test_counts().groupBy("run").count().orderBy("run").collect() == [(1, 45), (3, 45)]


def test_a_changed_provider_reaches_old_lines(spark):
    feeds = made_up_feeds(spark, 2)
    store = f"{checkpoint_root(spark)}/daily-{uuid.uuid4().hex}"
    DailyTables(spark, feeds, store).run(test=False)
    renamed = Feeds(feeds.eligibility, feeds.claim_headers, feeds.claim_lines, feeds.remits,
                    raw(spark, "providers", [{"provider_id": p, "specialty": "new"} for p in "AB"]), feeds.payers)
    tables = DailyTables(spark, renamed, store)
    tables.run(test=False)
    assert {r.provider_specialty for r in tables.table("claim_line_fact").collect()} == {"new"}


def test_views_follow_appended_rows_and_tables_do_not(spark, tmp_path):
    feeds = made_up_feeds(spark, 2)
    root, prefix = f"{tmp_path}/raw", f"t{uuid.uuid4().hex[:8]}_"
    for feed in FEEDS:
        getattr(feeds, feed).write.parquet(f"{root}/{feed}.parquet")
    for name, text in (("providers", "provider_id,npi,tin,taxonomy,specialty,location_id,active_flag\n" "A,0012,,,file,,1\n"),
                       ("payers", "payer_id,payer_name,payer_group\n" "P,One ,Commercial\n")):
        (tmp_path / f"{name}.csv").write_text(text)
    files = {"provider_lookup": f"{tmp_path}/providers.csv", "payer_lookup": f"{tmp_path}/payers.csv"}
    counts = {r.relation: r for r in publish_layers(spark, root, files, f"{tmp_path}/store", prefix).collect()}
    assert len(counts) == 19 and counts["provider_lookup"].row_count == 1 and counts["latest_remits"].kind == "view"
    assert spark.table(f"{prefix}seeds.provider_lookup").first().npi == "0012"
    rebuilt = Warehouse(spark, Feeds(feeds.eligibility, feeds.claim_headers, feeds.claim_lines, feeds.remits,
                                     spark.table(f"{prefix}seeds.provider_lookup"), feeds.payers))
    for layer, relation, own in (("staging", "stage_eligibility", rebuilt.staged_eligibility),
                                 ("intermediate", "latest_claim_headers", rebuilt.latest_claim_headers),
                                 ("intermediate", "latest_eligibility", rebuilt.latest_eligibility), ("marts", "claim_line_fact", rebuilt.claim_line_fact)):
        assert same(spark.table(f"{prefix}{layer}.{relation}"), own), relation
    raw(spark, "remits", [{"remit_id": "late"}]).write.mode("append").parquet(f"{root}/remits.parquet")
    assert spark.table(f"{prefix}staging.staged_remits").count() == counts["staged_remits"].row_count + 1
    assert spark.table(f"{prefix}intermediate.remit_history").count() == counts["remit_history"].row_count
    again = {r.relation: r.row_count for r in publish_layers(spark, root, files, f"{tmp_path}/store", prefix).collect()}
    assert again["remit_history"] == counts["remit_history"].row_count + 1
