"""The daily job: apply new load dates to stored tables, each exactly once.

A run takes the next load dates that are not in the ledger, appends their new
versions to the histories, carries the eligibility snapshot on, recomputes the
lines that any of it touched, and records the data tests.  Its last step enters
the dates in the ledger.  A run that stops earlier leaves the stored tables as
they were, and the next run does its dates again.

A table is a row of parts, one per run, each in a folder of its own that is never
changed.  Histories are all their parts; in the other tables a later row replaces
an earlier one of the same key.  Every COMPACT_RUNS runs these are written whole, so
reading them stays cheap.  A run's work therefore follows its batch: stored tables
are scanned, but only the keys of the batch are shuffled.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.joins import semi_join
from revcycle.functions.ordering import latest_per_key
from revcycle.functions.times import moment
from revcycle.operators import enrich, fact, history, incremental, latest, quality, remits, snapshot, staging
from revcycle.plans.build import relations
from revcycle.plans.warehouse import Warehouse
from revcycle.schemas import LINE_KEY
from revcycle.sources.tables import Feeds, publish_table, read_if_stored

HISTORIES = ("claim_header_history", "claim_line_history", "remit_history")
KEYED = {
    "eligibility_history": history.ELIGIBILITY_KEY,
    "eligibility_snapshot": snapshot.VERSION_KEY,
    "enriched_claim_lines": LINE_KEY,
    "claim_line_fact": LINE_KEY,
}
COMPACT_RUNS = 30


class DailyTables:
    """The tables of the daily job below one folder, as of the last finished run."""

    def __init__(self, spark: SparkSession, feeds: Feeds, store: str):
        self.spark, self.feeds, self.store = spark, feeds, store.rstrip("/")

    def ledger(self) -> list:
        """Finished load dates in order: load_date, loaded_until, run, folder, whole (whether the run wrote whole tables)."""
        entries = read_if_stored(self.spark, f"{self.store}/ledger")
        return [] if entries is None else entries.orderBy("loaded_until").collect()  # a row per date

    def table(self, name: str) -> DataFrame | None:
        """A stored table as of the last finished run, None before the first one."""
        entries = self.ledger()
        runs = {e.run: e for e in entries}
        if not runs:
            return None
        if name in HISTORIES:
            return read_if_stored(self.spark, *(f"{self.store}/{e.folder}/{name}" for e in runs.values())).drop("_run")
        start = max(run for run, e in runs.items() if e.whole)
        whole = self.spark.read.parquet(f"{self.store}/{runs[start].folder}/{name}").drop("_run")
        later = [f"{self.store}/{e.folder}/{name}" for run, e in runs.items() if run > start]
        if not later:
            return whole
        changes = latest_per_key(self.spark.read.parquet(*later), KEYED[name], [("_run", "desc_nulls_last")]).drop("_run")
        return incremental.upsert(whole, changes, KEYED[name], null_safe=True)

    def test_counts(self) -> DataFrame | None:
        """The data tests' violations, per finished run that was tested."""
        counts = read_if_stored(self.spark, f"{self.store}/tests")
        return None if counts is None else counts.where(F.col("folder").isin([e.folder for e in self.ledger()])).drop("folder")

    def next_dates(self, limit: int) -> list:
        """The next load dates that no run has finished, with the greatest load time of each."""
        entries = self.ledger()
        times = None
        for feed in (self.feeds.eligibility, self.feeds.claim_headers, self.feeds.claim_lines, self.feeds.remits):
            if entries:
                feed = feed.where(F.col("_ingested_at") > moment(entries[-1].loaded_until))
            part = feed.select("_ingested_at")
            times = part if times is None else times.union(part)
        dates = times.groupBy(F.to_date("_ingested_at").alias("load_date")).agg(F.max("_ingested_at").alias("loaded_until"))
        return dates.orderBy("load_date").limit(limit).collect()

    def run(self, days: int = 1, test: bool = True) -> list[_dt.date]:
        """Apply the next ``days`` load dates in order; returns them, none if all are done.

        Several dates in one run give the same tables as one run each.  A load that
        comes later on a finished date counts as a date of its own.
        """
        dates = self.next_dates(days)
        if not dates:
            return []
        entries = self.ledger()
        number = entries[-1].run + 1 if entries else 1
        whole = number % COMPACT_RUNS == 1
        folder = f"run-{number:06d}-{uuid.uuid4().hex[:8]}"
        self._apply(entries[-1].loaded_until if entries else None, dates[-1], number, whole, folder, test)
        rows = [(d.load_date, d.loaded_until.isoformat(sep=" "), number, folder, whole) for d in dates]
        done = self.spark.createDataFrame(rows, "load_date date, loaded_until string, run int, folder string, whole boolean")
        done.withColumn("loaded_until", F.col("loaded_until").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(
            f"{self.store}/ledger")
        return [d.load_date for d in dates]

    def _apply(self, since: _dt.datetime | None, last, number: int, whole: bool, folder: str, test: bool) -> None:
        """Write one run's part of every table."""
        present = F.col("_ingested_at") <= moment(last.loaded_until)
        new = present if since is None else present & (F.col("_ingested_at") > moment(since))
        batch = Warehouse(self.spark, self.feeds.where(new), last.load_date)
        before = {name: self.table(name) for name in (*HISTORIES, *KEYED)}
        state = Warehouse(self.spark, self.feeds.where(present), last.load_date)

        def put(name: str, changes: DataFrame) -> None:
            """Store a table's changes, and let ``state`` show the table with them."""
            old = before.get(name)
            if old is not None and name in KEYED and whole:
                changes, old = incremental.upsert(old, changes, KEYED[name], null_safe=True), None
            path = publish_table(changes.withColumn("_run", F.lit(number)), f"{self.store}/{folder}/{name}")
            changes = self.spark.read.parquet(path).drop("_run")
            if old is not None:
                changes = (incremental.upsert(old, changes, KEYED[name], null_safe=True) if name in KEYED
                           else old.unionByName(changes, allowMissingColumns=True))
            setattr(state, name, changes)

        put("claim_header_history", history.claim_header_history(before["claim_header_history"], batch.staged_claim_headers))
        put("claim_line_history", history.claim_line_history(before["claim_line_history"], batch.staged_claim_lines))
        put("remit_history", history.remit_history(before["remit_history"], batch.staged_remits))
        put("eligibility_history", history.eligibility_history(None, batch.staged_eligibility, last.load_date))
        put("eligibility_snapshot", snapshot.eligibility_snapshot(batch.staged_eligibility, before["eligibility_snapshot"]))
        state.member_dimension = snapshot.member_dimension(state.eligibility_snapshot)

        lookup = enrich.provider_lookup(self.feeds.providers)
        keys = None
        if since is not None:
            known = self.spark.read.parquet(f"{self.store}/{self.ledger()[-1].folder}/provider_lookup")
            members = batch.staged_eligibility.select("member_id", "payer_id").distinct()
            providers = lookup.exceptAll(known).union(known.exceptAll(lookup))
            keys = publish_table(touched_lines(state, batch, members, providers), f"{self.store}/{folder}/touched_lines")
            keys = self.spark.read.parquet(keys)
        publish_table(lookup, f"{self.store}/{folder}/provider_lookup")
        put("enriched_claim_lines", recomputed_lines(state, keys))
        enriched = self.spark.read.parquet(f"{self.store}/{folder}/enriched_claim_lines").drop("_run")
        newest = state.remit_history
        if keys is not None:
            enriched, newest = semi_join(enriched, keys, LINE_KEY), semi_join(newest, keys, LINE_KEY)
        put("claim_line_fact", fact.claim_line_fact(enriched, latest.latest_remits(newest), state.member_dimension))
        if test:
            counts = quality.quality_report(relations(state)).withColumns({"run": F.lit(number), "folder": F.lit(folder)})
            counts.write.mode("append").parquet(f"{self.store}/tests")


def touched_lines(state: Warehouse, batch: Warehouse, members: DataFrame, providers: DataFrame | None = None) -> DataFrame:
    """Keys of lines with a line, header or remit in ``batch``, or of one of these ``members`` (by payer) or ``providers``."""
    headers = state.claim_header_history
    claims = batch.staged_claim_headers.select("claim_id").union(semi_join(headers, members, ["member_id", "payer_id"]).select("claim_id"))
    if providers is not None:
        claims = claims.union(semi_join(headers, providers, ["provider_id"]).select("claim_id"))
    return (batch.staged_claim_lines.select(*LINE_KEY).union(batch.staged_remits.select(*LINE_KEY))
            .union(semi_join(state.claim_line_history, claims.distinct(), ["claim_id"]).select(*LINE_KEY)).distinct())


def recomputed_lines(state: Warehouse, keys: DataFrame | None) -> DataFrame:
    """Enriched lines of ``keys`` (all if None); each history is cut down to them before its latest rows are picked."""
    lines, headers, paid = state.claim_line_history, state.claim_header_history, state.remit_history
    if keys is not None:
        lines, paid = semi_join(lines, keys, LINE_KEY), semi_join(paid, keys, LINE_KEY)
        headers = semi_join(headers, keys, ["claim_id"])
    return enrich.enrich_claim_lines(latest.latest_claim_lines(lines), latest.latest_claim_headers(headers),
                                     state.latest_eligibility, remits.remit_line_totals(paid), state.feeds.providers)
