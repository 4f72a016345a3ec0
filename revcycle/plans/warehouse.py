"""The layered build: raw feeds -> staging -> histories -> latest views ->
remit totals -> snapshot -> dimension -> enriched lines -> fact.

``Warehouse`` exposes every layer as a DataFrame.  With a ``store`` folder
each layer is written once as Parquet and read back, so later layers and
reports start from the stored table instead of re-running its lineage, and
a lost executor costs only its own tasks.  Without a store every layer stays
a lazy plan.

Raw claim rows are shuffled once, by claim.  Their stored layers are bucketed by
claim, so the latest views, totals and joins over them need no further shuffle.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.times import moment
from revcycle.operators import enrich, fact, history, latest, remits, snapshot, staging
from revcycle.schemas import FEEDS
from revcycle.sources.tables import Feeds, read_feeds

DEFAULT_AS_OF = _dt.date(2025, 7, 1)
# Headers, lines and remits in one bucket, few enough for a task to sort in memory.
BUCKET_ROWS = 300_000
# Version keys are hex text, which the default codec stores at full length.
STORED_AS = "zstd"


class Warehouse:
    """All derived tables of one set of raw feeds."""

    def __init__(self, spark: SparkSession, feeds: Feeds, as_of: _dt.date = DEFAULT_AS_OF,
                 store: str | None = None):
        self.spark = spark
        self.feeds = feeds
        self.as_of = as_of
        self.store = store.rstrip("/") if store else None

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a layer and read it back, or return it as it is without a store."""
        if self.store is None:
            return df
        path = f"{self.store}/{name}"
        df.write.mode("overwrite").option("compression", STORED_AS).parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets of the layers stored by claim; it follows the raw rows."""
        feeds = (self.feeds.claim_headers, self.feeds.claim_lines, self.feeds.remits)
        return sum(feed.count() for feed in feeds) // BUCKET_ROWS + 1

    def by_claim(self, df: DataFrame) -> DataFrame:
        """``df`` with the rows of a claim in one task, as the stored layers have them."""
        return df if self.store is None else df.repartition(self.buckets, "claim_id")

    def bucketed_name(self, name: str) -> str:
        """The name in the catalog of a layer stored by claim; the catalog knows its buckets."""
        return f"revcycle_{name}_{hashlib.md5(f'{self.store}/{name}'.encode()).hexdigest()}"

    def keep_by_claim(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``keep``, in buckets by claim; ``df`` must come from rows dealt with ``by_claim``."""
        if self.store is None:
            return df
        path, table = f"{self.store}/{name}", self.bucketed_name(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # only the name: the files lie outside the catalog
        (df.write.mode("overwrite").option("path", path).option("compression", STORED_AS)
         .bucketBy(self.buckets, "claim_id").format("parquet").saveAsTable(table))
        return self.spark.table(table)

    def loaded_before(self, ts: _dt.datetime, store: str | None = None) -> Warehouse:
        """The tables as they stood before load time ``ts``, with their own ``store``.

        A version keeps its earliest load, so the claim histories of that time are rows
        of these ones: they are read where they lie, and no raw claim row is shuffled again.
        """
        earlier = Warehouse(self.spark, self.feeds.loaded_before(ts), self.as_of, store)
        earlier.buckets = self.buckets
        for name in ("claim_header_history", "claim_line_history", "remit_history"):
            setattr(earlier, name, getattr(self, name).where(F.col("_ingested_at") < moment(ts)))
        return earlier

    # staging
    @cached_property
    def staged_eligibility(self) -> DataFrame:
        return staging.stage_eligibility(self.feeds.eligibility)

    @cached_property
    def staged_claim_headers(self) -> DataFrame:
        return staging.stage_claim_headers(self.feeds.claim_headers)

    @cached_property
    def staged_claim_lines(self) -> DataFrame:
        return staging.stage_claim_lines(self.feeds.claim_lines)

    @cached_property
    def staged_remits(self) -> DataFrame:
        return staging.stage_remits(self.feeds.remits)

    # histories
    @cached_property
    def claim_header_history(self) -> DataFrame:
        return self.keep_by_claim("claim_header_history", history.claim_header_history(None, self.by_claim(self.staged_claim_headers)))

    @cached_property
    def claim_line_history(self) -> DataFrame:
        return self.keep_by_claim("claim_line_history", history.claim_line_history(None, self.by_claim(self.staged_claim_lines)))

    @cached_property
    def remit_history(self) -> DataFrame:
        return self.keep_by_claim("remit_history", history.remit_history(None, self.by_claim(self.staged_remits)))

    @cached_property
    def eligibility_history(self) -> DataFrame:
        return self.keep("eligibility_history",
                         history.eligibility_history(None, self.staged_eligibility, self.as_of))

    # latest views (lazy over the stored histories)
    @cached_property
    def latest_claim_headers(self) -> DataFrame:
        return latest.latest_claim_headers(self.claim_header_history)

    @cached_property
    def latest_claim_lines(self) -> DataFrame:
        return latest.latest_claim_lines(self.claim_line_history)

    @cached_property
    def latest_remits(self) -> DataFrame:
        return latest.latest_remits(self.remit_history)

    @cached_property
    def latest_eligibility(self) -> DataFrame:
        return latest.latest_eligibility(self.eligibility_history)

    # rollups, snapshot, dimension
    @cached_property
    def remit_line_totals(self) -> DataFrame:
        return self.keep_by_claim("remit_line_totals", remits.remit_line_totals(self.remit_history))

    @cached_property
    def eligibility_snapshot(self) -> DataFrame:
        return self.keep("eligibility_snapshot", snapshot.eligibility_snapshot(self.staged_eligibility))

    @cached_property
    def member_dimension(self) -> DataFrame:
        return self.keep("member_dimension", snapshot.member_dimension(self.eligibility_snapshot))

    # marts
    @cached_property
    def enriched_claim_lines(self) -> DataFrame:
        return self.keep_by_claim("enriched_claim_lines", enrich.enrich_claim_lines(
            self.latest_claim_lines, self.latest_claim_headers, self.latest_eligibility,
            self.remit_line_totals, self.feeds.providers))

    @cached_property
    def claim_line_fact(self) -> DataFrame:
        return self.keep("claim_line_fact", fact.claim_line_fact(
            self.enriched_claim_lines, self.latest_remits, self.member_dimension))


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def input_mark(spark: SparkSession, root: str) -> tuple:
    """A mark of the raw tables' files: their number, and a sum over their paths, lengths and times of change.

    Only the file listing is read.  Any load, withdrawal or rewrite changes the mark.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load([f"{root.rstrip('/')}/{feed}.parquet" for feed in FEEDS]).select("path", "length", "modificationTime"))
    return tuple(listing.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())


# The newest warehouse of each application, input folder and date, with the mark of its input.
_SESSION_WAREHOUSES: dict[tuple, tuple[tuple, Warehouse]] = {}


def warehouse_for(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF) -> Warehouse:
    """The warehouse of the raw tables under ``root``, built once per application and state of these tables.

    After a load the next call starts a new warehouse, so every report sees the
    new rows.  Stored layers go below the session's checkpoint folder, in a folder
    named for this application, the input and its state, so runs never share state.
    """
    app = spark.sparkContext.applicationId
    mark = input_mark(spark, root)
    known, wh = _SESSION_WAREHOUSES.get((app, root, as_of), (None, None))
    if known != mark:
        base = checkpoint_root(spark)
        store = None
        if base:
            tag = hashlib.md5(f"{root}|{as_of}|{mark}".encode()).hexdigest()[:12]
            store = f"{base.rstrip('/')}/revcycle-{app}/{tag}"
        wh = Warehouse(spark, read_feeds(spark, root), as_of, store)
        _SESSION_WAREHOUSES[app, root, as_of] = mark, wh
    return wh
