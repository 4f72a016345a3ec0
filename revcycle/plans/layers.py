"""Tables and views by name, in one database per layer, for analysts who write SQL.

Tables are stored once per build, in a folder of their own, and their names then point
to it; so a query that still reads the last build is not disturbed.  Views hold no rows:
they read the raw tables or the stored histories whenever they are queried.  Tables that
are stored by claim keep their buckets under these names, so the views of the latest
headers, lines and remits shuffle no rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.ordering import OrderItem
from revcycle.operators import latest
from revcycle.plans.warehouse import DEFAULT_AS_OF, Warehouse
from revcycle.schemas import business_schema, raw_schema
from revcycle.sources.files import load_lookup
from revcycle.sources.tables import publish_table, read_feeds

LOOKUPS = {"provider_lookup": "providers", "payer_lookup": "payers"}
# Relation -> raw table.
STAGED = {"stage_eligibility": "eligibility", "staged_claim_headers": "claim_headers", "staged_claim_lines": "claim_lines",
          "staged_remits": "remits"}
CLEANED = ("first_name", "last_name", "state")
# Relation -> layer, and the warehouse's name of the table.
TABLES = {
    "eligibility_history": ("intermediate", "eligibility_history"),
    "claim_header_history": ("intermediate", "claim_header_history"),
    "claim_line_history": ("intermediate", "claim_line_history"),
    "remit_history": ("intermediate", "remit_history"),
    "remit_line_totals": ("intermediate", "remit_line_totals"),
    "enrich_claim_lines": ("intermediate", "enriched_claim_lines"),
    "eligibility_snapshot": ("snapshots", "eligibility_snapshot"),
    "member_dimension": ("marts", "member_dimension"),
    "claim_line_fact": ("marts", "claim_line_fact"),
}
# Relation -> stored table, its version key, the business key and the order of preference.
LATEST = {
    "latest_eligibility": ("eligibility_history", None, ["member_id", "payer_id", "plan_id"], latest.ELIGIBILITY_ORDER),
    "latest_claim_headers": ("claim_header_history", "claim_header_sk", ["claim_id"], latest.HEADER_ORDER),
    "latest_claim_lines": ("claim_line_history", "claim_line_sk", ["claim_id", "line_num"], latest.LINE_ORDER),
    "latest_remits": ("remit_history", "remit_sk", ["claim_id", "line_num"], latest.REMIT_ORDER),
}
LAYERS = ("seeds", "staging", "intermediate", "snapshots", "marts")


def staging_sql(feed: str, path: str) -> str:
    """A raw table's rows with names and states cleaned and the file column renamed."""
    columns = [f"upper(trim({c})) AS {c}" if feed == "eligibility" and c in CLEANED
               else "source_file AS source_filename" if c == "source_file" else c for c in raw_schema(feed).fieldNames()]
    return f"SELECT {', '.join(columns)} FROM parquet.`{path}`"


def latest_sql(table: str, columns: Sequence[str], keys: Sequence[str], order: Sequence[OrderItem]) -> str:
    """The first row per key by ``order``, then by the other columns descending."""
    used = {*keys, *(name for name, _ in order)}
    order = [*order, *((c, "desc_nulls_last") for c in columns if c not in used)]
    by = ", ".join(f"{name} {direction.replace('_', ' ')}" for name, direction in order)
    names = ", ".join(columns)
    return (f"SELECT {names} FROM (SELECT {names}, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {by}) AS place "
            f"FROM {table}) WHERE place = 1")


def publish_layers(spark: SparkSession, raw_root: str, lookup_files: dict[str, str], store: str, prefix: str = "",
                   as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build every table below ``store`` and name all relations ``<prefix><layer>.<relation>``.

    ``lookup_files`` has the CSV file of provider_lookup and of payer_lookup; enrichment
    uses the loaded provider_lookup.  A later build with the same ``prefix`` takes the
    names over and leaves the old files in place.  Returns a row per relation with its
    layer, kind (table or view) and number of rows.
    """
    build = f"{store.rstrip('/')}/build-{uuid.uuid4().hex[:12]}"
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{store.rstrip('/')}/{prefix}{layer}'")
    published = []

    def name_table(layer: str, relation: str, path: str, like: str | None = None) -> None:
        """Point a name to the files at ``path``; they have the columns and buckets of the table ``like``, if given."""
        spark.sql(f"DROP TABLE IF EXISTS {prefix}{layer}.{relation}")  # only the name: the files lie outside the catalog
        kind = f"LIKE {like}" if like else "USING parquet"
        spark.sql(f"CREATE TABLE {prefix}{layer}.{relation} {kind} LOCATION '{path}'")
        published.append((layer, relation, "table"))

    for relation, feed in LOOKUPS.items():
        rows = load_lookup(spark, lookup_files[relation], business_schema(feed))
        name_table("seeds", relation, publish_table(rows, f"{build}/{relation}"))
    feeds = replace(read_feeds(spark, raw_root), providers=spark.table(f"{prefix}seeds.provider_lookup"))
    tables = Warehouse(spark, feeds, as_of, store=build)
    for relation, (layer, stored) in TABLES.items():
        getattr(tables, stored)
        own = tables.bucketed_name(stored)
        name_table(layer, relation, f"{build}/{stored}", own if spark.catalog.tableExists(own) else None)
    for relation, feed in STAGED.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}staging.{relation} AS {staging_sql(feed, f'{raw_root}/{feed}.parquet')}")
        published.append(("staging", relation, "view"))
    for relation, (stored, version_key, keys, order) in LATEST.items():
        table = f"{prefix}intermediate.{stored}"
        columns = [c for c in spark.table(table).columns if c != version_key]
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}intermediate.{relation} AS {latest_sql(table, columns, keys, order)}")
        published.append(("intermediate", relation, "view"))
    counts = None
    for layer, relation, kind in published:
        own = spark.table(f"{prefix}{layer}.{relation}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(relation).alias("relation"), F.lit(kind).alias("kind"), "row_count")
        counts = own if counts is None else counts.unionByName(own)
    return counts
