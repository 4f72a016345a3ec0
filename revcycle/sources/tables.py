"""Raw tables on storage, and publishing of results.

A raw table is a Parquet dataset named after its feed under one root folder.
Reads always give the fixed schema, so a projection prunes columns at the
scan and filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.times import moment
from revcycle.schemas import raw_schema


def scan_raw(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read one raw table (``<root>/<feed>.parquet``) under its fixed schema."""
    return spark.read.schema(raw_schema(feed)).parquet(f"{root.rstrip('/')}/{feed}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The six raw tables a build reads."""

    eligibility: DataFrame
    claim_headers: DataFrame
    claim_lines: DataFrame
    remits: DataFrame
    providers: DataFrame
    payers: DataFrame

    def loaded_before(self, ts) -> "Feeds":
        """The feeds as they stood before load time ``ts`` (lookups unchanged)."""
        return self.where(F.col("_ingested_at") < moment(ts))

    def where(self, cut: Column) -> "Feeds":
        """The feeds' rows for which ``cut`` holds (lookups unchanged)."""
        return Feeds(self.eligibility.where(cut), self.claim_headers.where(cut),
                     self.claim_lines.where(cut), self.remits.where(cut),
                     self.providers, self.payers)


def read_feeds(spark: SparkSession, root: str) -> Feeds:
    """All six raw tables under ``root``."""
    return Feeds(*(scan_raw(spark, root, f) for f in
                   ("eligibility", "claim_headers", "claim_lines", "remits", "providers", "payers")))


def read_if_stored(spark: SparkSession, *paths: str) -> DataFrame | None:
    """The Parquet table at ``paths`` with the columns of all its files, or None if nothing is there yet."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Replace the table stored at ``path`` with ``df`` (Parquet)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
