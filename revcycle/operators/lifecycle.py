"""Claim lifecycle over the stored header history, and late-data findings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.times import moment
from revcycle.operators.latest import latest_claim_headers


def claim_status_transitions(header_history: DataFrame) -> DataFrame:
    """Count status changes between consecutive stored versions of each claim."""
    h = header_history.where(F.col("claim_id").isNotNull())
    w = Window.partitionBy("claim_id").orderBy(F.col("updated_at").asc_nulls_last(),
                                               F.col("_ingested_at").asc_nulls_last(),
                                               F.col("claim_header_sk").asc_nulls_last())
    steps = h.select("claim_id", F.lag("claim_status").over(w).alias("from_status"),
                     F.col("claim_status").alias("to_status"), F.row_number().over(w).alias("_pos"))
    steps = steps.where((F.col("_pos") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("claim_id").alias("claims"))


def claim_headers_as_of(header_history: DataFrame, as_of_load: _dt.datetime) -> DataFrame:
    """Latest header per claim as it stood at load time ``as_of_load`` (time travel)."""
    known = header_history.where(F.col("_ingested_at") <= moment(as_of_load))
    return latest_claim_headers(known)


def late_header_versions(header_history: DataFrame) -> DataFrame:
    """Header versions loaded after a newer version of the same claim was already loaded.

    The newest updated_at loaded strictly earlier is a running maximum over
    the claim's distinct load times, so no version is paired with another.
    """
    h = header_history.where(F.col("claim_id").isNotNull())
    per_load = h.groupBy("claim_id", "_ingested_at").agg(F.max("updated_at").alias("_mx"))
    earlier = Window.partitionBy("claim_id").orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_load.select("claim_id", "_ingested_at", F.max("_mx").over(earlier).alias("newest_loaded_updated_at"))
    v = h.where(F.col("updated_at").isNotNull()).select("claim_id", "claim_header_sk", "updated_at", "_ingested_at")
    return (v.join(prior, ["claim_id", "_ingested_at"])
            .where(F.col("newest_loaded_updated_at") > F.col("updated_at"))
            .select("claim_id", "claim_header_sk", "updated_at", "_ingested_at", "newest_loaded_updated_at"))


def late_arriving_lines(raw_lines: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Lines first loaded before any header of their claim, or whose header never came."""
    lines = raw_lines.where(F.col("claim_id").isNotNull()).groupBy("claim_id", "line_num").agg(
        F.min("_ingested_at").alias("line_first_loaded"))
    heads = raw_headers.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.min("_ingested_at").alias("header_first_loaded"))
    df = lines.join(heads, "claim_id", "left")
    late = F.col("header_first_loaded").isNull() | (F.col("header_first_loaded") > F.col("line_first_loaded"))
    return df.where(late).select("claim_id", "line_num", "line_first_loaded", "header_first_loaded",
                                 F.col("header_first_loaded").isNotNull().alias("has_header"))
