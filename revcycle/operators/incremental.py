"""Incremental table operators: watermark filter, merge on key, column sync.

These replace a warehouse's incremental materialisations with plain
DataFrame algebra on Parquet: the caller passes the stored state and a
batch, and gets the next state (or the rows to append).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.times import moment
from revcycle.schemas import MISSING_LOAD_TIME


def high_water_mark(previous: DataFrame, col: str = "_ingested_at"):
    """Greatest value of ``col`` in the stored table, 1900-01-01 when empty."""
    value = previous.agg(F.max(col)).first()[0]
    return MISSING_LOAD_TIME if value is None else value


def newer_than_watermark(batch: DataFrame, previous: DataFrame | None, col: str = "_ingested_at") -> DataFrame:
    """Batch rows strictly newer than the stored maximum of ``col``.

    No filter on a first run (``previous`` None).  The watermark is a one-row
    aggregate turned into a literal, so the filter reaches the Parquet scan.
    """
    if previous is None:
        return batch
    return batch.where(F.col(col) > moment(high_water_mark(previous, col)))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = e if cond is None else cond & e
    return cond


def fail_on_repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raise at run time if two batch rows share a key with no NULL part.

    The check rides inside the plan (a count per key window that the merge's
    shuffle on the same key reuses), so it costs no separate job.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    guard = F.when((n > 1) & ~has_null, F.raise_error(F.lit("merge batch repeats a key: " + ",".join(keys))))
    return batch.withColumn("_dup_guard", guard).where(F.col("_dup_guard").isNull()).drop("_dup_guard")


def upsert(previous: DataFrame, batch: DataFrame, keys: Sequence[str], null_safe: bool = False,
           check_unique: bool = False) -> DataFrame:
    """Merge ``batch`` into ``previous`` on ``keys``: replace matches, insert new, never delete.

    With ``null_safe`` False a key holding NULL never matches, so such rows
    on both sides are kept.  ``check_unique`` fails the job when the batch
    repeats a non-NULL key.
    """
    if check_unique:
        batch = fail_on_repeated_keys(batch, keys)
    kept = previous.join(batch.select(*keys), _key_match(previous, batch, keys, null_safe), "left_anti")
    return kept.unionByName(batch.select(*previous.columns) if set(previous.columns) == set(batch.columns)
                            else batch, allowMissingColumns=True)


def sync_columns(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Align the stored table with a batch's column set and types.

    Columns new in the batch are NULL in old rows, columns the batch lost are
    dropped, and old values are cast to the batch's types.
    """
    have = set(previous.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in batch.schema.fields]
    return previous.select(*cols)


def append_synced(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """All stored rows plus all batch rows, in the batch's column set."""
    return sync_columns(previous, batch).unionByName(batch)
