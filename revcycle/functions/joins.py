"""Join helpers that keep skew and broadcast size under control."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 1_000_000


def small_enough_to_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, counting no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(df: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only after checking its row count."""
    if small_enough_to_broadcast(lookup, max_rows):
        lookup = F.broadcast(lookup)
    return df.join(lookup, on, how)


def semi_join(df: DataFrame, keys: DataFrame, cols: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``cols`` occur in ``keys`` (``"left_anti"``: do not), NULLs equal to each other."""
    keys = keys.select(*[F.col(c).alias(f"_key_{c}") for c in cols])
    match = F.lit(True)
    for c in cols:
        match = match & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    return df.join(keys, match, how)


def join_line_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join of ``facts``, one row per (claim_id, line_num), to ``lines``.

    The claim alone is the join key and line numbers are compared within it, so
    tables that are both dealt by claim join without a shuffle.  Spark would deal
    them again for a join on both columns.
    """
    facts = facts.withColumnsRenamed({"claim_id": "_fact_claim", "line_num": "_fact_line"})
    same_line = F.col("line_num").between(F.col("_fact_line"), F.col("_fact_line"))
    return lines.join(facts, (F.col("claim_id") == F.col("_fact_claim")) & same_line, "left").drop("_fact_claim", "_fact_line")


def any_null(cols: Sequence[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def join_candidates(df: DataFrame, candidates: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str,
                    spread: Sequence[str]) -> DataFrame:
    """Add ``name``: all candidates of a row's key as one array of structs, greatest first, or NULL.

    Every row of ``df`` stays one row, so the best candidate is picked from the
    array, without a window over the key, and Spark may split a hot key's rows
    over several tasks.  A NULL key part matches nothing; such rows are dealt
    by ``spread`` instead of all meeting in one task.  A key's candidates must
    be few, like the plans or versions of one member.
    """
    lists = (candidates.where(~any_null(keys)).groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
             .agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias(name),
                  F.min(F.lit(0).cast("long")).alias("_key_deal")))
    df = df.withColumn("_deal", F.when(any_null(keys), F.xxhash64(*spread)).otherwise(0))
    match = F.col("_deal") == F.col("_key_deal")
    for k in keys:
        match = match & (F.col(k) == F.col(f"_key_{k}"))
    return df.join(lists, match, "left").drop("_deal", "_key_deal", *[f"_key_{k}" for k in keys])
