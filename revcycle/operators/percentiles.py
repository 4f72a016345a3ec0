"""Exact continuous percentiles computed as a distributed job.

Values are first counted per (group, value), so each group shrinks to its
distinct values before any shuffle, and a running count over the sorted
distinct values locates the two order statistics around each requested
rank.  Nothing holds a whole group in memory: a hot group costs one sorted,
spillable window partition of its distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Mapping[str, float],
                      count_as: str | None = None, mean_as: str | None = None) -> DataFrame:
    """Continuous percentiles with linear interpolation, one row per group.

    For probability p over n sorted values the position is h = p * (n - 1);
    the result is v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]),
    as a double.  NULL values are ignored.  ``count_as`` adds n and
    ``mean_as`` the mean.  With no groups the result is one row (NULLs when
    there are no values); its distinct values share one window partition.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("_c")))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    ranked = (counts.withColumn("_end", F.sum("_c").over(ordered))
              .withColumn("_n", F.sum("_c").over(whole))
              .withColumn("_begin", F.col("_end") - F.col("_c")))
    v = F.col(value).cast("double")
    aggs = [F.max("_n").alias("_n"), (F.sum(v * F.col("_c")) / F.sum("_c")).alias("_mean")]
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((F.col("_begin") <= lo) & (lo < F.col("_end")), v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((F.col("_begin") <= hi) & (hi < F.col("_end")), v)).alias(f"_{name}_hi"))
    found = ranked.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups]
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo_v, hi_v = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo_v + (h - F.floor(h)) * (hi_v - lo_v)).alias(name))
    if count_as:
        out.append(F.col("_n").alias(count_as))
    if mean_as:
        out.append(F.col("_mean").alias(mean_as))
    return found.select(*out)
