"""Total orders and top-1-per-key selection.

Every "latest row" in the pipeline is chosen by an explicit total order: the
business ordering first, then every remaining column descending with NULL
last, so ties never depend on row order or partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An order item is (column name, direction) where direction is one of the
# Column sort methods: "desc_nulls_first", "desc_nulls_last",
# "asc_nulls_first", "asc_nulls_last".
OrderItem = tuple[str, str]


def order_columns(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> list[Column]:
    """The given order items followed by all other columns descending, NULL last."""
    used = set(keys) | {name for name, _ in order}
    cols = [getattr(F.col(name), direction)() for name, direction in order]
    cols += [F.col(c).desc_nulls_last() for c in df.columns if c not in used]
    return cols


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> DataFrame:
    """Keep one row per key (NULLs grouping together): the first under ``order``.

    Written as ``row_number() == 1`` so Catalyst plans a ``WindowGroupLimit``
    on both sides of the shuffle: each map task forwards at most one row per
    key, which keeps a hot key from flooding a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns(df, keys, order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
