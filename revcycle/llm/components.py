"""Connected components of a link table, as joins and grouped minima.

Alternates the two star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): every node's neighbours are re-linked to the
smallest of them until each component is one star around its smallest member.
A node's neighbours only ever meet in a grouped minimum, which Spark combines
before the shuffle, and in a join, whose large keys Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.storage import stored


def _relinked(links: DataFrame) -> DataFrame:
    """One large-star step: link each node's larger neighbours to its smallest one."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def _narrowed(links: DataFrame) -> DataFrame:
    """One small-star step: link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.toDF("high", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of `links` (two id columns); component is its smallest id.

    Links with a null end or from an id to itself are ignored; an empty table has no components.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    links, before = stored(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = stored(_narrowed(_relinked(links)))
    roots = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
