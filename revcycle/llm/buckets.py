"""Comparing the members of hash buckets, each pair once, in cells of bounded size.

A locality-sensitive index puts an item into several buckets.  Here the items
that share a bucket are compared with a caller's exact test, without a row per
pair: the result has, for each item, the number of items linked to it and the
links of a spanning forest, so it stays linear in the number of items however
large a group of similar ones is.

- Buckets with one member are dropped, and of buckets with the same members one stays.
- A large bucket is cut into blocks of items; every pair of blocks is a cell of
  its own, so no bucket has to fit into one task.
- A pair is compared in the smallest bucket that both items are in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 1000

LINKS = "id long, links long, low long"


def shared_buckets(members: DataFrame) -> DataFrame:
    """From (id, buckets array<long>), (id, shared): the distinct buckets with company, sorted, with their sizes.

    An item counts as one, or as its `weight` if there is such a column: as many as the
    ordinary items that take the same memory.  So blocks are bounded by bytes too.
    """
    weight = F.col("weight") if "weight" in members.columns else F.lit(1)
    flat = members.select("id", weight.cast("long").alias("weight"), F.explode(F.array_distinct("buckets")).alias("bucket"))
    same = (F.count("*").alias("items"), F.sum("weight").alias("size"), F.bit_xor(F.xxhash64("id")).alias("mark"),
            F.min("id").alias("least"), F.max("id").alias("most"))
    kept = (flat.groupBy("bucket").agg(*same).where("items > 1")
            .groupBy("items", "size", "mark", "least", "most").agg(F.min("bucket").alias("bucket"))
            .select("bucket", "size"))
    return (flat.join(kept, "bucket").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("bucket", "size"))).alias("shared")))


def in_cells(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Send (id, shared, ...) to every cell of its buckets: adds cell and block, keeps the rest."""
    blocks = F.ceil(F.col("at.size") / F.lit(block_items)).cast("int")
    others = [c for c in items.columns if c != "shared"]
    dealt = (items.select(*others, F.col("shared.bucket").alias("buckets"), F.explode("shared").alias("at"))
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    cell = F.struct(F.col("at.bucket").alias("bucket"), F.least("block", "other").alias("a"),
                    F.greatest("block", "other").alias("b"))
    return dealt.select(*others, "buckets", "block", cell.alias("cell")).select("*", "cell.*").drop("cell")


def linked(cells: DataFrame, similar: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare the items of each cell; rows (id, links, low) as LINKS says.

    `similar` gets the items of one cell and returns a symmetric boolean matrix.
    links sums the `copies` of the items linked to id in this cell; low is an item
    of the cell that id is connected to, or null.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["bucket", "a", "b"]):
            if len(rows) > 1:
                yield _compared(rows, similar)

    spread = cells.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b")
    return spread.mapInArrow(compare, LINKS)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split sorted batches into one table per key, which may lie across batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [table[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(table)]):
            key = tuple(v[start] for v in values)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, stop - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def _compared(rows: pa.Table, similar: Callable[[pa.Table], np.ndarray]) -> pa.RecordBatch:
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    near = similar(rows) & ~_met_before(rows)
    np.fill_diagonal(near, False)
    if rows["a"][0] != rows["b"][0]:
        block = rows["block"].to_numpy()
        near &= block[:, None] != block[None, :]
    links = near @ copies
    low = ids.copy()
    while True:  # each item takes the smallest id among its neighbours until nothing changes
        least = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == low).all():
            break
        low = least
    at = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(links[at]), pa.array(low[at])], ["id", "links", "low"])


def _met_before(rows: pa.Table) -> np.ndarray:
    """Pairs that also share a bucket smaller than the one at hand."""
    lists = rows["buckets"].combine_chunks()
    values = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    earlier = values < rows["bucket"][0].as_py()
    _, column = np.unique(values[earlier], return_inverse=True)
    if not len(column):
        return np.zeros((len(rows), len(rows)), bool)
    held = np.zeros((len(rows), column.max() + 1), np.float32)
    held[owner[earlier], column] = 1
    return held @ held.T > 0
