"""A restart-safe sink for streaming updates on plain Parquet.

Each micro-batch writes its updated rows to its own ``_batch=<id>``
partition with overwrite, so a batch replayed after a failure replaces
its own output and nothing is counted twice.  The current state of a key is
its row from the greatest batch.  Only changed keys are written per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_changes(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's updated rows (idempotent per batch id)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={batch_id}")


def current_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest stored row per key (NULL keys group together)."""
    changes = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return changes.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_batch")
