"""Append only new landing files to a raw table, exactly once per file.

A file stream with ``availableNow`` processes every file not yet recorded
in the checkpoint and stops; the Parquet sink commits each micro-batch in
its metadata log, so a run stopped midway and started again neither loses
nor repeats a file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.schemas import business_schema
from revcycle.sources.files import EMPTY_AS_NULL, FEED_FOLDERS, _text_schema, _typed, stamp_lineage


# A file source forgets files much older than the newest one it has seen, unless told to wait for them.
EVERY_FILE = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def landing_stream(spark: SparkSession, feed: str, root: str) -> DataFrame:
    """Typed stream of a feed's landing files at any depth below ``root/<feed folder>``."""
    schema = business_schema(feed)
    path = f"{root.rstrip('/')}/{FEED_FOLDERS[feed]}"
    reader = spark.readStream.schema(_text_schema(schema)).option("mode", "FAILFAST").options(**EVERY_FILE)
    if feed == "claim_headers":
        text = reader.json(path)
    else:
        text = reader.option("header", True).option("escape", '"').option("nullValue", "\\N").option("multiLine", True).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in EMPTY_AS_NULL.get(feed, ()):
            c = F.when(c == "", F.lit(None)).otherwise(c).cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(_typed(f.name, f.dataType, feed == "claim_headers" and f.name == "total_charge").alias(f.name))
    return text.select(*cols, F.col("_metadata"))


def ingest_new_files(spark: SparkSession, feed: str, root: str, table: str, checkpoint: str,
                     run_clock: _dt.datetime) -> None:
    """Append every landing file of ``feed`` not loaded by an earlier run to ``table``."""
    df = stamp_lineage(landing_stream(spark, feed, root), root, run_clock)
    cols = [f.name for f in business_schema(feed).fields] + ["source_file", "_ingested_at"]
    q = (df.select(*cols).writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
