"""Structured Streaming jobs over the raw feed tables as their files arrive.

Sources are folders of Parquet files of a raw table, picked up in order of
arrival; ``max_files`` bounds a micro-batch.  Every job keeps its progress
and state in a checkpoint folder, so a stopped run resumes where it left
off, and publishes updates through the changelog sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.joins import semi_join
from revcycle.operators import history, latest, remits, staging
from revcycle.schemas import raw_schema
from revcycle.streaming.changelog import current_state, write_changes
from revcycle.streaming.ingest import EVERY_FILE


def feed_stream(spark: SparkSession, feed: str, source: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a raw table under ``source`` at any depth, however old."""
    r = spark.readStream.schema(raw_schema(feed)).options(**EVERY_FILE, pathGlobFilter="*.parquet")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def _run(query_df: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    q = (query_df.writeStream.outputMode(mode)
         .foreachBatch(lambda df, batch_id: write_changes(df, batch_id, out))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _stored_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows a changelog holds from batches before ``batch_id`` (None when there are none)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df.where(F.col("_batch") < batch_id).drop("_batch")


def _apply_versions(spark: SparkSession, staged: DataFrame, batch_id: int, history_path: str,
                    build_history, keys: list[str], rebuild, out: str) -> None:
    """Append this batch's unseen versions, then recompute the touched keys from the history.

    Reads only batches before ``batch_id``, so a replayed batch rewrites the
    same output.
    """
    previous = _stored_before(spark, history_path, batch_id)
    write_changes(build_history(previous, staged), batch_id, history_path)
    history = spark.read.parquet(history_path).where(F.col("_batch") <= batch_id).drop("_batch")
    touched = spark.read.parquet(f"{history_path}/_batch={batch_id}").select(*keys).distinct()
    write_changes(rebuild(semi_join(history, touched, keys)), batch_id, out)


def run_remit_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Maintain per-line remit totals from a remit stream; return the current totals.

    Each micro-batch appends its unseen remit versions to a remit history and
    recomputes the totals of the lines it touched, with the same operators
    as the batch rollup, so the streamed result equals it whatever the batch
    boundaries, and a late remit with an older date never displaces a newer one.
    """
    history_path = f"{out.rstrip('/')}/history"
    totals_path = f"{out.rstrip('/')}/totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        _apply_versions(spark, staging.stage_remits(batch), batch_id, history_path, history.remit_history,
                        ["claim_id", "line_num"], remits.remit_line_totals, totals_path)

    _run_each(feed_stream(spark, "remits", source, max_files), process, checkpoint)
    return current_state(spark, totals_path, ["claim_id", "line_num"])


def run_latest_headers(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep the current header per claim from a header stream; return it.

    Each micro-batch appends unseen header versions to the header history
    (a re-delivered version adds nothing) and re-picks the latest header of
    the claims it touched, so a late older version never wins.  Loads must arrive in
    order over the batches, as a re-delivered version keeps its first load time.
    """
    history_path = f"{out.rstrip('/')}/history"
    latest_path = f"{out.rstrip('/')}/latest"

    def process(batch: DataFrame, batch_id: int) -> None:
        _apply_versions(spark, staging.stage_claim_headers(batch), batch_id, history_path,
                        history.claim_header_history, ["claim_id"], latest.latest_claim_headers, latest_path)

    _run_each(feed_stream(spark, "claim_headers", source, max_files), process, checkpoint)
    return current_state(spark, latest_path, ["claim_id"])


def _run_each(stream: DataFrame, process, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


FEED_NAMES = {"eligibility": "eligibility", "claim_headers": "claims_header",
              "claim_lines": "claims_line", "remits": "remits"}


def load_count_updates(streams: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed, load date and file from the four feed streams."""
    parts = [df.select(F.lit(FEED_NAMES[feed]).alias("feed"), F.to_date("_ingested_at").alias("load_date"),
                       "source_file") for feed, df in streams.items()]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("feed", "load_date", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def run_daily_load_counts(spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Process every available file of the four feeds; return rows and files per feed and load date."""
    streams = {feed: feed_stream(spark, feed, path, max_files) for feed, path in sources.items()}
    _run(load_count_updates(streams), out, checkpoint)
    per_file = current_state(spark, out, ["feed", "load_date", "source_file"])
    return per_file.groupBy("feed", "load_date").agg(F.sum("rows").alias("row_count"),
                                                     F.count(F.lit(1)).alias("file_count"))
