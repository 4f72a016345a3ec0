"""Remittance rollups and remittance analyses over the remit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.measures import MONEY
from revcycle.functions.ordering import latest_per_key
from revcycle.operators.latest import REMIT_ORDER


def _ordering_struct(history: DataFrame):
    """Struct whose maximum is the row latest_remits picks for a line.

    Struct comparison puts NULL fields below values, so ``max`` reads every
    field as descending with NULL last, matching REMIT_ORDER and the
    remaining-columns tie break.
    """
    lead = [name for name, _ in REMIT_ORDER]
    rest = [c for c in history.columns if c not in lead and c not in ("claim_id", "line_num", "remit_sk")]
    return F.struct(*[F.col(c) for c in lead + rest])


def remit_line_totals(history: DataFrame) -> DataFrame:
    """Per line over every stored remit version: totals, last date, latest code.

    One aggregation with map-side partial aggregation, so a line with many
    remits (or the NULL line key) is combined before the shuffle.
    """
    zero = F.lit(0).cast(MONEY)
    return history.groupBy("claim_id", "line_num").agg(
        F.max("remit_dt").alias("last_remit_dt"),
        F.sum(F.coalesce("allowed_amount", zero)).cast(MONEY).alias("allowed_amount_sum"),
        F.sum(F.coalesce("paid_amount", zero)).cast(MONEY).alias("paid_amount_sum"),
        F.sum(F.coalesce("adj_amount", zero)).cast(MONEY).alias("adj_amount_sum"),
        F.max_by("denial_code", _ordering_struct(history)).alias("latest_denial_code"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def overturned_denials(history: DataFrame) -> DataFrame:
    """Lines denied by a remit (paid 0 with a code) and later paid (paid > 0)."""
    h = history.where(F.col("claim_id").isNotNull() & F.col("line_num").isNotNull() & F.col("remit_dt").isNotNull())
    is_denial = (F.col("paid_amount") == 0) & F.col("denial_code").isNotNull()
    denied = h.where(is_denial).groupBy("claim_id", "line_num").agg(F.min("remit_dt").alias("denied_dt"))
    pays = h.where(F.col("paid_amount") > 0).select("claim_id", "line_num", "remit_dt", "paid_amount")
    return (pays.join(denied, ["claim_id", "line_num"])
            .where(F.col("remit_dt") > F.col("denied_dt"))
            .groupBy("claim_id", "line_num", "denied_dt")
            .agg(F.min("remit_dt").alias("paid_dt"), F.sum("paid_amount").cast(MONEY).alias("paid_after"))
            .select("claim_id", "line_num", "denied_dt", "paid_dt",
                    F.datediff("paid_dt", "denied_dt").alias("days_to_overturn"), "paid_after"))


def payment_reconciliation(raw_remits: DataFrame) -> DataFrame:
    """Per payment id: date range, remits, lines and paid, each remit counted once."""
    r = raw_remits.where(F.col("payment_id").isNotNull() & F.col("remit_id").isNotNull())
    r = latest_per_key(r, ["remit_id"], [("_ingested_at", "desc_nulls_last"), ("source_file", "desc_nulls_last")])
    line = F.when(F.col("claim_id").isNotNull() & F.col("line_num").isNotNull(),
                  F.struct("claim_id", "line_num"))
    return r.groupBy("payment_id").agg(
        F.min("payment_dt").alias("payment_dt_min"),
        F.max("payment_dt").alias("payment_dt_max"),
        F.count_distinct("remit_id").alias("remits"),
        F.count_distinct(line).alias("lines"),
        F.sum(F.coalesce("paid_amount", F.lit(0).cast(MONEY))).cast(MONEY).alias("total_paid"),
    )


def redelivered_remits(history: DataFrame) -> DataFrame:
    """Remits stored in more than one row, with the paid amount counted twice."""
    h = history.where(F.col("remit_id").isNotNull())
    paid = F.coalesce("paid_amount", F.lit(0).cast(MONEY))
    first_order = [F.col("_ingested_at").asc_nulls_last(), F.col("source_filename").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in h.columns if c not in ("_ingested_at", "source_filename", "remit_id")]
    ranked = h.withColumn("_first", F.row_number().over(Window.partitionBy("remit_id").orderBy(*first_order)) == 1)
    return (ranked.groupBy("remit_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("_ingested_at").alias("first_ingested_at"),
                 F.max("_ingested_at").alias("last_ingested_at"),
                 F.sum(paid).cast(MONEY).alias("paid_total"),
                 F.sum(F.when(F.col("_first"), paid)).cast(MONEY).alias("first_paid"))
            .where(F.col("deliveries") > 1)
            .select("remit_id", "deliveries", "first_ingested_at", "last_ingested_at", "paid_total",
                    (F.col("paid_total") - F.col("first_paid")).cast(MONEY).alias("excess_paid")))


def remit_reversals(history: DataFrame) -> DataFrame:
    """Lines with at least one negative payment: count, amount reversed, net paid."""
    h = history.where(F.col("claim_id").isNotNull() & F.col("line_num").isNotNull())
    neg = F.col("paid_amount") < 0
    return (h.groupBy("claim_id", "line_num")
            .agg(F.count_if(neg).alias("reversals"),
                 F.sum(F.when(neg, F.col("paid_amount"))).cast(MONEY).alias("reversed_amount"),
                 F.sum(F.coalesce("paid_amount", F.lit(0).cast(MONEY))).cast(MONEY).alias("net_paid"),
                 F.max("remit_dt").alias("last_remit_dt"))
            .where(F.col("reversals") > 0))
