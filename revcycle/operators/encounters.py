"""Hospital stays and repeated services, put together from single claims and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.measures import MONEY

INPATIENT = "21"  # place of service
READMISSION_DAYS = 30
# A line with one of these modifiers says that it repeats a service on purpose.
REPEAT_MODIFIERS = ("76", "77", "91")


def hospital_readmissions(headers_latest: DataFrame) -> DataFrame:
    """Inpatient stays per member, flagged if another admission follows within 30 days.

    Claims whose dates share a day, directly or through other claims, are one stay:
    transfers and interim bills.  A claim begins a new stay if all earlier ones of the
    member ended before it; the running number of such beginnings numbers the stays.
    """
    zero = F.lit(0).cast(MONEY)
    claims = headers_latest.where((F.col("claim_type") == "institutional") & (F.col("place_of_service") == INPATIENT)
                                  & ~F.col("claim_status").eqNullSafe("Voided") & F.col("member_id").isNotNull()).select(
        "member_id", F.to_date("service_from").alias("first"), F.to_date("service_to").alias("last"), "total_charge")
    in_order = Window.partitionBy("member_id").orderBy("first", "last")
    ended = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stays = (claims.where(F.col("first") <= F.col("last"))
             .withColumn("_begins", F.coalesce(F.col("first") > ended, F.lit(True)).cast("int"))
             .withColumn("_stay", F.sum("_begins").over(in_order))
             .groupBy("member_id", "_stay")
             .agg(F.min("first").alias("admitted_on"), F.max("last").alias("discharged_on"), F.count(F.lit(1)).alias("claims"),
                  F.sum(F.coalesce("total_charge", zero)).cast(MONEY).alias("total_charge")))
    following = F.lead("admitted_on").over(Window.partitionBy("member_id").orderBy("admitted_on"))
    days = F.datediff("next_admitted_on", "discharged_on")
    return stays.withColumn("next_admitted_on", following).select(
        "member_id", "admitted_on", "discharged_on", "claims", "total_charge", "next_admitted_on", days.alias("days_to_next"),
        F.coalesce(days <= READMISSION_DAYS, F.lit(False)).alias("readmitted_30d"))


def repeated_services(fact: DataFrame) -> DataFrame:
    """Services with two or more lines: same member, provider, code, day and set of modifiers.

    The order and repeats of modifiers and NULLs among them don't matter.  Lines are
    counted and summed before the shuffle, so one laboratory's many lines do no harm.
    """
    given = F.array_sort(F.array_distinct(F.array_compact(F.array("modifier1", "modifier2", "modifier3", "modifier4"))))
    lines = fact.where(F.col("member_id").isNotNull() & F.col("provider_id").isNotNull() & F.col("cpt_code").isNotNull()
                       & F.col("service_from").isNotNull() & ~F.col("claim_status").eqNullSafe("Voided"))
    lines = lines.withColumn("_given", given).where(~F.arrays_overlap("_given", F.array(*map(F.lit, REPEAT_MODIFIERS))))
    zero = F.lit(0).cast(MONEY)
    paid = F.coalesce("paid_amount_final", zero)
    service = ["member_id", "provider_id", "cpt_code", F.to_date("service_from").alias("service_date"), F.col("_given")]
    # A claim's lines first, so that claims can be counted without keeping each apart.
    per_claim = lines.groupBy(*service, "claim_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("billed_amount", zero)).alias("billed"),
        F.sum(paid).alias("paid"), F.max(paid).alias("most"))
    total = per_claim.groupBy("member_id", "provider_id", "cpt_code", "service_date", "_given").agg(
        F.sum("lines").alias("lines"), F.count("claim_id").alias("claims"), F.sum("billed").cast(MONEY).alias("billed_total"),
        F.sum("paid").cast(MONEY).alias("paid_total"), F.max("most").alias("_most"))
    return total.where("lines > 1").select(
        "member_id", "provider_id", "cpt_code", "service_date", F.array_join("_given", ",").alias("modifiers"), "lines", "claims",
        "billed_total", "paid_total", (F.col("paid_total") - F.col("_most")).cast(MONEY).alias("excess_paid"))
