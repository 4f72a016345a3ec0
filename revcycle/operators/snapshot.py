"""Member coverage as a type 2 slowly changing dimension.

The snapshot replays staged eligibility one load date at a time: a member
version opens when its (member, payer, plan) key first appears or when a
tracked column changes, and closes when the next version opens.  Because a
version holds the values of the row that opened it, and an unchanged day
repeats those values, "changed" is simply "differs from the key's previous
daily winner".  The whole replay is therefore two window passes per key,
with no driver-side loop over dates, and each key's window holds at most one
row per load date however many rows were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.joins import lookup_join, semi_join
from revcycle.functions.keys import surrogate_key
from revcycle.functions.ordering import latest_per_key
from revcycle.functions.times import moment
from revcycle.operators.incremental import upsert
from revcycle.schemas import MEMBER_KEY, OPEN_COVERAGE_END, OPEN_VALIDITY_END, SNAPSHOT_TRACKED

SNAPSHOT_COLUMNS = (
    "e_sk", "member_id", "payer_id", "plan_id", "plan_name", "product_type", "metal_tier",
    "member_group_id", "subscriber_id", "coverage_start", "coverage_end", "dob", "gender",
    "address_zip", "state", "source_filename", "_ingested_at",
)
VERSION_KEY = (*MEMBER_KEY, "valid_from")
DAILY_ORDER = [("_ingested_at", "desc_nulls_last"), ("source_filename", "desc_nulls_last"),
               ("coverage_start", "desc_nulls_last")]


def run_times(staged: DataFrame) -> DataFrame:
    """The run time of each load date: the greatest load time of all its rows.

    One row per date, a size set by the calendar rather than the data.
    """
    return staged.groupBy(F.to_date("_ingested_at").alias("_batch")).agg(F.max("_ingested_at").alias("_run_at"))


def daily_winners(staged: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """One row per key and load date, stamped with that date's run time.

    ``times`` has the run times where ``staged`` holds only some members' rows.
    """
    body = staged.drop("first_name", "last_name").withColumn("_batch", F.to_date("_ingested_at"))
    winners = latest_per_key(body, [*MEMBER_KEY, "_batch"], DAILY_ORDER)
    return lookup_join(winners, run_times(staged) if times is None else times, "_batch", "inner")


def eligibility_snapshot(staged: DataFrame, stored: DataFrame | None = None, times: DataFrame | None = None) -> DataFrame:
    """Versions of every member key from replaying all load dates in order.

    Columns: the snapshot's 17 columns plus ``valid_from`` and ``valid_to``
    (NULL while open).  One open version per key; validity never overlaps.

    With a ``stored`` snapshot the replay goes on from its open versions.  The
    result then holds only new versions and stored ones that have closed; merge
    them on VERSION_KEY.
    """
    days = daily_winners(staged, times).withColumn("_stored", F.lit(False))
    if stored is not None:
        touched = semi_join(stored.where(F.col("valid_to").isNull()), days, MEMBER_KEY)
        days = days.unionByName(touched.withColumn("_stored", F.lit(True)).withColumn("_batch", F.to_date("valid_from"))
                                .withColumnRenamed("valid_from", "_run_at").drop("e_sk", "valid_to"))
    by_key = Window.partitionBy(*MEMBER_KEY).orderBy("_run_at")
    changed = F.lit(False)
    for c in SNAPSHOT_TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_key))
    first = F.lag("_run_at").over(by_key).isNull()
    opened = days.withColumn("_opens", first | changed).where(F.col("_opens"))
    versions = opened.withColumn("valid_from", F.col("_run_at")).withColumn("valid_to", F.lead("_run_at").over(by_key))
    versions = versions.where(~F.col("_stored") | F.col("valid_to").isNotNull())
    versions = versions.withColumn("e_sk", surrogate_key(versions, MEMBER_KEY))
    return versions.select(*SNAPSHOT_COLUMNS, "valid_from", "valid_to")


def apply_snapshot_batch(previous: DataFrame | None, staged: DataFrame) -> DataFrame:
    """The whole next snapshot after the load dates in ``staged``; keys absent from them stay as they are."""
    changes = eligibility_snapshot(staged, previous)
    return changes if previous is None else upsert(previous, changes, VERSION_KEY, null_safe=True)


def member_dimension(snapshot: DataFrame) -> DataFrame:
    """One row per snapshot version with a version key, validity and coverage range."""
    e_sk = surrogate_key(snapshot, [*MEMBER_KEY, "valid_from"])
    return snapshot.select(
        e_sk.alias("e_sk"), "member_id", "payer_id", "plan_id", "plan_name", "product_type",
        "metal_tier", "member_group_id", "subscriber_id", "dob", "gender", "address_zip", "state",
        F.col("valid_from").alias("scd_valid_from"),
        F.coalesce("valid_to", moment(OPEN_VALIDITY_END)).alias("scd_valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
        F.col("coverage_start").alias("cov_valid_from"),
        F.coalesce("coverage_end", F.lit(OPEN_COVERAGE_END)).alias("cov_valid_to"),
        "source_filename", "_ingested_at",
    )
