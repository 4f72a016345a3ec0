"""Claim lines without patient identifiers, by the Safe Harbor rules of US health privacy law."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_BIRTH_DATE = _dt.date(1900, 1, 1)
OLDEST = 90
# Three-digit ZIP areas with 20,000 people or fewer.
SMALL_AREAS = ("036", "059", "063", "102", "203", "556", "692", "790", "821", "823", "830", "831", "878", "879", "884", "890", "893")


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits, NULL for NULL, in Spark's own functions.

    Without the secret nobody can compute a value's key, not even from a list of all
    ids.  The secret's two pads stand in the query plan, so keep plans and event logs
    as private as the secret.
    """
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def completed_years(born: Column, day: Column) -> Column:
    """Age in years on ``day``; who was born on 29 February ages on 1 March in other years."""
    early = F.struct(F.month(day), F.dayofmonth(day)) < F.struct(F.month(born), F.dayofmonth(born))
    return F.year(day) - F.year(born) - early.cast("int")


def deidentified_claim_lines(fact: DataFrame, dimension: DataFrame, secret: bytes) -> DataFrame:
    """One row per fact line with keyed hashes instead of ids, years instead of dates, and coarse places.

    Person attributes come from the matching member version.  Equal ids give equal keys
    under one ``secret``, which needs at least 16 bytes; a claim and a member of the
    same id get different keys.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    person = dimension.select("e_sk", "dob", "gender", "state", "address_zip")
    lines = fact.join(person, "e_sk", "left")
    day = F.to_date("service_from")
    born = F.when((F.col("dob") != F.lit(MISSING_BIRTH_DATE)) & (F.col("dob") <= day), F.col("dob"))
    age = completed_years(born, day)
    area = F.substring("address_zip", 1, 3)
    zip3 = F.when(F.col("address_zip").rlike("^[0-9]{5}"), F.when(area.isin(*SMALL_AREAS), "000").otherwise(area))
    return lines.select(
        keyed_hash(F.concat(F.lit("claim:"), "claim_id"), secret).alias("claim_key"), "line_num",
        keyed_hash(F.concat(F.lit("member:"), "member_id"), secret).alias("member_key"), "payer_id", "product_type",
        "provider_specialty", F.year(day).alias("service_year"), F.when(age > OLDEST, OLDEST).otherwise(age).alias("age"),
        "gender", "state", zip3.alias("zip3"), "cpt_code", "icd_code", "claim_status", "billed_amount", "paid_amount_final")
