"""Money, rate and predicate helpers shared by the reports.

Percentages are rounded half away from zero to two decimals with exact
integer arithmetic, so a ratio never picks up a second rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcycle.schemas import DENIED_STATUS

MONEY = "decimal(38,2)"


def rounded_ratio(num: Column, den: Column, multiplier: int = 1) -> Column:
    """round(multiplier * num / den, 2) half away from zero, as decimal(38,2).

    Integer division on the scaled operands keeps it exact.  NULL when the
    divisor is 0 or NULL, or the numerator is NULL.  Works for integer
    counts and decimal amounts alike.
    """
    scaled = F.abs(num) * (200 * multiplier) + F.abs(den)
    hundredths = F.call_function("div", scaled, F.abs(den) * 2)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (hundredths * sign).cast("decimal(38,0)") / F.lit(100)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None)).otherwise(value).cast(MONEY)


def pct(num: Column, den: Column) -> Column:
    """round(100 * num / den, 2) half away from zero, as decimal(38,2)."""
    return rounded_ratio(num, den, 100)


def status_denied(status: str = "claim_status") -> Column:
    """The claim status is exactly 'Denied' (case and spaces significant)."""
    return F.coalesce(F.col(status) == F.lit(DENIED_STATUS), F.lit(False))


def denied_by_status_or_code(status: str = "claim_status", code: str = "latest_denial_code_final") -> Column:
    """Denied status, or a final denial code from remittance."""
    return status_denied(status) | F.col(code).isNotNull()


def service_month(ts: str = "service_from") -> Column:
    """First day, 00:00, of the calendar month of a timestamp, as TIMESTAMP_NTZ."""
    return F.trunc(F.col(ts), "month").cast("timestamp_ntz")


def days_between(start_ts: Column, end_date: Column) -> Column:
    """Calendar dates from the date of ``start_ts`` to ``end_date``."""
    return F.datediff(end_date, F.to_date(start_ts))
