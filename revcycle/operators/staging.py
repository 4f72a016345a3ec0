"""Staging: row-preserving standardisation of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rename_file_column(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("source_file", "source_filename")


def _trim_upper(c: str):
    # Strip leading and trailing U+0020 only, then upper-case by Unicode rules.
    return F.upper(F.trim(F.col(c)))


def stage_eligibility(raw: DataFrame) -> DataFrame:
    """Trim and upper-case names and state; rename the file column. One row per raw row."""
    cols = [(_trim_upper(c).alias(c) if c in ("first_name", "last_name", "state") else F.col(c))
            for c in raw.columns]
    return _rename_file_column(raw.select(*cols))


def stage_claim_headers(raw: DataFrame) -> DataFrame:
    """Header rows as delivered, with the file column renamed."""
    return _rename_file_column(raw)


def stage_claim_lines(raw: DataFrame) -> DataFrame:
    """Line rows as delivered, with the file column renamed."""
    return _rename_file_column(raw)


def stage_remits(raw: DataFrame) -> DataFrame:
    """Remit rows as delivered, with the file column renamed."""
    return _rename_file_column(raw)
