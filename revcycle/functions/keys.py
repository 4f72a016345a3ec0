"""Version keys and surrogate keys as MD5 hex of column text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcycle.functions.times import timestamp_text
from revcycle.schemas import SURROGATE_NULL

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def as_text(df: DataFrame, name: str) -> Column:
    """Text form of a column as the hashes use it.

    Timestamps print three fraction digits, dates ISO, decimals their scale
    ('1.50'), everything else its plain string cast.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_text(c)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def version_hash(df: DataFrame, cols: Sequence[str], required: Sequence[str] = ()) -> Column:
    """MD5 of the columns' text joined with no separator, NULL as ''.

    A NULL in any ``required`` column makes the hash NULL.
    """
    h = F.md5(F.concat(*[F.coalesce(as_text(df, c), F.lit("")) for c in cols]))
    if required:
        missing = F.lit(False)
        for c in required:
            missing = missing | F.col(c).isNull()
        h = F.when(missing, F.lit(None).cast("string")).otherwise(h)
    return h


def surrogate_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """MD5 of the columns' text joined with '-', NULL as a fixed marker."""
    return F.md5(F.concat_ws("-", *[F.coalesce(as_text(df, c), F.lit(SURROGATE_NULL)) for c in cols]))
