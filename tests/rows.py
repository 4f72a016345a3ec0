"""Build small raw feed DataFrames from partial rows (missing columns are NULL)."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from revcycle.schemas import raw_schema

D = Decimal
T0 = _dt.datetime(2024, 1, 1, 3, 0, 0)


def raw(spark, feed: str, rows: list[dict]):
    schema = raw_schema(feed)
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("source_file", f"{feed}/f.csv")
        r.setdefault("_ingested_at", T0)
        unknown = set(r) - set(schema.fieldNames())
        assert not unknown, unknown
        full.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)
