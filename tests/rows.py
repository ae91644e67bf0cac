"""Small typed DataFrames built from partial rows for boundary tests."""

from __future__ import annotations

import datetime as dt

from bulwark.sources.schemas import schema_of

UPLOAD = dt.datetime(2024, 5, 17, 2, 0, 0)


def table(spark, name: str, rows: list[dict]):
    """Rows of table ``name``; unspecified columns are NULL, stamps default to one upload."""
    schema = schema_of(name)
    defaults = {"tenancy": "default", "upload_timestamp": UPLOAD}
    full = [tuple({**defaults, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def days_before(n: int, base: dt.datetime = UPLOAD) -> dt.datetime:
    return base - dt.timedelta(days=n)
