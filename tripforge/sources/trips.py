"""Trip records in one schema, whatever file layout they were written in.

Older monthly files store ids as INT, passenger counts and rate codes as
DOUBLE and name the airport fee ``airport_fee``. :func:`conform_trips` maps any
such frame onto the current schema by case-insensitive name, widening types;
a column absent from the frame becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions.missing import is_missing
from tripforge.schemas import SOURCE_FILE, SOURCE_ROW, TRIP_FIELDS


def _find(df: DataFrame, name: str) -> str | None:
    if name in df.columns:
        return name
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def nanoseconds_as_time(name: str) -> Column:
    """Wall-clock time, to the microsecond, of a column of nanoseconds since 1970."""
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, "
                  f"CAST((`{name}` - pmod(`{name}`, 1000)) div 1000 AS DECIMAL(20, 0)) / 1000000)")


def _conform(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    src = _find(df, name)
    if src is None:
        return F.lit(None).cast(dtype).alias(name)
    col = F.col(f"`{src}`")
    if df.schema[src].dataType == dtype:
        return col.alias(name)
    return col.try_cast(dtype).alias(name)


def failed_conversions(df: DataFrame) -> dict[str, Column]:
    """Per trip column that ``df`` stores in a type whose values may not convert,
    the test for a present value that does not."""
    out = {}
    for name, dtype in TRIP_FIELDS:
        src = _find(df, name)
        stored = df.schema[src].dataType if src else dtype
        if stored == dtype or isinstance(stored, (T.IntegralType, T.TimestampType)):
            continue
        col = F.col(f"`{src}`")
        missing = is_missing(src, isinstance(stored, (T.DoubleType, T.FloatType)))
        out[name] = ~missing & col.try_cast(dtype).isNull()
    return out


def conform_trips(df: DataFrame, keep: list[str] = (SOURCE_FILE, SOURCE_ROW)) -> DataFrame:
    """The nineteen trip columns in the current types, then the ``keep`` columns."""
    cols = [_conform(df, n, t) for n, t in TRIP_FIELDS]
    return df.select(*cols, *[c for c in keep if c in df.columns])


def union_layouts(*frames: DataFrame) -> DataFrame:
    """Conform every frame and stack them by column name."""
    conformed = [conform_trips(f) for f in frames]
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
