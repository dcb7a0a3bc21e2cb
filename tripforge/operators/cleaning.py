"""Row cleaning: which trip rows the silver layer and the gold measures keep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions.keys import in_month_folders, mirror_key
from tripforge.functions.missing import is_missing
from tripforge.schemas import (REQUIRED_MEASURES, SILVER_FILE, SOURCE_FILE, SOURCE_ROW,
                               TRIP_COLUMNS)


def floating_columns(df: DataFrame) -> set[str]:
    """Names of the frame's floating-point columns (schema read once)."""
    return {f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))}


def trip_columns_of(df: DataFrame) -> list[str]:
    """The trip columns the frame carries (lineage and other columns excluded)."""
    wanted = {c.lower() for c in TRIP_COLUMNS}
    return [c for c in df.columns if c.lower() in wanted]


def complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` is NULL or NaN (all trip columns by default)."""
    cols = columns if columns is not None else trip_columns_of(df)
    floating = floating_columns(df)
    conds = [~is_missing(c, c in floating) for c in cols]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_any_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop every row in which any trip column is NULL or NaN.

    Empty strings, white space and infinities are values. Lineage columns never
    cause a drop. ``isNotNull`` parts of the predicate reach the Parquet scan.
    """
    return df.where(complete(df, columns))


def drop_required_null(df: DataFrame, columns: list[str] = REQUIRED_MEASURES) -> DataFrame:
    """Drop rows missing any of the measures a trip cannot be summarised without."""
    return df.where(complete(df, list(columns)))


def select_month_files(df: DataFrame, layer: str = "bronze", year: int = 2024,
                       path_col: str = SOURCE_FILE) -> DataFrame:
    """Rows of the files the cleaning processes: ``<layer>/year=<year>/``, in a
    ``month=`` folder, ending in ``.parquet`` (case-sensitive)."""
    return df.where(in_month_folders(path_col, layer, year))


def to_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows of bronze rows: complete rows only, with the silver key.

    Output columns: the trip columns, ``silver_file`` (the bronze key with
    ``bronze/`` replaced by ``silver/``) and ``source_row``.
    """
    kept = drop_any_null(bronze, TRIP_COLUMNS)
    return kept.select(*TRIP_COLUMNS, mirror_key(SOURCE_FILE).alias(SILVER_FILE), SOURCE_ROW)
