"""Object-key tests and rewrites for the lake layout.

Keys look like ``<layer>/year=YYYY/month=MM/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Col = Column | str


def _c(c: Col) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_month_folders(path: Col, layer: str, year: int | str) -> Column:
    """Case-sensitive test: under ``<layer>/year=<year>/``, inside a ``month=``
    folder and ending in ``.parquet``."""
    p = _c(path)
    return (p.startswith(f"{layer}/year={year}/") & p.contains("month=")
            & p.endswith(".parquet"))


def in_any_month_folder(path: Col) -> Column:
    """Contains ``month=`` and ends with ``.parquet`` (any layer, any year)."""
    p = _c(path)
    return p.contains("month=") & p.endswith(".parquet")


def mirror_key(path: Col, source: str = "bronze/", target: str = "silver/") -> Column:
    """Replace every ``bronze/`` in the key with ``silver/``."""
    return F.replace(_c(path), F.lit(source), F.lit(target))


def folder_number(path: Col, name: str) -> Column:
    """The number in a ``<name>=<digits>`` folder of the key, NULL when absent."""
    digits = F.regexp_extract(_c(path), rf"(?:^|/){name}=([0-9]+)/", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def month_key(year: Col, month: Col, layer: str = "bronze",
              prefix: str = "yellow_tripdata") -> Column:
    """``<layer>/year=YYYY/month=MM/<prefix>_YYYY-MM.parquet`` for a month."""
    return F.format_string(f"{layer}/year=%d/month=%02d/{prefix}_%d-%02d.parquet",
                           _c(year), _c(month), _c(year), _c(month))


def month_url(root: str, year: Col, month: Col, prefix: str = "yellow_tripdata") -> Column:
    """Publisher URL ``<root>/<prefix>_YYYY-MM.parquet`` for a month."""
    return F.format_string(f"{root.rstrip('/')}/{prefix}_%d-%02d.parquet", _c(year), _c(month))


def is_csv(path: Col) -> Column:
    """Ends in ``.csv`` in any case."""
    return F.lower(_c(path)).endswith(".csv")


def in_temporary_folder(path: Col) -> Column:
    """Has a folder named ``_temporary``."""
    p = _c(path)
    return p.startswith("_temporary/") | p.contains("/_temporary/")


def batch_id(path: Col, root: str = "gold") -> Column:
    """The id in a ``<root>/batch=<id>/`` prefix, NULL when absent."""
    b = F.regexp_extract(_c(path), rf"^{root}/batch=([^/]+)/", 1)
    return F.when(b != "", b)
