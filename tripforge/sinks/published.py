"""Star tables that are published together.

Each load writes its four tables into a folder of its own. A small file names the load
that readers use; it is replaced in one step after all tables are written, so a reader
finds all four tables from the load before or all four from the new one. What a stopped
load has written is never read, and a rerun replaces it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.schemas import STAR_TABLES, star_schema
from tripforge.sources.lake import filesystem_of


def published_load(root: str) -> str | None:
    """The load that readers use now; None before the first."""
    filesystem, base = filesystem_of(root)
    try:
        with filesystem.open_input_stream(f"{base.rstrip('/')}/published") as file:
            return file.read().decode()
    except FileNotFoundError:
        return None


def write_load(tables: dict[str, DataFrame], root: str, load: str) -> None:
    """Write tables of a load that is not published; readers don't see them yet."""
    for table, rows in tables.items():
        typed = rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in STAR_TABLES[table]])
        typed.write.mode("overwrite").parquet(f"{root.rstrip('/')}/loads/{load}/{table}")


def switch_readers(root: str, load: str) -> None:
    """Make ``load`` the one that readers use, in one step."""
    filesystem, base = filesystem_of(root)
    part = f"{base.rstrip('/')}/published.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(part) as file:
        file.write(load.encode())
    filesystem.move(part, f"{base.rstrip('/')}/published")


def publish(tables: dict[str, DataFrame], root: str, load: str) -> bool:
    """Write all four star tables as ``load`` and switch readers to it.

    Publishing the load that readers use already changes nothing. Returns whether it
    changed anything. One load is published at a time.
    """
    if set(tables) != set(STAR_TABLES):
        raise ValueError(f"a load has the tables {sorted(STAR_TABLES)}, not {sorted(tables)}")
    if "/" in load or not load:
        raise ValueError(f"not a name for a load: {load!r}")
    if published_load(root) == load:
        return False
    write_load(tables, root, load)
    switch_readers(root, load)
    return True


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four star tables of the published load, by name; empty ones before the first."""
    load = published_load(root)
    if load is None:
        return {t: spark.createDataFrame([], star_schema(t)) for t in STAR_TABLES}
    return {t: spark.read.schema(star_schema(t)).parquet(f"{root.rstrip('/')}/loads/{load}/{t}") for t in STAR_TABLES}
