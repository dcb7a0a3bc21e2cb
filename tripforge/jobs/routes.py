"""A route dimension that grows while its ids stay.

The ids of :func:`tripforge.operators.gold.location_dimension` follow from the files it
is built over, so a month that is filled in later changes them, and facts stored under
the old ids no longer fit. Here the dimension is a table of its own: known routes keep
their ids and only missing ones are added. Each change writes the table anew and then
switches readers to it, so a stopped run leaves the dimension as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.gold import unknown_routes
from tripforge.schemas import star_schema
from tripforge.sinks.published import published_load, switch_readers, write_load
from tripforge.workspace import new_work_dir

TABLE = "LocationDimension"


def read_routes(spark: SparkSession, root: str) -> DataFrame:
    """The route dimension kept below ``root``; empty before the first load."""
    load = published_load(root)
    if load is None:
        return spark.createDataFrame([], star_schema(TABLE))
    return spark.read.schema(star_schema(TABLE)).parquet(f"{root.rstrip('/')}/loads/{load}/{TABLE}")


def replace_routes(routes: DataFrame, root: str) -> None:
    """Keep ``routes`` below ``root`` instead of what was there."""
    load = uuid.uuid4().hex
    write_load({TABLE: routes}, root, load)
    switch_readers(root, load)


def extend_routes(spark: SparkSession, trips: DataFrame, root: str) -> int:
    """Add the routes of silver ``trips`` that the dimension below ``root`` lacks.

    They get the ids after the greatest one, from 1 in an empty dimension. Returns how
    many were added; taking in the same trips again adds none. One run at a time may
    change a dimension.
    """
    known = read_routes(spark, root)
    last = known.agg(F.max("location_id")).first()[0] or 0
    # Written, so that trips are read once for both the count and the new table.
    path = f"{new_work_dir(spark, 'routes')}/unknown"
    unknown_routes(trips, known, last).write.parquet(path)
    added = spark.read.schema(star_schema(TABLE)).parquet(path)
    count = added.count()
    if count:
        replace_routes(known.unionByName(added), root)
    return count
