"""Silver to a relational table: append complete row-level trips over JDBC.

Each silver file is loaded by its own write, so one failing file is
dead-lettered (stage 'jdbc') and the others still load. Every run appends;
nothing is deleted, so loading the same files twice doubles their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripforge.functions.keys import in_month_folders
from tripforge.operators.cleaning import drop_required_null
from tripforge.schemas import DEAD_LETTER_SCHEMA, SILVER_FILE
from tripforge.sinks.dead_letters import append_dead_letters
from tripforge.sinks.jdbc import jdbc_append
from tripforge.sinks.silver import read_silver

TARGET_TABLE = "processed_data"


@dataclass
class JdbcRun:
    files: int
    failed: int


def silver_to_jdbc(spark: SparkSession, silver_root: str, url: str, table: str = TARGET_TABLE,
                   driver: str | None = None, user: str | None = None,
                   password: str | None = None, year: int | None = None,
                   dead_letter_path: str | None = None) -> JdbcRun:
    """Append the nineteen trip columns of every silver file's rows that
    carry a fare, a total and a distance; lineage and folder columns are not
    written. Returns how many files were tried and how many failed."""
    silver = read_silver(spark, silver_root)
    if year is not None:
        silver = silver.where(in_month_folders(SILVER_FILE, "silver", year))
    silver = drop_required_null(silver)
    keys = [r[0] for r in silver.select(SILVER_FILE).distinct().orderBy(SILVER_FILE).collect()]
    failures = []
    for key in keys:
        try:
            jdbc_append(silver.where(F.col(SILVER_FILE) == key), url, table, driver, user, password)
        except Exception as exc:
            failures.append(("jdbc", key, f"{type(exc).__name__}: {exc}"))
    if failures and dead_letter_path:
        append_dead_letters(spark.createDataFrame(failures, DEAD_LETTER_SCHEMA), dead_letter_path)
    return JdbcRun(len(keys), len(failures))
