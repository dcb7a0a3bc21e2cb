"""Corrected trip files: from the file to the published figures.

A correction replaces the bronze file, its silver rows, and the gold tables and star
tables of its year. A file that arrives with the bytes its key already holds changes
nothing, so a correction can be applied again without harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.keys import in_month_folders
from tripforge.jobs.changes import clean_changed_files, due_files
from tripforge.jobs.gold import silver_lake_to_gold
from tripforge.jobs.warehouse import load_warehouse
from tripforge.sinks.star_tables import BATCH, create_star_tables, read_star_table
from tripforge.sources.lake import list_store, read_text_lines, replace_objects

FACT = "TotalAggregatedFact"


def publish_year(spark: SparkSession, lake_root: str, warehouse_root: str, work_dir: str, record_path: str,
                 year: int = 2024, dead_letter_path: str | None = None) -> bool:
    """Clean what is due in the year's bronze files and, if there was anything, build the
    year's gold tables and load them as the batch named after the year.

    Returns whether anything was due.
    """
    root, work = lake_root.rstrip("/"), work_dir.rstrip("/")
    if due_files(spark, root, record_path, year).isEmpty():
        return False
    clean_changed_files(spark, root, f"{work}/clean", record_path, year, dead_letter_path)
    export = f"gold/batch={year}"
    silver_lake_to_gold(spark, root, f"{root}/{export}", f"{work}/gold", "all", dead_letter_path, year)
    load_warehouse(spark, read_text_lines(spark, root, export), warehouse_root, f"{work}/load", "replace")
    return True


def apply_corrections(spark: SparkSession, corrections_root: str, lake_root: str, warehouse_root: str, work_dir: str,
                      record_path: str, year: int = 2024, dead_letter_path: str | None = None) -> DataFrame:
    """Take in the corrected bronze files below ``corrections_root``, which have the keys of
    the files they replace, and compare the monthly figures before and after.

    Returns a row per pickup year and month that the warehouse held before or after:
    trips and revenue before and after, null where it had no such month. ``work_dir`` must
    be new.
    """
    work = work_dir.rstrip("/")
    create_star_tables(spark, warehouse_root)

    def figures(moment: str) -> DataFrame:
        fact = read_star_table(spark, warehouse_root, FACT).where(F.col(BATCH) == str(year))
        fact.select("year", "month", F.col("total_trips").alias(f"trips_{moment}"),
                    F.col("total_revenue").alias(f"revenue_{moment}")).write.parquet(f"{work}/{moment}")
        return spark.read.parquet(f"{work}/{moment}")

    before = figures("before")
    arrived = list_store(spark, corrections_root, "bronze").where(in_month_folders("path", "bronze", year))
    replace_objects(arrived, corrections_root, lake_root).write.parquet(f"{work}/replaced")
    publish_year(spark, lake_root, warehouse_root, work, record_path, year, dead_letter_path)
    return before.join(figures("after"), ["year", "month"], "full").select(
        "year", "month", "trips_before", "trips_after", "revenue_before", "revenue_after")
