"""Cleaning only what changed, with a record of the files that were cleaned.

The record is a table with one row per run and file: the size and time the bronze file
had, why it was cleaned and how many silver rows it left. A file is due when the record
does not hold its present size and time. Rows are added after the silver rows are
written, so a run that stops before cleans its files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.keys import in_month_folders, mirror_key
from tripforge.jobs.cleaning import clean_files
from tripforge.operators.files import list_layer_files
from tripforge.schemas import SILVER_FILE
from tripforge.sinks.dead_letters import read_dead_letters
from tripforge.sinks.silver import SILVER_SCHEMA, file_folder
from tripforge.sources.lake import list_store

RECORD_SCHEMA = ("run long, source_file string, reason string, silver_rows long, "
                 "size_bytes long, last_modified timestamp_ntz")


def read_record(spark: SparkSession, record_path: str) -> DataFrame:
    """The record of cleaned files, which is created empty when it does not exist."""
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(record_path)
    return spark.read.schema(RECORD_SCHEMA).parquet(record_path)


def due_files(spark: SparkSession, lake_root: str, record_path: str, year: int) -> DataFrame:
    """The year's bronze month files that are new or were written again since their last
    cleaning: ``path``, ``reason`` ('new' or 'changed'), ``length``, ``modificationTime``."""
    files = list_layer_files(list_store(spark, lake_root, "bronze"), "bronze").where(
        in_month_folders("path", "bronze", year))
    last = (read_record(spark, record_path).groupBy(F.col("source_file").alias("path"))
            .agg(F.max(F.struct("run", "size_bytes", "last_modified")).alias("last")))
    same = (F.col("last.size_bytes") == F.col("length")) & (F.col("last.last_modified") == F.col("modificationTime"))
    return files.join(last, "path", "left").where(F.col("last").isNull() | ~same).select(
        "path", F.when(F.col("last").isNull(), "new").otherwise("changed").alias("reason"), "length", "modificationTime")


def _clean_and_record(spark: SparkSession, lake_root: str, due: DataFrame, work_dir: str, record_path: str,
                      dead_letter_path: str | None) -> DataFrame:
    work = work_dir.rstrip("/")
    due.write.parquet(f"{work}/due")
    due = spark.read.parquet(f"{work}/due")
    run = read_record(spark, record_path).agg(F.coalesce(F.max("run"), F.lit(0)) + 1).first()[0]
    checks = clean_files(spark, lake_root, due, work, dead_letter_path=dead_letter_path).checks
    good = due.join(checks.where("status = 'ok'"), "path", "left_semi").select("*", mirror_key("path").alias(SILVER_FILE))
    folders = [file_folder(f"{lake_root.rstrip('/')}/silver", r[0]) for r in good.select(SILVER_FILE).collect()]
    if not folders:
        return checks
    rows = spark.read.schema(SILVER_SCHEMA).parquet(*folders).groupBy(SILVER_FILE).agg(F.count("*").alias("n"))
    good.join(rows, SILVER_FILE, "left").select(
        F.lit(run).alias("run"), F.col("path").alias("source_file"), "reason",
        F.coalesce("n", F.lit(0)).alias("silver_rows"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified")).coalesce(1).write.mode("append").parquet(record_path)
    return checks


def clean_changed_files(spark: SparkSession, lake_root: str, work_dir: str, record_path: str, year: int = 2024,
                        dead_letter_path: str | None = None) -> DataFrame:
    """Clean the year's bronze files that are due and no others; returns the checks of
    these files (``path``, ``status``).

    A changed file replaces its own silver rows. A file that cannot be cleaned is
    dead-lettered, keeps the silver rows it had and stays due. ``work_dir`` must be new.
    """
    return _clean_and_record(spark, lake_root, due_files(spark, lake_root, record_path, year), work_dir, record_path,
                             dead_letter_path)


def retry_dead_letters(spark: SparkSession, lake_root: str, work_dir: str, record_path: str, dead_letter_path: str,
                       year: int = 2024) -> DataFrame:
    """Clean the files that an earlier cleaning dead-lettered and that are still due.

    A file counts once, however often it failed. One that was cleaned since, by a retry or
    any recorded run, is left alone; one that fails again is dead-lettered again. Returns
    the checks of the files tried, as :func:`clean_changed_files` does.
    """
    failed = read_dead_letters(spark, dead_letter_path).where("stage = 'silver'").select(F.col("source_key").alias("path"))
    due = due_files(spark, lake_root, record_path, year).join(failed, "path", "left_semi")
    return _clean_and_record(spark, lake_root, due, work_dir, record_path, dead_letter_path)
