"""File selection over object listings: which objects exist, which a job
processes, which months still have to be fetched and which files to clean.

A listing is a DataFrame with ``path``, ``store``, ``size_bytes``,
``last_modified`` and ``etag``; listings may repeat entries and may hold a key
more than once when it was overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.keys import (batch_id, in_month_folders, in_temporary_folder,
                                      is_csv, mirror_key, month_key, month_url)

PUBLISHER_ROOT = "https://trip-data.example.net/yellow"
DEFAULT_MONTHS = tuple(range(1, 9))

# Name tokens of the gold export files, in the order they are tried.
GOLD_TOKENS = ("total_aggregated", "location_aggregated", "location_dimension",
               "time_dimension")


def list_layer_files(listing: DataFrame, store: str, prefix: str | None = None) -> DataFrame:
    """One row per object of ``store`` (optionally under a key prefix).

    A key listed more than once resolves to its newest entry (greatest
    ``last_modified``, then greatest ``etag``). Zero-byte objects are listed.
    """
    rows = listing.where(F.col("store") == store)
    if prefix:
        rows = rows.where(F.col("path").startswith(prefix))
    newest = F.max(F.struct("last_modified", "etag", "size_bytes")).alias("e")
    return rows.groupBy("path").agg(newest).select(
        "path",
        F.col("e.size_bytes").alias("length"),
        F.col("e.last_modified").cast("timestamp_ntz").alias("modificationTime"),
        F.col("e.etag").alias("etag"),
    )


def filter_layer_paths(files: DataFrame, layer: str = "bronze", year: int = 2024) -> DataFrame:
    """Keys inside one year's month folders ending in ``.parquet`` (case-sensitive)."""
    return files.where(in_month_folders("path", layer, year)).select("path", "length")


def month_manifest(spark: SparkSession, year: int = 2024,
                   months: Sequence[int] = DEFAULT_MONTHS,
                   publisher_root: str = PUBLISHER_ROOT) -> DataFrame:
    """One row per wanted month: its publisher URL and its bronze key."""
    wanted = spark.createDataFrame([(int(year), int(m)) for m in months], "year int, month int")
    return wanted.select("year", "month",
                         month_url(publisher_root, F.col("year"), F.col("month")).alias("url"),
                         month_key(F.col("year"), F.col("month")).alias("key"))


def skip_landed(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest months whose bronze key does not exist yet (exact key match;
    any size, zero bytes included)."""
    landed = listing.where(F.col("store") == "bronze").select(F.col("path").alias("key")).distinct()
    return manifest.join(landed, "key", "left_anti").select(*manifest.columns)


def ingest_plan(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per wanted month, what the ingest does: 'skipped' when the bronze key
    exists, 'landed' when the publisher lists the URL, otherwise 'failed'."""
    bronze = (listing.where(F.col("store") == "bronze")
              .select(F.col("path").alias("key")).distinct()
              .withColumn("_in_bronze", F.lit(True)))
    source = (listing.where(F.col("store") == "source")
              .groupBy(F.col("path").alias("url"))
              .agg(F.max("size_bytes").alias("source_bytes"))
              .withColumn("_published", F.lit(True)))
    joined = manifest.join(bronze, "key", "left").join(source, "url", "left")
    status = (F.when(F.col("_in_bronze"), F.lit("skipped"))
              .when(F.col("_published"), F.lit("landed"))
              .otherwise(F.lit("failed")))
    return joined.select("year", "month", "url", "key", status.alias("status"),
                         F.when(status == "failed",
                                F.concat(F.lit("not published: "), F.col("url"))).alias("error"))


def skip_processed_files(bronze_files: DataFrame, silver_files: DataFrame,
                         year: int = 2024) -> DataFrame:
    """Bronze month files still to clean: no silver object at the mirrored key,
    or one older than the bronze object."""
    b = bronze_files.where(in_month_folders("path", "bronze", year))
    s = silver_files.where(in_month_folders("path", "silver", year)).select(
        F.col("path").alias("silver_path"), F.col("modificationTime").alias("_silver_time"))
    joined = b.withColumn("silver_path", mirror_key("path")).join(s, "silver_path", "left")
    stale = F.col("_silver_time").isNull() | (F.col("_silver_time") < F.col("modificationTime"))
    return joined.where(stale).select("path", "length", "silver_path")


def gold_store_inventory(gold_files: DataFrame) -> DataFrame:
    """Classify every object of the gold store: 'temporary', 'log', 'export',
    'unknown_csv' or 'other' (first rule that applies), with its batch id."""
    lower = F.lower("path")
    known = None
    for token in GOLD_TOKENS:
        cond = lower.contains(token)
        known = cond if known is None else known | cond
    kind = (F.when(in_temporary_folder("path"), F.lit("temporary"))
            .when(F.col("path").startswith("gold/sparkHistoryLogs/"), F.lit("log"))
            .when(is_csv("path") & known, F.lit("export"))
            .when(is_csv("path"), F.lit("unknown_csv"))
            .otherwise(F.lit("other")))
    return gold_files.select("path", kind.alias("kind"), batch_id("path").alias("batch"), "length")
