"""Reports over the object listing of the stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import files
from tripforge.sources.tables import read_table


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_listing")


def list_layer_files(spark: SparkSession, tables_dir: str, store: str = "bronze",
                     prefix: str | None = None) -> DataFrame:
    """Objects of one store, repeated listing entries resolved to the newest."""
    return files.list_layer_files(listing(spark, tables_dir), store, prefix)


def filter_layer_paths(spark: SparkSession, tables_dir: str, layer: str = "bronze",
                       year: int = 2024) -> DataFrame:
    """Keys of one year's month files that the cleaning and gold jobs read."""
    return files.filter_layer_paths(files.list_layer_files(listing(spark, tables_dir), layer),
                                    layer, year)


def skip_landed(spark: SparkSession, tables_dir: str, year: int = 2024,
                months: Sequence[int] = files.DEFAULT_MONTHS) -> DataFrame:
    """Wanted months whose bronze key does not exist yet."""
    manifest = files.month_manifest(spark, year, months)
    return files.skip_landed(manifest, listing(spark, tables_dir))


def ingest_plan(spark: SparkSession, tables_dir: str, year: int = 2024,
                months: Sequence[int] = files.DEFAULT_MONTHS) -> DataFrame:
    """What an ingest of the wanted months would do, judged from the listing."""
    return files.ingest_plan(files.month_manifest(spark, year, months), listing(spark, tables_dir))


def skip_processed_files(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Bronze month files with no silver copy, or an older one."""
    objects = listing(spark, tables_dir)
    return files.skip_processed_files(files.list_layer_files(objects, "bronze"),
                                      files.list_layer_files(objects, "silver"), year)


def gold_store_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold-store object classified as export, temporary, log or other."""
    return files.gold_store_inventory(files.list_layer_files(listing(spark, tables_dir), "gold"))


def store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and zero-byte objects per store after resolving repeated
    listing entries to the newest."""
    objects = listing(spark, tables_dir)
    newest = objects.groupBy("store", "path").agg(
        F.max(F.struct("last_modified", "etag", "size_bytes")).alias("e"))
    return newest.groupBy("store").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("e.size_bytes").alias("bytes"),
        F.sum((F.col("e.size_bytes") == 0).cast("bigint")).alias("empty_objects"))
