"""The monthly chain: ingest, clean, gold build and warehouse load, in order.

Each stage starts only after the previous one has committed its writes
(every stage ends in a completed Spark write), failures of every stage land
in one dead-letter table, and the star tables are replaced per batch, so
running the chain twice leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.jobs.cleaning import bronze_to_silver
from tripforge.jobs.gold import silver_lake_to_gold
from tripforge.jobs.ingest import ingest_bronze
from tripforge.jobs.warehouse import load_warehouse
from tripforge.operators.files import DEFAULT_MONTHS, PUBLISHER_ROOT, month_manifest
from tripforge.schemas import STAR_TABLE_NAMES
from tripforge.sinks.dead_letters import append_dead_letters, dead_letters
from tripforge.sinks.star_tables import read_star_table
from tripforge.sources.lake import list_store, read_text_lines


def monthly_run(spark: SparkSession, lake_root: str, warehouse_root: str, work_dir: str,
                year: int = 2024, months: Sequence[int] = DEFAULT_MONTHS,
                publisher_root: str = PUBLISHER_ROOT, fetch_root: str | None = None,
                batch: str | None = None, dead_letter_path: str | None = None) -> DataFrame:
    """Run the chain for ``year`` and return (table, rows) of the star tables.

    The gold export goes to ``<lake>/gold/batch=<batch>/`` (batch defaults to
    the year) and is loaded in mode 'replace'. Dead letters of all stages are
    appended to ``dead_letter_path`` (default ``<lake>/_dead_letters``).
    """
    root = lake_root.rstrip("/")
    work = work_dir.rstrip("/")
    batch = batch or str(year)
    dl = dead_letter_path or f"{root}/_dead_letters"

    manifest = month_manifest(spark, year, months, publisher_root)
    ingest_bronze(spark, manifest, list_store(spark, root, "bronze"), root, f"{work}/ingest",
                  publisher_root, fetch_root, dl)

    bronze_to_silver(spark, root, f"{work}/clean", year, dead_letter_path=dl)

    gold_prefix = f"gold/batch={batch}"
    silver_lake_to_gold(spark, root, f"{root}/{gold_prefix}", f"{work}/gold", "all", dl, year)

    lines = read_text_lines(spark, root, gold_prefix)
    decisions = load_warehouse(spark, lines, warehouse_root, f"{work}/load", "replace")
    rejected = decisions.where(F.col("status") == "rejected")
    append_dead_letters(dead_letters(rejected, "load", "batch", "reason"), dl)

    counts = None
    for table in STAR_TABLE_NAMES:
        c = read_star_table(spark, warehouse_root, table).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
