"""Gold export to warehouse: validate each exported batch and load it into
the four typed star tables, or reject it whole before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.keys import batch_id
from tripforge.operators.warehouse import batch_decisions, cast_to_schema
from tripforge.schemas import STAR_TABLE_NAMES
from tripforge.sinks.star_tables import BATCH, append_rows, create_star_tables, empty_batches


def load_warehouse(spark: SparkSession, lines: DataFrame, warehouse_root: str, work_dir: str,
                   mode: str = "replace", tables: list[str] | None = None) -> DataFrame:
    """Load every batch of exported gold CSV text into the star tables.

    Every file of every batch is routed, parsed and typed first; the typed
    rows and the per-batch decisions are written to ``work_dir`` before any
    star table is touched, and only accepted batches are appended. Mode
    'replace' (default) overwrites each loaded batch's partition in every table,
    also where the batch has no row left, so a rerun leaves it loaded once;
    'append' adds another copy. ``tables`` limits which tables are written (all
    four by default). Returns one row per batch: batch, status, reason and the
    rows appended per table.
    """
    work = work_dir.rstrip("/")
    create_star_tables(spark, warehouse_root)
    cast_to_schema(lines).withColumn(BATCH, batch_id("path")).write.mode("overwrite").parquet(
        f"{work}/typed")
    typed = spark.read.parquet(f"{work}/typed")
    batch_decisions(lines, typed).write.mode("overwrite").parquet(f"{work}/decisions")
    decisions = spark.read.parquet(f"{work}/decisions")
    loaded = decisions.where(F.col("status") == "loaded").select(BATCH)
    accepted = typed.join(loaded, BATCH, "left_semi")
    for table in tables or STAR_TABLE_NAMES:
        if mode == "replace":
            rows = accepted.where((F.col("table") == table) & (F.size("bad_columns") == 0))
            empty_batches(spark, loaded.join(rows, BATCH, "left_anti"), warehouse_root, table)
        append_rows(accepted.where(F.col("table") == table), warehouse_root, table, mode)
    return decisions
