"""The four typed star tables, kept as Parquet tables partitioned by batch.

Each loaded export batch is one partition of every table, so loading a batch
again in mode 'replace' overwrites exactly that batch (dynamic partition
overwrite) and mode 'append' adds a second copy.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.schemas import STAR_TABLE_NAMES, STAR_TABLES, star_schema

BATCH = "batch"


def table_path(warehouse_root: str, table: str) -> str:
    return f"{warehouse_root.rstrip('/')}/{table}"


def table_schema(table: str) -> T.StructType:
    """Columns of a star table as stored: its typed columns, then ``batch``."""
    return T.StructType(star_schema(table).fields + [T.StructField(BATCH, T.StringType())])


def create_star_tables(spark: SparkSession, warehouse_root: str) -> None:
    """Create each of the four tables, empty and typed, when it does not exist."""
    for table in STAR_TABLE_NAMES:
        empty = spark.createDataFrame([], table_schema(table))
        empty.write.mode("ignore").partitionBy(BATCH).parquet(table_path(warehouse_root, table))


def read_star_table(spark: SparkSession, warehouse_root: str, table: str) -> DataFrame:
    """A star table with its declared types (``batch`` last)."""
    df = spark.read.schema(table_schema(table)).parquet(table_path(warehouse_root, table))
    return df.select(*[f.name for f in table_schema(table).fields])


def append_rows(rows: DataFrame, warehouse_root: str, table: str,
                mode: str = "append") -> DataFrame:
    """Write rows into ``table`` matching columns by name and return the rows
    that could not be inserted (those with any ``bad_columns``).

    ``mode`` 'append' adds rows; 'replace' overwrites the batches present in
    ``rows``. Rows without a ``batch`` column go to batch '' (an unnamed one).
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    has_bad = "bad_columns" in rows.columns
    good = rows.where(F.size("bad_columns") == 0) if has_bad else rows
    batch = F.col(BATCH) if BATCH in rows.columns else F.lit("")
    shaped = good.select(*[F.col(n).cast(t).alias(n) for n, t in STAR_TABLES[table]],
                         batch.cast("string").alias(BATCH))
    writer = shaped.write.partitionBy(BATCH)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(table_path(warehouse_root, table))
    if has_bad:
        return rows.where(F.size("bad_columns") > 0)
    return rows.where(F.lit(False))


def empty_batches(spark: SparkSession, batches: DataFrame, warehouse_root: str, table: str) -> None:
    """Overwrite the partitions of these batches with no row, where they hold any."""
    held = read_star_table(spark, warehouse_root, table).select(BATCH).distinct()
    for row in held.join(batches, BATCH, "left_semi").collect():
        folder = f"{table_path(warehouse_root, table)}/{BATCH}={quote(row[BATCH], safe=' ()-_.,')}"
        spark.createDataFrame([], star_schema(table)).write.mode("overwrite").parquet(folder)


def register_star_tables(spark: SparkSession, warehouse_root: str,
                         database: str | None = None) -> list[str]:
    """Register the four star tables in the session catalog over their
    folders (created empty when absent) and return their qualified names.

    Tables are external Parquet tables partitioned by batch; their partitions
    are recovered from the folders, so loads written by :func:`append_rows`
    show up after a ``REFRESH TABLE``.
    """
    create_star_tables(spark, warehouse_root)
    names = []
    for table in STAR_TABLE_NAMES:
        name = f"`{database}`.`{table}`" if database else f"`{table}`"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(table).fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({BATCH}) LOCATION '{table_path(warehouse_root, table)}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        names.append(name)
    return names
