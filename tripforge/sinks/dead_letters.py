"""The dead-letter table: one row per failed month or file of a run.

Rows are (stage, source_key, error_message); the table is only appended to,
so a run never blocks on an earlier failure and every failure stays on record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.schemas import DEAD_LETTER_SCHEMA


def dead_letters(failures: DataFrame, stage: str, key_col: str, message_col: str) -> DataFrame:
    """Shape failure rows as dead letters of ``stage``."""
    return failures.select(F.lit(stage).alias("stage"), F.col(key_col).alias("source_key"),
                           F.coalesce(F.col(message_col), F.lit("failed")).alias("error_message"))


def append_dead_letters(letters: DataFrame, table_path: str) -> None:
    """Append dead letters to the Parquet table at ``table_path``."""
    letters.select([F.col(f.name).cast(f.dataType) for f in DEAD_LETTER_SCHEMA.fields]) \
        .write.mode("append").parquet(table_path)


def read_dead_letters(spark: SparkSession, table_path: str) -> DataFrame:
    """The dead-letter table; empty when nothing was ever appended."""
    try:
        return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(table_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], DEAD_LETTER_SCHEMA)
        raise
