"""One bad file leaves the others' rows alone. The damage is made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from tripforge.operators import gold


def key(month: int, name: str = "trips") -> str:
    return f"bronze/year=2024/month={month:02d}/{name}.parquet"


def kept(frame) -> list[tuple[str, int]]:
    return sorted((r.silver_file.replace("silver/", "bronze/"), r.source_row) for r in frame.collect())


def damage_data(path: str) -> None:
    """Overwrite the pages between the leading mark and the footer."""
    start = pq.ParquetFile(path).metadata.row_group(0).column(0).dictionary_page_offset or 4
    with open(path, "r+b") as handle:
        handle.seek(start)
        handle.write(b"\xff" * 60)


def with_text_pickup(path: str, value: str) -> None:
    table = pq.read_table(path)
    at = table.schema.get_field_index("tpep_pickup_datetime")
    pq.write_table(table.set_column(at, "tpep_pickup_datetime", pa.array([value] * table.num_rows)), path)


def test_last_file_without_complete_rows_gives_no_rows(spark):
    rows = spark.createDataFrame([("silver/a", 1), ("silver/b", 2)], "silver_file string, x int")
    files = spark.createDataFrame([("silver/a",), ("silver/c",)], "silver_file string")
    assert [r.x for r in gold.last_file(rows).collect()] == [2]
    assert gold.last_file(rows, files=files).count() == 0
