"""Comparing the rows of two tables in blocks of bounded size.

Some searches compare every asking row with every row of the same place. The rows of a
place are dealt into blocks, and each pair of blocks is one group of work, so no task
ever holds more than two blocks of a place, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.tiles import sorted_groups

KEY = ["place", "asking_block", "row_block"]


def usable_vector(vector: str) -> Column:
    """True where a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def compare_blocks(asking: DataFrame, rows: DataFrame, sizes: tuple[int, int], schema: str,
                   compare: Callable[[pa.Table, pa.Table], pa.RecordBatch | None]) -> DataFrame:
    """What ``compare`` finds between the asking rows and the rows of each place.

    Both tables have the same columns, ``id`` and ``place`` among them; their blocks have
    about as many rows as ``sizes`` says. ``compare`` gets a block of asking rows and a block of rows, each in the
    order of ``id``. The number of places must be small enough to broadcast.
    """
    columns = [c for c in rows.columns if c != "place"]
    both = asking.select("place", *columns, F.lit(True).alias("asks")).union(
        rows.select("place", *columns, F.lit(False).alias("asks")))
    blocks = both.groupBy("place").agg(*[
        F.greatest(F.ceil(F.count_if(side) / size), F.lit(1)).cast("int").alias(name)
        for side, size, name in ((F.col("asks"), sizes[0], "askings"), (~F.col("asks"), sizes[1], "others"))])
    own = F.when(F.col("asks"), F.col("askings")).otherwise(F.col("others"))
    against = F.when(F.col("asks"), F.col("others")).otherwise(F.col("askings"))
    dealt = (both.join(F.broadcast(blocks), "place")
             .withColumn("own", F.pmod(F.xxhash64("id"), own).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), against - 1)))
             .select("place", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("asking_block"),
                     F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("row_block"), "asks", *columns))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, KEY):
            group = group if isinstance(group, pa.Table) else pa.Table.from_batches([group])
            asks = group.column("asks").to_numpy()
            first, second = np.flatnonzero(asks), np.flatnonzero(~asks)
            if len(first) and len(second):
                found = compare(group.take(first), group.take(second))
                if found is not None and found.num_rows:
                    yield found

    return dealt.repartition(*KEY).sortWithinPartitions(*KEY, "id").mapInArrow(work, schema)


def highest(scores: np.ndarray, allowed: np.ndarray, count: int, margin: float = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the allowed scores among each row's ``count`` highest, ties and
    scores less than ``margin`` lower included."""
    if scores.shape[1] > count:
        lowest = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
        place = scores.shape[1] - count
        limit = np.partition(np.where(allowed, scores, lowest), place, axis=1)[:, place]
        allowed = allowed & (scores >= (limit - margin if margin else limit)[:, None])
    return np.nonzero(allowed)


def first(row: np.ndarray, column: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Positions of each row's ``count`` highest scores, highest first, ties by column."""
    order = np.lexsort((column, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < count]


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``count`` highest allowed scores, highest first.

    Equal scores are taken in the order of their columns.
    """
    row, column = highest(scores, allowed, count)
    kept = first(row, column, scores[row, column], count)
    return row[kept], column[kept]
