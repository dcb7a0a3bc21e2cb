"""Hard negatives: rows of another label that score almost as high as a positive.

An anchor's positives are the rows of its label that score highest with it. Each positive
opens a window of scores just below its own, and the highest rows of other labels in that
window are its negatives.

Anchors meet all rows block by block. A first pass finds the positives, a second one the
few rows of each block that a window can take. These pairs are shuffled under the key
(anchor, descending score, positives first, id), and one pass over the sorted keys opens a
window at each positive and fills it with the negatives that follow, so no anchor's rows
are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.pair_blocks import best, compare_blocks, matrix, usable_vector
from tripforge.workspace import new_work_dir

POSITIVE, NEGATIVE = 0, 1


@dataclass(frozen=True)
class Settings:
    positives: int = 5      # per anchor
    negatives: int = 5      # per positive
    percent: int = 80       # of the positive's score that a negative needs
    scale: int = 256        # components are scaled and rounded down, so that scores are whole numbers
    block: int = 1024       # rows compared with as many others at once


def _scores(asking: pa.Table, rows: pa.Table) -> np.ndarray:
    """Inner products of whole numbers, which double precision holds exactly."""
    return (matrix(asking.column("vector")) @ matrix(rows.column("vector")).T).astype(np.int64)


def _same_label(asking: pa.Table, rows: pa.Table) -> np.ndarray:
    return asking.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()


def _pairs(asking: pa.Table, rows: pa.Table, scores: np.ndarray, at: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(asking.column("id").to_numpy()[at[0]]), pa.array(scores[at]),
         pa.array(rows.column("id").to_numpy()[at[1]])], names=["anchor_id", "score", "id"])


def _find_positives(asking: pa.Table, rows: pa.Table, s: Settings) -> pa.RecordBatch:
    scores = _scores(asking, rows)
    other = asking.column("id").to_numpy()[:, None] != rows.column("id").to_numpy()
    return _pairs(asking, rows, scores, best(scores, _same_label(asking, rows) & other, s.positives))


def _find_negatives(asking: pa.Table, rows: pa.Table, s: Settings) -> pa.RecordBatch:
    """The rows that come first in the window of one of the anchor's positives."""
    scores, different = _scores(asking, rows), ~_same_label(asking, rows)
    windows = asking.column("positives").to_pylist()
    taken = np.zeros(scores.shape, bool)
    for k in range(s.positives):
        top = np.array([w[k] if k < len(w) else -1 for w in windows], np.int64)[:, None]
        inside = (scores <= top) & (s.percent * top <= 100 * scores)
        taken[best(scores, different & inside, s.negatives)] = True
    return _pairs(asking, rows, scores, np.nonzero(taken))


def fill_windows(keys: Iterable[tuple[int, int, int, int]], s: Settings) -> Iterator[tuple[int, ...]]:
    """Negatives of each positive from keys (anchor, -score, kind, id) in sorted order.

    Yields (anchor, positive, rank, negative, positive's score, negative's score).
    """
    anchor, windows = None, []
    for this, minus_score, kind, row in keys:
        if this != anchor:
            anchor, windows = this, []
        score = -minus_score
        if kind == POSITIVE:
            windows.append([row, score, 0])
            continue
        # Scores only fall, so a window that a negative has fallen out of stays closed.
        windows = [w for w in windows if w[2] < s.negatives and s.percent * w[1] <= 100 * score]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], row, window[1], score


def mine_negatives(spark: SparkSession, rows: DataFrame, is_anchor: str, settings: Settings | None = None) -> DataFrame:
    """Negatives of the positives of each row that the SQL condition ``is_anchor`` holds for.

    ``rows`` needs ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are inner products of the scaled
    components; equal scores come in the order of vec_id. All rows are compared, and a
    positive without a row in its window gives none. Rows with a null vec_id or label, or
    an embedding that is null or empty or has null or non-finite components, take no part;
    nor do embeddings of different lengths meet. A repeated vec_id counts once, by its
    smallest label and embedding. Components are limited so that scores stay below 2**53
    (46,000 with the usual scale and 64 components). An empty table gives an empty result.
    """
    s = settings or Settings()
    work = new_work_dir(spark, "hard-negatives")
    usable = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"), F.expr(f"coalesce({is_anchor}, false)").alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable_vector("vector"))
    most = F.floor(F.sqrt(F.lit(2.0**53) / F.size("vector"))).cast("double")
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * s.scale).cast("double"), most), -most))
    (usable.withColumn("vector", whole).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
     .select("id", "row.*", F.size("row.vector").alias("place"), F.expr("array(0L)").alias("positives"))
     .write.parquet(f"{work}/rows"))
    table = spark.read.parquet(f"{work}/rows")
    anchors, table = table.where("anchor").drop("anchor"), table.drop("anchor")
    pair = "anchor_id long, score long, id long"

    found = compare_blocks(anchors, table, (s.block, s.block), pair, lambda a, b: _find_positives(a, b, s))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= s.positives).write.parquet(f"{work}/positives")
    positives = spark.read.parquet(f"{work}/positives")

    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    windows = anchors.drop("positives").join(scores, "id").select(table.columns)
    negatives = compare_blocks(windows, table, (s.block, s.block), pair, lambda a, b: _find_negatives(a, b, s))

    pairs = positives.select("anchor_id", "score", F.lit(POSITIVE), "id").union(
        negatives.select("anchor_id", "score", F.lit(NEGATIVE), "id"))
    mined = (pairs.rdd.map(lambda r: ((r[0], -r[1], r[2], r[3]), None))
             .repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                                 lambda key: portable_hash(key[0]))
             .mapPartitions(lambda part: fill_windows((key for key, _ in part), s)))
    return spark.createDataFrame(
        mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        verifySchema=False)
