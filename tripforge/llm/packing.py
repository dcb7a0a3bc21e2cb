"""Pack documents into as few token sequences of a fixed length as possible.

Only the number of pieces of each length matters for the packing, and there are
at most as many lengths as a sequence has tokens. The plan is therefore made from
that short histogram, whatever the number of documents:

1. For the longest pieces first, the gap they leave is looked up among the sums
   of one, two and three available lengths. A combination that fills the gap
   exactly is used as often as its lengths are available.
2. What finds no exact complement is filled best-fit: the longest piece that still
   fits, until none does.

Pieces of a length are then numbered across the cluster, and the plan says which
numbers go to which sequence and offset.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.texts import text_slices
from tripforge.llm.tokens import ENCODED_BYTES, with_end, word_tokenizer
from tripforge.workspace import new_work_dir

# Independent numberings per length, so that no frequent length falls to one task.
SHARDS = 128


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in one sequence, number of such sequences)`` using up all pieces."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        if not 0 < length <= capacity:
            raise ValueError(f"no piece may have {length} tokens")
        left[length] += n
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        times = min(int(left[a]) // n for a, n in Counter(lengths).items())
        for a in lengths:
            left[a] -= times
        plan.append((lengths, times))

    def complement(longest: int) -> tuple[int, ...] | None:
        """Up to three available lengths that fill the gap exactly, longest first."""
        gap = capacity - longest
        free = left[:gap + 1].copy()
        if longest <= gap:
            free[longest] -= 1
        if not gap or free[gap] > 0:
            return (gap,) if gap else ()
        have = free > 0
        halves = np.arange(gap // 2, gap)
        pair = halves[have[halves] & have[gap - halves] & ((2 * halves != gap) | (free[halves] > 1))]
        if len(pair):
            return int(pair[-1]), int(gap - pair[-1])
        for a in np.flatnonzero(have)[::-1]:
            rest = gap - a
            free[a] -= 1
            b = np.arange((rest + 1) // 2, min(a, rest - 1) + 1)
            b = b[(free[b] > 0) & (free[rest - b] > 0) & ((2 * b != rest) | (free[b] > 1))]
            free[a] += 1
            if len(b):
                return int(a), int(b[-1]), int(rest - b[-1])
        return None

    for length in range(capacity, 0, -1):
        while left[length] and (others := complement(length)) is not None:
            use((length, *others))
    while left.any():
        free, chosen, gap = left.copy(), [], capacity
        while len(fits := np.flatnonzero(free[:gap + 1])):
            chosen.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= chosen[-1]
        use(tuple(chosen))
    return plan


def _placements(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows ``(length, first number, end number, first sequence, offset)``."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of at most ``capacity`` ids per document, the first one shortest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            for part in text_slices(batch, max_bytes=ENCODED_BYTES):
                ids, offsets = with_end(*encoder.encode(part.column("text")), end_id)
                ids = ids.astype("<u4")
                rows, piece, start, length, crc = [], [], [], [], []
                for t, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                    cuts = [a, *range(a + ((b - a - 1) % capacity) + 1, b + 1, capacity)]
                    for k, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append(t)
                        piece.append(k)
                        start.append(x - a)
                        length.append(y - x)
                        crc.append(zlib.crc32(ids[x:y]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int,
                   capacity: int = 1024) -> DataFrame:
    """Place every document's ids, end id included, in sequences of ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut. A null or empty text is a
    document of the end id alone. Repeated rows and rows without a doc_id are
    packed like any other. An empty table gives an empty result.
    """
    folder = new_work_dir(spark, "packing")
    cut_pieces(documents, tokenizer, end_id, capacity).write.parquet(folder)
    pieces = (spark.read.schema(_PIECES).parquet(folder)
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARDS))))
    counts = pieces.groupBy("length").count().collect()
    plan = spark.createDataFrame(
        _placements(plan_sequences({r["length"]: r["count"] for r in counts}, capacity)),
        "length int, first long, end long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (pieces.groupBy("length", "shard").count()
              .select("length", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    # Both tables are bounded by the number of lengths, times shards or plan steps.
    numbered = (pieces.withColumn("number", F.row_number().over(own) - 1)
                .join(F.broadcast(shards), ["length", "shard"])
                .withColumn("number", F.col("number") + F.col("before")))
    here = ((numbered["length"] == plan["length"]) & (numbered["number"] >= plan["first"])
            & (numbered["number"] < plan["end"]))
    return (numbered.join(F.broadcast(plan), here)
            .select("doc_id", "piece", "start", numbered["length"].cast("long").alias("length"), "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))
