"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, components.

Equal vectors are collapsed to one. Each table hashes a vector to the signs of its
projections on random hyperplanes; vectors meet where a table gives them the same
signs. Buckets are compared as matrices, in blocks of bounded size, and every pair
is confirmed by its cosine in double precision. A pair that meets in several tables
is counted in the first of them, so neither pairs nor duplicates of pairs are ever
written out: a block gives each vector's number of links and one edge that ties it
to its group.

With 10 signs and 36 tables a pair at cosine 0.9 is missed with probability 2e-4.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.components import connected_components
from tripforge.llm.tiles import smallest_reachable, sorted_groups
from tripforge.workspace import new_work_dir


@dataclass(frozen=True)
class Settings:
    cosine: float = 0.9
    signs: int = 10
    tables: int = 36
    block: int = 1024    # vectors of a bucket compared with as many others at once


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hash(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(np.asarray(batch.column("vector").offsets))
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            planes = np.random.default_rng(int(size)).standard_normal((int(size), s.tables * s.signs))
            signs = (_matrix(part.column("vector")) @ planes > 0).reshape(-1, s.tables, s.signs)
            codes = (signs @ (1 << np.arange(s.signs))).astype(np.int32)
            offsets = pa.array(np.arange(len(codes) + 1) * s.tables, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                names=[*part.schema.names, "codes"])


def _link(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["size", "place", "code", "i", "j"]):
        i, j, place = (group.column(c)[0].as_py() for c in ("i", "j", "place"))
        ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        if len(ids) < 2:
            continue
        unit = _matrix(group.column("vector"))
        unit /= np.abs(unit).max(axis=1, keepdims=True)  # lengths cannot over- or underflow
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        rows = np.flatnonzero(block == i)
        cols = rows if i == j else np.flatnonzero(block == j)
        codes = _matrix(group.column("codes")).astype(np.int32)
        near = unit[rows] @ unit[cols].T >= s.cosine
        if i == j:
            np.fill_diagonal(near, False)
        a, b = np.nonzero(near)
        if not len(a):
            continue
        # Pairs that an earlier table has brought together are already counted.
        seen = np.zeros(len(a), bool)
        for t in range(place):
            seen |= codes[rows[a], t] == codes[cols[b], t]
        a, b = rows[a[~seen]], cols[b[~seen]]
        if i != j:
            a, b = np.r_[a, b], np.r_[b, a]
        if not len(a):
            continue
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        root = smallest_reachable(len(ids), np.r_[a, b], np.r_[b, a])
        told = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(links[told]), pa.array(ids[root[told]])],
                                         names=["id", "links", "other"])


def link_vectors(spark: SparkSession, embeddings: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Links between all vectors whose cosine reaches the threshold, and their groups.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest vec_id reachable)
    and ``kept`` (it is its own component_id). Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing, nor do vectors
    of different lengths. Repeated rows count as further vectors. A null vec_id
    takes no part and has a null component. An empty table gives an empty result.
    """
    s = settings or Settings()
    work = new_work_dir(spark, "vector-links")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    valid = (F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    usable = rows.where(valid)
    (usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
     .write.parquet(f"{work}/classes"))
    classes = spark.read.parquet(f"{work}/classes")
    coded = classes.mapInArrow(lambda it: _hash(it, s), classes.selectExpr("*", "array(0) AS codes").schema)
    coded.write.parquet(f"{work}/coded")
    coded = (spark.read.parquet(f"{work}/coded").withColumn("size", F.size("vector"))
             .select("*", F.posexplode("codes").alias("place", "code")))
    bucket = ["size", "place", "code"]
    # At most one row per table and combination of signs (and vector length).
    sizes = coded.groupBy(bucket).agg(F.ceil(F.count("*") / s.block).cast("int").alias("blocks"))
    tiles = (coded.join(F.broadcast(sizes), bucket)
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*bucket, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "block", "id", "copies", "vector", "codes"))
    key = [*bucket, "i", "j"]
    (tiles.repartition(*key).sortWithinPartitions(*key)
     .mapInArrow(lambda it: _link(it, s), "id long, links long, other long").write.parquet(f"{work}/links"))
    found = spark.read.parquet(f"{work}/links")
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    totals = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    linked = usable.join(totals, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(valid, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
