"""Nearest vectors by largest inner product, searched in learned partitions.

A sample's vectors are linked with their nearest others, and this graph is cut into
partitions of equal size that keep neighbours together. A small network learns from a
vector in which partitions its neighbours lie. It gives every row its partition and
every query the partitions to search, most probable first; the rows found there are
ranked by their true inner products.

How many partitions a query visits follows from the sample: as many as hold the wanted
share of the neighbours of sampled vectors that the network was not trained on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.pair_blocks import compare_blocks, first, highest, matrix, usable_vector
from tripforge.workspace import new_work_dir


@dataclass(frozen=True)
class Settings:
    recall: float = 0.95        # share of the sample's neighbours that a search should find
    sample: int = 16_384        # vectors that the partitions are learned from, about
    partitions: int = 32        # more of them narrow the search where vectors form many groups
    least_sampled: int = 64     # sampled vectors of a partition; a small table has fewer partitions
    links: int = 10             # neighbours of a vector in the graph
    hidden: int = 128           # units of the network
    epochs: int = 12
    queries: int = 1024         # queries of a partition that are answered together
    rows: int = 32_768          # rows of a partition that one task ranks for them


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer; ``visits`` partitions are searched for a query."""
    first: np.ndarray
    second: np.ndarray
    visits: int

    def partitions(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable partitions of each vector, most probable first."""
        odds = _layer(np.maximum(_layer(_unit(vectors), self.first), 0), self.second)
        return np.argsort(-odds, axis=1, kind="stable")[:, :count]


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # lengths cannot over- or underflow
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _layer(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def _neighbours(vectors: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places of the rows ``among`` with the largest inner products, without the vector itself."""
    out = []
    for a in range(0, len(vectors), 256):
        scores = -vectors[a:a + 256] @ among.T
        if vectors is among:
            scores[np.arange(len(scores)), a + np.arange(len(scores))] = np.inf
        out.append(np.argpartition(scores, count - 1, axis=1)[:, :count])
    return np.concatenate(out)


def cut_graph(vectors: np.ndarray, links: np.ndarray, parts: int) -> np.ndarray:
    """A part for each vector so that linked vectors share one, all parts of equal size.

    Begins with the nearest of ``parts`` centres and then moves vectors, those with the
    most to gain first, to the part that most of their links lead to.
    """
    n = len(vectors)
    room = -(-n // parts)
    rng = np.random.default_rng(3)
    centres = vectors[rng.choice(n, parts, replace=False)]
    part = np.zeros(n, np.int64)
    for step in range(12):
        if step < 6:
            wish = vectors @ centres.T
        else:
            wish = np.zeros((n, parts))
            np.add.at(wish, (np.repeat(np.arange(n), links.shape[1]), part[links].ravel()), 1.0)
            np.add.at(wish, (links.ravel(), np.repeat(part, links.shape[1])), 1.0)
            wish[np.arange(n), part] += 0.5
        part = _fill(wish, room)
        centres = np.stack([vectors[part == k].mean(axis=0) if (part == k).any() else centres[k] for k in range(parts)])
        centres = _unit(centres + 1e-12)
    return part


def _fill(wish: np.ndarray, room: int) -> np.ndarray:
    """The most wished part for each row, with at most ``room`` rows in a part."""
    part = np.full(len(wish), -1)
    left = np.full(wish.shape[1], room)
    open_rows = np.arange(len(wish))
    while len(open_rows):
        among = np.where(left > 0, wish[open_rows], -np.inf)
        choice = among.argmax(axis=1)
        second = np.partition(among, -2, axis=1)[:, -2] if among.shape[1] > 1 else np.zeros(len(among))
        gain = among[np.arange(len(choice)), choice] - np.maximum(second, -1e9)
        order = np.lexsort((-gain, choice))
        place = np.arange(len(order)) - np.searchsorted(choice[order], choice[order])
        fits = order[place < left[choice[order]]]
        part[open_rows[fits]] = choice[fits]
        left -= np.bincount(choice[fits], minlength=len(left))
        open_rows = np.delete(open_rows, fits)
    return part


def _train(x: np.ndarray, target: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Fit the network to the distribution of each vector's neighbours over the parts."""
    rng = np.random.default_rng(5)
    weights = [rng.standard_normal((x.shape[1] + 1, s.hidden)),
               rng.standard_normal((s.hidden + 1, target.shape[1])) * np.sqrt(1 / s.hidden)]
    mean = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(s.epochs):
        order = rng.permutation(len(x))
        for a in range(0, len(x), 256):
            at = order[a:a + 256]
            inner = np.maximum(_layer(x[at], weights[0]), 0)
            odds = _layer(inner, weights[1])
            p = np.exp(odds - odds.max(axis=1, keepdims=True))
            gap = (p / p.sum(axis=1, keepdims=True) - target[at]) / len(at)
            back = (gap @ weights[1][:-1].T) * (inner > 0)
            slopes = [np.r_[x[at].T @ back, back.sum(axis=0)[None]], np.r_[inner.T @ gap, gap.sum(axis=0)[None]]]
            step += 1
            rate = 2e-3 * (1 - epoch / s.epochs)
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1]


def learn(vectors: np.ndarray, s: Settings) -> Router:
    """Partitions for a table from a sample of its vectors."""
    parts = max(1, min(s.partitions, len(vectors) // s.least_sampled))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), np.zeros((2, 1)), 1)
    held = np.arange(len(vectors)) % 8 == 0
    known, asked = vectors[~held], vectors[held]
    links = _neighbours(known, known, min(s.links, len(known) - 1))
    part = cut_graph(_unit(known), links, parts)
    target = np.zeros((len(known), parts))
    np.add.at(target, (np.repeat(np.arange(len(known)), links.shape[1]), part[links].ravel()), 1.0)
    target[np.arange(len(known)), part] += 1.0
    router = Router(*_train(_unit(known), target / target.sum(axis=1, keepdims=True), s), parts)
    # How far down the list of a held-out vector's partitions its neighbours lie.
    home = router.partitions(known, 1)[:, 0]
    places = np.argsort(router.partitions(asked, parts), axis=1)
    found = places[np.arange(len(asked))[:, None], home[_neighbours(asked, known, links.shape[1])]]
    visits = int(np.searchsorted(np.cumsum(np.bincount(found.ravel(), minlength=parts)), s.recall * found.size)) + 1
    return Router(router.first, router.second, min(visits, parts))


def _nearest(asking: pa.Table, rows: pa.Table, count: int) -> pa.RecordBatch:
    """The rows with the largest inner products for each query, without its own row."""
    a, b = matrix(asking.column("vector")), matrix(rows.column("vector"))
    ids, own = rows.column("id").to_numpy(), asking.column("id").to_numpy()
    found = []
    with np.errstate(over="ignore", invalid="ignore"):
        margin = 1e-12 * np.abs(a).max() * np.abs(b).max() * a.shape[1]
        for k in range(0, len(b), 1024):
            part = b[k:k + 1024]
            query, row = highest(np.nan_to_num(a @ part.T), own[:, None] != ids[k:k + 1024], count, margin)
            # Summed in one order for all pairs, so that equal vectors have equal scores.
            found.append((query, row + k, np.nan_to_num((a[query] * part[row]).sum(axis=1))))
    query, row, score = (np.concatenate(c) for c in zip(*found, strict=True))
    kept = first(query, row, score, count)
    return pa.RecordBatch.from_arrays([pa.array(own[query[kept]]), pa.array(ids[row[kept]]), pa.array(score[kept])],
                                      names=["query_id", "vec_id", "score"])


def nearest_vectors(spark: SparkSession, embeddings: DataFrame, is_query: str, count: int = 20,
                    settings: Settings | None = None) -> DataFrame:
    """The ``count`` nearest other rows of each row that the SQL condition ``is_query`` holds for.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision; equal scores come in the order of vec_id. Every row can be found; the
    partitions are learned from a sample of about ``settings.sample`` rows, and a row is
    missed where it lies in none that a query visits. Rows with a null vec_id take no part,
    nor do vectors that are null, empty or zero, hold null or non-finite components, or have
    another length than most. A repeated vec_id counts once, by its smallest vector. An
    empty table gives an empty result.
    """
    s = settings or Settings()
    work = new_work_dir(spark, "nearest-vectors")
    usable = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.expr(f"coalesce({is_query}, false)").alias("asks"),
    ).where(F.col("id").isNotNull() & usable_vector("vector") & F.exists("vector", lambda x: x != 0))
    usable.groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.*").write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    result = "query_id long, vec_id long, score double"
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])

    # Of equal vectors only the first ids can be among the nearest of any query.
    copies = Window.partitionBy("vector").orderBy("id")
    (rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
     .write.parquet(f"{work}/found"))
    found = spark.read.parquet(f"{work}/found")
    distinct = found.where("copy = 1")
    total = distinct.count()
    share = int(min(1.0, s.sample / total) * (1 << 30))
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("id", "vector")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = pa.Table.from_batches(batches, pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64()))]))
        router = learn(matrix(vectors.sort_by("id").column("vector")), s)
        yield pa.RecordBatch.from_pydict({"router": [pickle.dumps(router)]})

    # The sample is bounded, so one task can learn from it.
    router = pickle.loads(sample.repartition(1).mapInArrow(fit, "router binary").first()["router"])

    def placed(table: DataFrame, visits: int) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    places = router.partitions(matrix(batch.column("vector")), visits).astype(np.int32)
                    offsets = pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(places.ravel()))],
                        names=["id", "vector", "places"])

        return (table.select("id", "vector").mapInArrow(place, "id long, vector array<double>, places array<int>")
                .select("id", "vector", F.explode("places").alias("place")))

    pairs = compare_blocks(placed(rows.where("asks"), router.visits), placed(found, 1), (s.queries, s.rows), result,
                           lambda a, b: _nearest(a, b, count))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
