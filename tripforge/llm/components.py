"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.workspace import new_work_dir


def connected_components(spark: SparkSession, links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the long columns ``a`` and ``b``. Returns ``id`` and
    ``component_id`` for every id that has a link to a smaller one; ids that
    are absent are their own component. Null ends are ignored.

    Alternates large-star and small-star steps: each node's neighbours are
    moved to its smallest neighbour until only stars around the smallest ids
    remain, in a number of rounds that grows with the logarithm of the longest
    path. Every round is written to the shared checkpoint folder, so a lost
    executor never replays more than one round.
    """
    work = new_work_dir(spark, "components")

    def stored(edges: DataFrame, step: str) -> tuple[DataFrame, tuple]:
        edges.write.mode("overwrite").parquet(f"{work}/{step}")
        table = spark.read.schema("a long, b long").parquet(f"{work}/{step}")
        state = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    # Every edge points from the larger id a to the smaller id b.
    edges, state = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "0")
    for n in range(1, max_rounds + 1):
        if not state[0]:
            break
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        small = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges, new_state = stored(small, str(n))
        if new_state == state:
            break
        state = new_state
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
