"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is its set of distinct word shingles (words lie between ASCII white
space, A-Z lower-cased). Two documents are linked when the Jaccard similarity
of their sets reaches the threshold, and linked documents form groups.

1. One pass computes a MinHash signature and band keys per document; documents
   with equal sets are collapsed to one representative.
2. Representatives that share a band key are candidates. Small buckets give all
   their pairs. In a large bucket every member is first compared with one
   centre, drawn anew for each band, so the work stays linear in its size;
   afterwards only members that are still in different groups are compared with
   each other, in tiles of bounded size.
3. Candidates are compared a batch of signature places at a time. With a uniform
   prior the similarity after m of n equal places is Beta(m + 1, n - m + 1); a
   pair is dropped as soon as the probability of reaching the threshold falls
   below the chosen miss probability.
4. Surviving pairs tie documents to candidate groups. The full shingle sets of a
   group are compared in one place, so each text travels once and not once per
   pair; only edges that tie the confirmed groups together are written out.
   A bitmap of the candidates keeps most other texts from being sent at all.

The band layout misses a pair at similarity 0.8 with a probability of 3e-6.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.components import connected_components
from tripforge.llm.texts import hash_words, mix, shingle_hashes, split_words, text_slices
from tripforge.llm.tiles import smallest_reachable, sorted_groups
from tripforge.workspace import new_work_dir


@dataclass(frozen=True)
class Settings:
    shingle_words: int = 4
    percent: int = 80          # smallest Jaccard similarity of a link, in per cent
    bands: int = 32
    rows: int = 5              # signature places per band
    batch: int = 32            # signature places compared at a time
    miss: float = 1e-7         # posterior probability below which a pair is dropped
    small_bucket: int = 12     # buckets up to this size give all their pairs
    tile: int = 512            # members of a large bucket compared at once
    block: int = 256           # documents of a candidate group compared with as many others

    @property
    def places(self) -> int:
        return self.bands * self.rows


def _families(places: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20_011)
    return (rng.integers(0, 2**31, places).astype(np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, places).astype(np.uint32))


def _signature(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = np.full(len(a), 2**32 - 1, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(out, (x[i:i + 2048, None] * a + b).min(axis=0), out=out)
    return out


def document_sets(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    codes, vocabulary, offsets = split_words(pc.ascii_lower(text))
    words = hash_words(vocabulary)[codes]
    for i in range(len(text)):
        yield np.unique(shingle_hashes(words[offsets[i]:offsets[i + 1]], size))


# Bits of the map of candidate ids; its 64-bit words are broadcast, 2**18 at most.
_MAP_BITS = 1 << 24


def possible_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The rows whose ``id`` may be among the ids of ``members``, without a shuffle of the rows.

    All rows of a member stay. Of the others, about one in ``_MAP_BITS`` stays for
    each different member, so a join still has to follow.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_MAP_BITS))
    word, bit = F.floor(place / 64), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(id), {_MAP_BITS}) % 64 AS INT))")
    bitmap = members.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(bitmap), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


_SIGNED = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"


def _sign(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    a, b = _families(s.places)
    band_no = np.arange(1, s.bands + 1, dtype=np.uint64)
    for batch in batches:
        for part in text_slices(batch):
            sizes, digests, signatures, bands = [], [], [], []
            for shingles in document_sets(part.column("text"), s.shingle_words):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                sig = _signature(shingles, a, b)
                signatures.append(sig.astype(np.uint16).tobytes())
                key = band_no.copy()
                for column in sig.reshape(s.bands, s.rows).T:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"])


def fewest_matches(s: Settings) -> list[tuple[int, int]]:
    """``(places compared, fewest equal places to go on)`` after each batch.

    P(similarity >= t) after m of n equal places is the upper tail of
    Beta(m + 1, n - m + 1), which equals P(Binomial(n + 1, t) <= m).
    """
    t, out = s.percent / 100, []
    for n in range(s.batch, s.places + 1, s.batch):
        tail, m = 0.0, -1
        while tail < s.miss:
            m += 1
            tail += math.comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        out.append((n, m))
    return out


def _prune(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    steps = fewest_matches(s)
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (_signature_rows(batch.column(c), s) for c in ("sig_a", "sig_b"))
        alive, equal, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
        for n, fewest in steps:
            equal[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
            alive, done = alive[equal[alive] >= fewest], n
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _signature_rows(column: pa.Array, s: Settings) -> np.ndarray:
    flat = b"".join(column.to_pylist())
    return np.frombuffer(flat, np.uint16).reshape(len(column), s.places)


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left has in common with each on the right."""
    a, b = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (left, right))
    owner_a, owner_b = (np.repeat(np.arange(len(x)), [len(s) for s in x]) for x in (left, right))
    common = np.intersect1d(a, b)
    counts = np.zeros((len(left), len(right)), np.float32)
    at_a, at_b = np.searchsorted(common, a), np.searchsorted(common, b)
    in_a = np.flatnonzero(np.append(common, np.uint64(0))[at_a] == a) if len(common) else at_a[:0]
    in_b = np.flatnonzero(np.append(common, np.uint64(0))[at_b] == b) if len(common) else at_b[:0]
    width = 4096
    for lo in range(0, len(common), width):
        x, y = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        for matrix, owner, at, rows in ((x, owner_a, at_a, in_a), (y, owner_b, at_b, in_b)):
            part = rows[(at[rows] >= lo) & (at[rows] < lo + width)]
            matrix[owner[part], at[part] - lo] = 1
        counts += x @ y.T
    return counts.astype(np.int64)


def _confirm(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    """Edges that tie together the documents of a candidate group that are linked."""
    for group in sorted_groups(batches, ["group", "i", "j"]):
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        text = group.column("text")
        text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
        sets = list(document_sets(text, s.shingle_words))
        ids, block = group.column("id").to_numpy(), group.column("block").to_numpy()
        rows = np.flatnonzero(block == i)
        cols = rows if i == j else np.flatnonzero(block == j)
        if not len(rows) or not len(cols) or len(ids) < 2:
            continue
        both = shared_shingles([sets[k] for k in rows], [sets[k] for k in cols])
        sizes = np.array([len(x) for x in sets])
        total = sizes[rows][:, None] + sizes[cols][None, :] - both
        a, b = np.nonzero((100 * both >= s.percent * total) & (both > 0))
        a, b = rows[a], cols[b]
        root = smallest_reachable(len(ids), np.r_[a, b], np.r_[b, a])
        tied = np.flatnonzero(root != np.arange(len(ids)))
        if len(tied):
            yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], names=["a", "b"])


def _compare_tiles(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[pa.RecordBatch]:
    """Pairs of a tile that are in different groups and may reach the threshold."""
    steps = fewest_matches(s)
    for group in sorted_groups(batches, ["key", "i", "j"]):
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        sig = _signature_rows(group.column("signature"), s)
        ids, comp, block = (group.column(c).to_numpy() for c in ("id", "component_id", "block"))
        rows = np.flatnonzero(block == i)
        cols = rows if i == j else np.flatnonzero(block == j)
        for r in rows:
            other = cols[(comp[cols] != comp[r]) & ((ids[cols] > ids[r]) | (i != j))]
            equal, done = np.zeros(len(other), np.int64), 0
            for n, fewest in steps:
                equal += (sig[other, done:n] == sig[r, done:n]).sum(axis=1)
                alive = equal >= fewest
                other, equal, done = other[alive], equal[alive], n
            if len(other):
                a, b = np.minimum(ids[other], ids[r]), np.maximum(ids[other], ids[r])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_copy_groups(spark: SparkSession, documents: DataFrame,
                     settings: Settings | None = None) -> DataFrame:
    """Group documents whose shingle sets are nearly the same.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id of its group) and ``kept`` (it is
    that smallest one). Null, empty and blank texts have no shingle and stay
    alone. A repeated doc_id gives repeated rows; its texts are taken as
    different versions of one document, so all their links count. A row without doc_id
    joins no group and has a null component. An empty table gives an empty
    result.
    """
    s = settings or Settings()
    work = new_work_dir(spark, "near-copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(lambda it: _sign(it, s), _SIGNED), "signed")
    usable = signed.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    # Equal sets, and rows of one doc_id, are linked without any comparison.
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("id"))
    same = (usable.select("doc_id", "digest").join(classes, "digest")
            .select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b"))
    chosen = classes.join(usable.withColumnRenamed("doc_id", "id"), ["digest", "id"])
    reps = stored(chosen.select("id", "signature", "bands").dropDuplicates(["id", "signature"]), "reps")

    banded = reps.select("id", F.explode("bands").alias("key"))
    # XOR with a hash of the key draws a different centre for each band key.
    mask = F.xxhash64("key")
    buckets = (banded.groupBy("key").agg(F.count("*").alias("n"),
                                         F.min(F.col("id").bitwiseXOR(mask)).alias("c"))
               .where("n > 1").withColumn("center", F.col("c").bitwiseXOR(mask)).drop("c"))
    members = stored(banded.join(buckets, "key"), "members")
    small = (members.where(F.col("n") <= s.small_bucket).groupBy("key")
             .agg(F.sort_array(F.collect_set("id")).alias("ids"))
             .select(F.explode(F.expr(
                 "flatten(transform(ids, (x, i) -> transform(slice(ids, i + 2, size(ids)),"
                 " y -> struct(x AS a, y AS b))))")).alias("p")).select("p.a", "p.b"))
    large = members.where(F.col("n") > s.small_bucket)
    star = (large.where("id <> center")
            .select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b")))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """Links among the candidate groups that the pairs form."""
        groups = connected_components(spark, pairs)
        roots = groups.select("component_id").distinct()
        placed = stored(groups.union(roots.select("component_id", "component_id")).toDF("id", "group"),
                        f"{name}-groups")
        blocks = (placed.groupBy("group").agg(F.ceil(F.count("*") / s.block).cast("int").alias("blocks")))
        tiles = (placed.join(blocks, "group")
                 .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .join(possible_members(texts.withColumnRenamed("doc_id", "id"), placed), "id")
                 .select("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "id", "block", "text"))
        return stored(tiles.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
                      .mapInArrow(lambda it: _confirm(it, s), "a long, b long"), f"{name}-links")

    sig = reps.select("id", "signature")
    likely = (small.union(star).distinct().join(sig.toDF("a", "sig_a"), "a").join(sig.toDF("b", "sig_b"), "b")
              .mapInArrow(lambda it: _prune(it, s), "a long, b long"))
    likely = stored(likely, "likely")
    links = confirmed(likely, "first")
    # What shared a candidate group has been compared in full.
    groups = spark.read.parquet(f"{work}/first-groups").toDF("id", "component_id")
    # Large buckets whose members are in several candidate groups.
    placed = (large.select("key", "id", "n").join(groups, "id", "left")
              .withColumn("component_id", F.coalesce("component_id", "id")))
    split = (placed.groupBy("key").agg(F.min("component_id").alias("lo"),
                                       F.max("component_id").alias("hi"))
             .where("lo < hi").select("key"))
    blocks = F.ceil(F.col("n") / s.tile).cast("int")
    tiles = (placed.join(split, "key", "left_semi").join(reps.select("id", "signature"), "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     "id", "component_id", "block", "signature"))
    rest = (tiles.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(lambda it: _compare_tiles(it, s), "a long, b long"))
    links = links.union(confirmed(rest, "rest")).union(same)
    groups = connected_components(spark, links)
    group = F.coalesce("component_id", "doc_id")
    return (signed.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", group.alias("component_id"),
                    F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept")))
