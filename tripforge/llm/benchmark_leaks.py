"""Passages of benchmark items inside training documents.

Words are compared in lower case without surrounding punctuation. Every document
is covered by overlapping windows about as long as the benchmark items, each
reduced to a 64-bit SimHash. The items' own windows are indexed by four 16-bit
blocks of their SimHash: two fingerprints that differ in at most three bits agree
in at least one whole block, so the lookup finds every fingerprint within that
radius. Candidates are then compared exactly: the item against the aligned run of
document words, by the weighted Jaccard similarity of their five-word shingles.

Window length and stride follow from the item's length and the least similarity:
a run of words that is similar enough holds an unchanged stretch, and in every
such stretch one document window coincides with one of the item's windows. No
sufficiently similar passage is therefore missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.texts import hash_words, shingle_hashes, split_words, text_slices
from tripforge.workspace import new_work_dir

SHINGLE = 5
# Punctuation around a word.
_AROUND = r"^[^\pL\pN]+|[^\pL\pN]+$"
RADIUS = 3
BLOCKS = RADIUS + 1
# Window lengths in words; each is evaluated at every STRIDE(length)-th word.
WINDOWS = [1, 2, 3, 4, 5, 6, 7, 8, 11, 15, 21, 29, 40, 56, 78, 110, 154, 215, 300]
# Words whose fingerprints are computed at once.
CHUNK = 1 << 15


def stride(window: int) -> int:
    return max(1, window // 4)


def unchanged_run(words: int, similarity: float) -> int:
    """Words in the longest unchanged stretch that any similar passage must have."""
    shingles = max(1, words - SHINGLE + 1)
    broken = shingles - math.ceil(2 * similarity * shingles / (1 + similarity) - 1e-9)
    # An edit inside breaks at least four shingles, one at an end a single one.
    return max(1, min((words - (broken - 4 * k) - k) // (k + 1) for k in range(broken // 4 + 1)))


def window_for(words: int, similarity: float) -> int:
    run = unchanged_run(words, similarity)
    return max(w for w in WINDOWS if w + stride(w) - 1 <= run)


def fingerprints(words: np.ndarray, window: int, step: int) -> np.ndarray:
    """SimHash of the windows starting at every ``step``-th word; step divides CHUNK."""
    parts = [_from_sums(_sums(words[a:a + CHUNK + window - 1]), window, step)
             for a in range(0, max(1, len(words) - window + 1), CHUNK)]
    return np.concatenate(parts)


def _sums(words: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set among the first 0, 1, 2, ... words.

    Four 16-bit counters are added at once as one 64-bit number; a chunk and a
    window hold too few words for a counter to overflow.
    """
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.uint16)
    sums = np.zeros((len(words) + 1, 16), np.uint64)
    np.cumsum(bits.view(np.uint64), axis=0, out=sums[1:])
    return sums.view(np.uint16)


def _from_sums(sums: np.ndarray, window: int, step: int) -> np.ndarray:
    last = len(sums) - window
    if last <= 0:
        return np.zeros(0, np.uint64)
    ones = sums[window::step] - sums[:last:step]
    return np.packbits(ones > window // 2, axis=1).view(np.uint64).ravel()


@dataclass
class Index:
    """Item windows of one length, findable by each block of their fingerprint."""
    prints: np.ndarray
    items: np.ndarray
    at: np.ndarray
    orders: list[np.ndarray] = field(default_factory=list)
    starts: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        for k in range(BLOCKS):
            block = _block(self.prints, k)
            self.orders.append(np.argsort(block, kind="stable"))
            self.starts.append(np.r_[0, np.cumsum(np.bincount(block, minlength=1 << 16))])

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (print, item window) that differ in at most RADIUS bits."""
        found = []
        for k in range(BLOCKS):
            block = _block(prints, k)
            first, count = self.starts[k][block], np.diff(self.starts[k])[block]
            hit = np.flatnonzero(count)
            left = np.repeat(hit, count[hit])
            inner = np.arange(len(left)) - np.repeat(np.cumsum(count[hit]) - count[hit], count[hit])
            right = self.orders[k][np.repeat(first[hit], count[hit]) + inner]
            close = np.bitwise_count(prints[left] ^ self.prints[right]) <= RADIUS
            found.append(np.c_[left[close], right[close]])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _block(prints: np.ndarray, k: int) -> np.ndarray:
    return (prints >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64)


@dataclass
class Benchmark:
    """Different texts of benchmark items, ready to be looked up.

    ``ids`` has the items of each text. ``holders`` says how many texts of the
    whole benchmark have a shingle; without it, these are the whole benchmark.
    """
    ids: list[list[int]]
    words: list[np.ndarray]
    similarity: float
    holders: dict[int, int] | None = None

    def __post_init__(self) -> None:
        self.shingles = [Counter(shingle_hashes(w, SHINGLE).tolist()) for w in self.words]
        holders = Counter(h for c in self.shingles for h in c) if self.holders is None else self.holders
        # A shingle that several texts share says less about each of them.
        self.weight = {h: 1 / n for h, n in holders.items() if n > 1}
        self.holders = None
        self.mean_weight = [sum(n * self.weight.get(h, 1.0) for h, n in c.items()) / c.total() for c in self.shingles]
        parts: dict[int, list] = {}
        for i, words in enumerate(self.words):
            window = window_for(len(words), self.similarity)
            prints = fingerprints(words, window, 1)
            parts.setdefault(window, []).append((prints, np.full(len(prints), i), np.arange(len(prints))))
        self.indexes = {w: Index(*(np.concatenate(c) for c in zip(*p, strict=True)))
                        for w, p in parts.items()}

    def alike(self, item: int, words: np.ndarray) -> float:
        """Weighted Jaccard similarity of the item and a run of words.

        Shingles that the item lacks weigh as much as its own do on average.
        """
        mine, other = self.shingles[item], Counter(shingle_hashes(words, SHINGLE).tolist())
        both, total = 0.0, self.mean_weight[item] * sum(n for h, n in other.items() if h not in mine)
        for h, n in mine.items():
            w = self.weight.get(h, 1.0)
            both += w * min(n, other[h])
            total += w * max(n, other[h])
        return both / total

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple]:
        """Best match of each (text, item): (similarity, first word, last word + 1)."""
        tried, best = set(), {}
        longest = max(self.indexes, default=0)
        for a in range(0, len(words), CHUNK):
            sums = _sums(words[a:a + CHUNK + longest])
            for window, index in self.indexes.items():
                step = stride(window)
                left, right = index.near(_from_sums(sums, window, step))
                starts = a + left * step
                texts = np.searchsorted(offsets, starts, side="right") - 1
                inside = starts + window <= offsets[texts + 1]
                for at, text, r in zip(starts[inside], texts[inside], right[inside], strict=True):
                    item = int(index.items[r])
                    size = len(self.words[item])
                    lo = max(int(at - index.at[r]), int(offsets[text]))
                    hi = min(int(at - index.at[r]) + size, int(offsets[text + 1]))
                    if (item, lo, hi) in tried:
                        continue
                    tried.add((item, lo, hi))
                    score = self.alike(item, words[lo:hi])
                    key = int(text), item
                    if score >= self.similarity and score > best.get(key, (0,))[0]:
                        best[key] = score, lo - int(offsets[text]), hi - int(offsets[text])
        return best


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the plain words of each text, and where each text's words begin."""
    codes, vocabulary, offsets = split_words(text)
    plain = pc.replace_substring_regex(pc.utf8_lower(vocabulary), _AROUND, "")
    hashes = hash_words(plain)
    kept = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[codes]
    return hashes[codes][kept], np.r_[0, np.cumsum(kept)][offsets]


_LEAK = ("doc_id long, item_id long, similarity double, first_word int, end_word int")


_ITEM = "item_id long, text string, digest long, shingles array<long>"


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items with a hash of their words, equal for equal words, and their different shingles."""
    for batch in batches:
        for part in text_slices(batch):
            words, offsets = word_hashes(part.column("text"))
            own = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            digests = [int(shingle_hashes(w, len(w)).view(np.int64)[0]) if len(w) else None for w in own]
            shingles = [np.unique(shingle_hashes(w, SHINGLE)).view(np.int64) for w in own]
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").cast(pa.int64()), part.column("text"), pa.array(digests, pa.int64()),
                 pa.array(shingles, pa.list_(pa.int64()))], names=["item_id", "text", "digest", "shingles"])


def _benchmarks(items: DataFrame, similarity: float, block_items: int) -> Iterator[Benchmark]:
    """The whole benchmark in blocks; equal items are in the same one."""
    blocks = max(1, math.ceil(items.count() / block_items))
    if blocks > 1:
        spark = items.sparkSession
        work = new_work_dir(spark, "benchmark")
        items.mapInArrow(_digested, _ITEM).where("digest IS NOT NULL").withColumn(
            "block", F.pmod("digest", F.lit(blocks))).write.parquet(f"{work}/items")
        items = spark.read.parquet(f"{work}/items")
        held = items.select("block", "digest", F.explode("shingles").alias("h")).distinct()
        held.groupBy("h").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks")).where(
            "n > 1").write.parquet(f"{work}/shared")
        shared = spark.read.parquet(f"{work}/shared")
    for k in range(blocks):
        rows = (items.where(F.col("block") == k) if blocks > 1 else items).select("item_id", "text").collect()
        words, offsets = word_hashes(pa.array([r["text"] for r in rows], pa.string()))
        texts: dict[bytes, tuple[np.ndarray, list[int]]] = {}
        for row, a, b in zip(rows, offsets[:-1], offsets[1:], strict=True):
            if b > a:
                texts.setdefault(words[a:b].tobytes(), (words[a:b], []))[1].append(int(row["item_id"]))
        holders = {r["h"] % 2**64: r["n"] for r in shared.where(F.array_contains("blocks", F.lit(k).cast("long"))
                                                                ).select("h", "n").collect()} if blocks > 1 else None
        yield Benchmark([ids for _, ids in texts.values()], [w for w, _ in texts.values()], similarity, holders)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
               block_items: int = 20_000) -> DataFrame:
    """Benchmark items that occur in documents, one row per document and item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``similarity`` and the word range of the best match. The whole benchmark is
    used, in blocks of about ``block_items`` items that are sent to the
    executors one at a time. Null, empty and wordless texts match nothing, nor
    do rows without an id. Repeated rows give repeated results. An empty table
    on either side gives no row.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in _benchmarks(items, similarity, block_items):
        def scan(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                                ("first_word", pa.int32()), ("end_word", pa.int32())])
            for batch in batches:
                for part in text_slices(batch):
                    ids = part.column("doc_id")
                    out = [(ids[t].as_py(), item, *match)
                           for (t, i), match in block.leaks(*word_hashes(part.column("text"))).items()
                           for item in block.ids[i]]
                    if out:
                        columns = zip(*out, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        part = texts.mapInArrow(scan, _LEAK)
        found = part if found is None else found.union(part)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                  block_items: int = 20_000) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item, unchanged.

    Each row is judged by its own text, whatever its id is; null and empty texts stay.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    for block in _benchmarks(items, similarity, block_items):
        def clean(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    kept = np.ones(part.num_rows, bool)
                    kept[[t for t, _ in block.leaks(*word_hashes(part.column("text")))]] = False
                    yield part.filter(pa.array(kept))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
