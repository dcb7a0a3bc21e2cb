"""Periodic runs of words: stretches that repeat a shorter sequence at least twice.

A run with period p holds a place i that is a multiple of p words into its text and
whose next repetition i + p lies in the run too. So it is enough to compare the places
of each period's grid with their successors: n/p comparisons for period p, n log n for
all periods together. A comparison asks how far two places agree to the right and to
the left (their common extension); they belong to a run when both reach a period.

Common extensions come from a difference cover: of any two places, some pair at the
same small distance from both is sampled. Words are compared up to that pair, and the
rest is the smallest common prefix between two neighbours in the sorted sampled
suffixes, which a sparse table gives at once. Only texts in which a comparison gets as
far as a sampled pair have their suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripforge.llm.texts import split_words, text_slices

# Every difference modulo 31 occurs between two of these residues.
CYCLE = 31
COVER = (1, 5, 11, 24, 25, 27)
# Places compared at once; bounds the memory that a long text takes.
PLACES = 1 << 20


def _distances() -> np.ndarray:
    """For each pair of residues, the steps to a pair of which both are sampled."""
    sampled = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    out = np.full((CYCLE, CYCLE), CYCLE, np.int8)
    for k in reversed(range(CYCLE)):
        here = sampled[k:k + CYCLE]
        out[np.ix_(here, here)] = k
    return out


DISTANCE = _distances()


class Extensions:
    """How many words agree from two places of one text on.

    ``codes`` holds the words of all texts; each text is followed by a code that
    occurs nowhere else, so no agreement passes the end of a text. ``owner`` is the
    text of each place.
    """

    def __init__(self, codes: np.ndarray, owner: np.ndarray):
        self.codes = np.r_[codes, np.arange(-2 - CYCLE, -2) + codes.min(initial=0)]
        self.owner = owner
        self._texts, self._suffixes = None, None

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a[k]`` and ``b[k]`` (different places) on."""
        total, reached = self._scan(a, b, DISTANCE[a % CYCLE, b % CYCLE])
        if len(reached):
            a, b = a[reached] + total[reached], b[reached] + total[reached]
            total[reached] += self._sampled(a, b)
        return total

    def _scan(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agreeing words up to a limit for each pair, and the pairs that reach it."""
        total, reached = np.zeros(len(a), np.int64), []
        active = np.arange(len(a))
        for k in range(CYCLE + 1):
            done = limit[active] == k
            reached.append(active[done])
            active = active[~done]
            active = active[self.codes[a[active] + k] == self.codes[b[active] + k]]
            total[active] += 1
            if not len(active):
                break
        return total, np.concatenate(reached)

    def _sampled(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Agreeing words from pairs of sampled places on."""
        texts = np.unique(self.owner[a])
        if self._texts is None or not np.array_equal(texts, self._texts):
            self._texts, self._suffixes = texts, self._sorted_suffixes(texts)
        places, rank, shared = self._suffixes
        low, high = (rank[np.searchsorted(places, x)] for x in (a, b))
        low, high = np.minimum(low, high), np.maximum(low, high)
        # Sparse table: the smallest value of every stretch whose length is a power of two.
        width = high - low
        level = np.frexp(width)[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in range(int(level.max(initial=0)) + 1):
            if k:
                half = 1 << (k - 1)
                shared = np.minimum(shared[:-half], shared[half:])
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(shared[low[at]], shared[high[at] - (1 << k)])
        return out

    def _sorted_suffixes(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sampled places of these texts, their ranks as suffixes, and how many words
        each suffix shares with the next one in that order."""
        wanted = np.zeros(int(self.owner.max()) + 1, bool)
        wanted[texts] = True
        places = np.flatnonzero(wanted[self.owner])
        places = places[np.isin(places % CYCLE, COVER)]
        order, ranks = self._sorted(places)
        return places, ranks[-1], self._neighbours(places, order, ranks)

    def _sorted(self, places: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The order of the sampled suffixes, text by text, and their ranks by the first
        CYCLE, 2 * CYCLE, 4 * CYCLE ... words until no two are equal."""
        rank = np.unique(self.owner[places], return_inverse=True)[1].astype(np.int64)
        words = self.codes - self.codes.min()
        span = int(words.max()) + 1
        for k in range(CYCLE):
            rank = np.unique(rank * span + words[places + k], return_inverse=True)[1]
        ranks, step = [rank], CYCLE
        while len(places) and rank.max() + 1 < len(places):
            after = places + step
            at = np.minimum(np.searchsorted(places, after), len(places) - 1)
            follows = np.where(places[at] == after, rank[at] + 1, 0)
            rank = np.unique(rank * (len(places) + 1) + follows, return_inverse=True)[1]
            ranks.append(rank)
            step *= 2
        return np.argsort(rank), ranks

    def _neighbours(self, places: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Agreeing words of each two suffixes that follow each other in the order."""
        a, b = places[order[:-1]], places[order[1:]]
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(ranks))):
            i, j = (np.minimum(np.searchsorted(places, x + total), len(places) - 1) for x in (a, b))
            both = (places[i] == a + total) & (places[j] == b + total)
            total[both & (ranks[k][i] == ranks[k][j])] += CYCLE << k
        rest = np.full(len(a), CYCLE)
        end = len(self.codes) - CYCLE - 1
        return total + self._scan(np.minimum(a + total, end), np.minimum(b + total, end), rest)[0]


def _grid(lengths: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all texts' grids, in parts of about PLACES places."""
    halves = lengths // 2
    first = np.r_[0, np.cumsum(halves)]
    for lo in range(0, int(first[-1]), PLACES):
        # One entry per text and period; then one per place of the period's grid.
        entry = np.arange(lo, min(lo + PLACES, int(first[-1])))
        text = np.searchsorted(first, entry, side="right") - 1
        period = entry - first[text] + 1
        count = (lengths[text] - 1) // period
        ends = np.cumsum(count)
        cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(PLACES, int(ends[-1]), PLACES)) + 1, len(entry)])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            n = count[a:b]
            p = np.repeat(period[a:b], n)
            step = np.arange(len(p)) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(starts[text[a:b]], n) + step * p, p


def find_runs(codes: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, start, length and smallest period of every run, in this order.

    Text t has the words ``codes[offsets[t]:offsets[t + 1]]``. A run has at least two
    periods and ``min_words`` words, and no neighbouring word continues it.
    """
    lengths = np.diff(offsets)
    texts = len(lengths)
    # A code of its own before the first text and after each.
    owner = np.r_[0, np.repeat(np.arange(texts), lengths + 1)]
    starts = offsets[:-1] + np.arange(texts) + 1
    marked = np.empty(len(owner), np.int64)
    edge = np.r_[0, starts + lengths]
    marked[edge] = -1 - np.arange(texts + 1)
    inside = np.ones(len(owner), bool)
    inside[edge] = False
    marked[inside] = codes
    right = Extensions(marked, owner)
    left = Extensions(marked[::-1].copy(), owner[::-1].copy())
    last = len(marked) - 1
    found = []
    for place, period in _grid(lengths, starts):
        same = np.flatnonzero(marked[place] == marked[place + period])
        place, period = place[same], period[same]
        ahead = right.common(place, place + period)
        # To the left less than a period may agree: else the grid's place before is in the run.
        near = np.flatnonzero((ahead >= period) | (marked[place - 1] == marked[place + period - 1]))
        place, period, ahead = place[near], period[near], ahead[near]
        back = left.common(last - (place - 1), last - (place + period - 1))
        full = (back < period) & (back + ahead >= period) & (back + ahead + period >= min_words)
        found.append(np.stack([place - back, back + ahead + period, period])[:, full])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # A run is also found at multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][:len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    text = owner[start]
    return text, start - starts[text], length, period


def _collapsed(codes: np.ndarray, vocabulary: pa.Array, offsets: np.ndarray,
               runs: tuple[np.ndarray, ...]) -> pa.Array:
    """Each text's words without those that repeat a run's first period, joined by a space."""
    text, start, length, period = runs
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, offsets[text] + start + period, 1)
    np.add.at(change, offsets[text] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    places = np.r_[0, np.cumsum(kept)][offsets].astype(np.int32)
    words = vocabulary.take(pa.array(codes[kept]))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(places), words), " ")


def periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Runs of every whole text, and the text with each run cut to its first period.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row, repeated rows included: ``doc_id``, ``n_words``, ``runs`` (start,
    length and period in words, by start and then period) and ``collapsed``. Words are
    what ASCII white space separates. A run repeats its period at least twice and has
    ``min_words`` words or more; runs may overlap, and each has its smallest period.
    Null, empty and blank texts have no word, no run and an empty ``collapsed``. Time and
    memory grow little faster than the length of a text, however periodic it is.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    rows = documents.select("doc_id", "text")
    schema = rows.selectExpr("doc_id", "0L AS n_words",
                             "CAST(NULL AS array<struct<start:bigint,length:bigint,period:bigint>>) AS runs",
                             "'' AS collapsed").schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, vocabulary, offsets = split_words(part.column("text"))
                runs = find_runs(codes, offsets, min_words)
                bounds = np.searchsorted(runs[0], np.arange(part.num_rows + 1)).astype(np.int32)
                values = pa.StructArray.from_arrays([pa.array(c) for c in runs[1:]], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds), values),
                     _collapsed(codes, vocabulary, offsets, runs)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(find, schema)
