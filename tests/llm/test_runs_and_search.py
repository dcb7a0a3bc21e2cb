"""Periodic runs, hard negatives and nearest vectors against brute force, on made-up rows."""

from __future__ import annotations


import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripforge.llm import hard_negatives, learned_partitions, periodic_runs


def _runs(words, least):
    """Every run, found by comparing all words at each distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start >= period and i - start + period >= least:
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=30), st.integers(1, 6), st.text("abc", max_size=40)), max_size=5),
       st.sampled_from([2, 12]))
def test_runs_equal_brute_force(parts, least):
    texts = [a * times + b for a, times, b in parts]
    codes = np.array([ord(c) for t in texts for c in t], np.int64)
    text, start, length, period = periodic_runs.find_runs(codes, np.r_[0, np.cumsum([len(t) for t in texts])].astype(int), least)
    found = [[] for _ in texts]
    for t, *run in zip(text, start, length, period, strict=True):
        found[t].append(tuple(int(x) for x in run))
    assert [sorted(f) for f in found] == [_runs(t, least) for t in texts]


def test_runs_do_not_depend_on_the_size_of_parts(monkeypatch):
    rng = np.random.default_rng(4)
    codes = np.r_[rng.integers(0, 3, 3000), np.tile(rng.integers(0, 50, 170), 9), np.zeros(500, int)]
    offsets = np.array([0, 100, 100, len(codes)])
    whole = periodic_runs.find_runs(codes, offsets, 12)
    monkeypatch.setattr(periodic_runs, "PLACES", 777)
    parts = periodic_runs.find_runs(codes, offsets, 12)
    assert len(whole[0]) > 2 and all((a == b).all() for a, b in zip(whole, parts, strict=True))


def test_texts_are_cut_to_the_first_period(spark):
    texts = ["x " + "a b c " * 5 + "y", "x\t" + "a  b c\n" * 5 + "y", None, "", " \x0b", "one", "long " * 50_000]
    rows = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                   for r in periodic_runs.periodic_runs(rows).collect())
    assert found == sorted([(0, 17, [(1, 15, 3)], "x a b c y")] * 2 + [(1, 0, [], "")] * 2 + [
        (2, 0, [], ""), (2, 1, [], "one"), (3, 50_000, [(0, 50_000, 1)], "long")])
    assert periodic_runs.periodic_runs(rows.limit(0)).count() == 0


def _vectors(n, seed):
    """Vectors with copies, ties, odd components, repeated and missing ids."""
    rng = np.random.default_rng(seed)
    rows = [(i, int(rng.integers(4)), rng.standard_normal(8).round(2).tolist()) for i in range(n)]
    rows += [(n + i, i % 4, rows[i % 5][2]) for i in range(60)]
    rows += [(i, rows[i][1], rows[i][2]) for i in range(0, n, 9)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 8, [inf] + [0.0] * 7, [None] + [1.0] * 7]
    return rows, [*rows, *((1000 + 10 * i, 1, v) for i, v in enumerate(odd)), (None, 1, [1.0] * 8)]


@pytest.mark.parametrize("block", [16, 1024])
def test_hard_negatives_equal_brute_force(spark, block):
    rows, table = _vectors(150, 1)
    table.append((990, None, [1.0] * 8))
    frame = spark.createDataFrame([(*r, "x") for r in table], "vec_id long, label int, embedding array<double>, score string")
    found = sorted(tuple(r) for r in hard_negatives.mine_negatives(
        spark, frame, "vec_id % 10 = 0", hard_negatives.Settings(block=block)).collect())
    known = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows}
    want = []
    for anchor in (i for i in known if i % 10 == 0):
        order = sorted((-int(known[anchor][1] @ v), i) for i, (_, v) in known.items() if i != anchor)
        for top, positive in [(s, i) for s, i in order if known[i][0] == known[anchor][0]][:5]:
            fitting = [(s, i) for s, i in order if known[i][0] != known[anchor][0] and 80 * -top <= 100 * -s <= 100 * -top]
            want += [(anchor, positive, k, i, -top, -s) for k, (s, i) in enumerate(fitting[:5], 1)]
    assert len(want) > 50 and found == sorted(want)
    assert hard_negatives.mine_negatives(spark, frame.limit(0), "true").count() == 0


def _nearest(known, query, count):
    order = sorted((-float((np.array(known[query]) * np.array(v)).sum()), i) for i, v in known.items() if i != query)
    return [i for _, i in order[:count]]


def test_nearest_vectors_equal_brute_force(spark):
    rows, table = _vectors(150, 2)
    table += [(980, 1, [0.0] * 8), (970, 1, [1.0] * 5)]
    frame = spark.createDataFrame([(*r, 1) for r in table], "vec_id long, label int, embedding array<double>, rank int")
    # One partition: the search is exact.
    config = learned_partitions.Settings(partitions=1, queries=8, rows=32)
    found = learned_partitions.nearest_vectors(spark, frame, "vec_id % 10 = 0", 7, config).orderBy("query_id", "rank").toPandas()
    known = {i: v for i, _, v in rows}
    assert {q: g["vec_id"].tolist() for q, g in found.groupby("query_id")} == {
        i: _nearest(known, i, 7) for i in known if i % 10 == 0}
    assert learned_partitions.nearest_vectors(spark, frame.limit(0), "true").count() == 0


def test_learned_partitions_find_most_neighbours(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.6 * rng.standard_normal((3000, 16))
    config = learned_partitions.Settings(partitions=20)
    router = learned_partitions.learn(vectors[:2000], config)
    assert router.visits <= 10 and router.second.shape[1] == 20
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = learned_partitions.nearest_vectors(spark, frame, "vec_id % 20 = 0", 10, config).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(group["vec_id"]))
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 1500


def test_partitions_of_a_graph_are_balanced():
    rng = np.random.default_rng(8)
    vectors = np.repeat(np.eye(4), 25, axis=0) + 0.01 * rng.standard_normal((100, 4))
    order = rng.permutation(100)
    links = np.array([[j for j in range(100) if order[j] // 25 == order[i] // 25 and j != i][:6] for i in range(100)])
    part = learned_partitions.cut_graph(vectors[order], links, 5)
    assert np.bincount(part, minlength=5).max() == 20


def test_windows_are_filled_in_one_pass():
    keys = sorted([(1, -10, 0, 7), (1, -10, 1, 3), (1, -9, 1, 4), (1, -9, 0, 8), (1, -7, 1, 5), (2, -5, 1, 6), (2, -5, 0, 9)])
    assert list(hard_negatives.fill_windows(keys, hard_negatives.Settings(negatives=2))) == [
        (1, 7, 1, 3, 10, 10), (1, 7, 2, 4, 10, 9), (1, 8, 1, 4, 9, 9), (2, 9, 1, 6, 5, 5)]
