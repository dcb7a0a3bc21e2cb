"""Near copies, linked vectors and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tripforge.llm import benchmark_leaks, near_copies, vector_links


def _groups(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def _texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=60)
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for k in rng.sample(range(60), edits):
                copy[k] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \t\n", "one two", "One  TWO", "one two three", "x " * 5000]


def test_near_copies_equal_brute_force(spark):
    texts = dict(enumerate(_texts()))
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = _groups(sets, lambda a, b: bool(sets[a]) and bool(sets[b])
                   and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, signature string")
    # Small tiles and buckets, so that groups are split as large ones would be.
    settings = near_copies.Settings(small_bucket=3, tile=4, block=3)
    for s in (None, settings):
        found = {r.doc_id: r for r in near_copies.near_copy_groups(spark, rows, s).collect()}
        assert {i: (len(sets[i]), root[i], root[i] == i) for i in sets} == {
            i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()}


def test_near_copies_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_copies.near_copy_groups(spark, spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (9, None)]
    found = near_copies.near_copy_groups(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(
        [(7, 3), (7, 3), (None, None), (3, 3), (9, 9)], key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    import corpus_pipeline
    a, b, c = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (5, c), (5, "v w x y z 1 2"), (4, c), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(str(r.text) for r in kept) == sorted(str(t) for t in {t for _, t in rows})


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((20, 16))
    vectors = np.concatenate([base, base[:8] + 0.1 * rng.standard_normal((8, 16)), base[:3], 2 * base[3:5]]).tolist()
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0, 2.0]]
    ids = [100 - i for i in range(len(vectors))]
    valid = {i: np.array(v) / np.linalg.norm(v) for i, v in zip(ids[:33], vectors[:33], strict=True)}

    def linked(a, b):
        return a != b and a in valid and b in valid and valid[a] @ valid[b] >= 0.9

    root = _groups(ids, linked)
    rows = spark.createDataFrame(list(zip(ids, vectors, strict=True)), "vec_id long, embedding array<double>")
    for settings in (None, vector_links.Settings(block=4)):
        found = {r.vec_id: r for r in vector_links.link_vectors(spark, rows, settings).collect()}
        assert {i: (sum(linked(i, j) for j in ids), root[i]) for i in ids} == {
            i: (r.n_links, r.component_id) for i, r in found.items()}
    assert vector_links.link_vectors(spark, rows.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(3000)]
    items = [rng.choices(words, k=n) for n in (3, 9, 15, 24, 37, 59, 120)]
    rows, expected = [(100, None), (101, ""), (102, "..."), (103, " ".join(rng.choices(words, k=3000)))], set()
    for i, item in enumerate(items):
        text = rng.choices(words, k=rng.randrange(300)) + item + rng.choices(words, k=50)
        rows.append((i, " ".join(text).upper() + "."))
        expected.add((i, i))
    changed = list(items[5])
    changed[30] = "another"  # 49 of 55 shingles stay: similarity 0.82
    rows.append((50, "so " + " ".join(changed)))
    expected.add((50, 5))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "?"), (None, "v1")],
                                  "item_id long, text string")
    for block in (20_000, 3):
        found = benchmark_leaks.find_leaks(documents, bench, block_items=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.doc_id for r in benchmark_leaks.without_leaks(documents, bench).collect()} == {100, 101, 102, 103}
    assert benchmark_leaks.find_leaks(documents, bench.limit(0)).count() == 0


def test_near_copies_of_items_that_share_text_are_leaks(spark):
    rng = random.Random(12)
    words = [f"v{i}" for i in range(3000)]
    twice, stem = rng.choices(words, k=60), rng.choices(words, k=50)
    items = [twice, twice, *(stem + rng.choices(words, k=10) for _ in range(10))]
    texts = [[*twice[:30], "other", *twice[31:]], [*items[2][:25], "other", *items[2][26:]]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = [{(r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_leaks.find_leaks(
        documents, bench, block_items=block).collect()} for block in (20_000, 3)]
    assert {(d, i) for d, i, _ in found[0]} == {(0, 0), (0, 1), (1, 2)}
    assert found[0] == found[1]


def test_possible_members_keep_every_row_of_a_member_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").cast("long"), F.lit("x").alias("text"))
    members = rows.where("id % 100 = 7").union(rows.where("id = 7")).select("id")
    kept = {r["id"] for r in near_copies.possible_members(rows.union(rows.where("id = 7")), members).collect()}
    assert set(range(7, 20_000, 100)) <= kept
    assert len(kept) < 250
    assert near_copies.possible_members(rows, members.limit(0)).count() == 0
