"""Tokens, packing, secrets, pseudonyms, languages, toxicity and URL rules.

All personal data, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripforge.llm import language_mix, packing, pseudonyms, secret_scan, token_store, toxic_spans, url_rules
from tripforge.llm.tokens import WordTokenizer

ODD = [None, "", " ", "  a  b ", "a  b", "\n x", "It's 't Foo's 's.", "x\n\ny z", "<|endoftext|> a |b| | c",
       "É ́a İ ß ΣΑΣ", "a\x1cb \x0b c\x85d", "　 q", "tab\tx y\t", "1234 5 67a",
       "한국어 日本語", "\U0001f642 \U0001f642x", "word " * 3000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_gives_the_tokenizers_ids(tokenizer_dir, name):
    library = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    tokenizer = WordTokenizer(f"{tokenizer_dir}/{name}")
    assert len(library.encode("<|endoftext|>", add_special_tokens=False).ids) == 1
    for _ in range(2):  # new words, then cached ones
        ids, offsets = tokenizer.encode(pa.array(ODD))
        whole = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == whole


def test_token_store_round_trip(spark, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = spark.createDataFrame([(50 - i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")
    token_store.write_tokens(spark, rows, str(tmp_path / "store"), path, end_id=1)
    found = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    tokenizer, start = WordTokenizer(path), 0
    for row, text in zip(found, reversed(ODD), strict=True):
        ids = [*tokenizer._one(text or ""), 1]
        assert (row.start, row.ids) == (start, ids)
        start += len(ids)
    token_store.write_tokens(spark, rows.limit(0), str(tmp_path / "empty"), path, end_id=1)
    assert token_store.read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for n in (1, 63, 5000, 200_000):
        ids = np.minimum(rng.geometric(0.01, n), 999)
        coder = token_store.Coder(token_store.scaled_frequencies(np.bincount(ids, minlength=1000)))
        payload = coder.encode(ids)
        assert (coder.decode(payload) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(payload[:-3] + b"abc")


def test_packing_places_every_piece_once(spark, tokenizer_dir):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["tree", "house", "of", "blue"], k=rng.randrange(90))) for _ in range(150)] + ODD
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = packing.pack_documents(spark, rows, f"{tokenizer_dir}/byte_bpe_50k.json", 2, capacity=64).toPandas()
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert (one["length"].cumsum() - one["length"] == one["offset"]).all() and one["length"].sum() <= 64
    for _, one in pieces.sort_values("piece").groupby("doc_id"):
        assert (one["length"].cumsum() - one["length"] == one["start"]).all() and (one["length"][1:] == 64).all()
    assert pieces["doc_id"].nunique() == len(texts)
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 64) * 1.05 + 1


def test_plan_uses_every_piece():
    counts = {1000: 5, 24: 3, 512: 7, 700: 4, 300: 2, 12: 9}
    used = dict.fromkeys(counts, 0)
    for lengths, times in packing.plan_sequences(counts, 1024):
        assert sum(lengths) <= 1024 and times > 0
        for length in lengths:
            used[length] += times
    assert used == counts


def test_secrets(spark):
    rng = random.Random(4)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=64))
    texts = ['\U0001f642 Token = "abc123def" password:x api_key=secret=abcdef', "AKIA" + "A1" * 8 + " " + "0f" * 14,
             f"see {key} now", "a_long_but_ordinary_identifier_name_in_the_code", None, ""]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.find_secrets(rows).collect()}
    pattern = re.compile(secret_scan.PATTERNS["assign"])
    assert found[0] == [("assign", m.start(), m.end()) for m in pattern.finditer(texts[0]) if len(m[2]) >= 6]
    assert found[1] == [("access", 0, 20), ("hex", 21, 49)]
    assert found[2] == [("random", 4, 68)]
    assert found[3] == found[4] == found[5] == []
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(rows.drop("secrets")).collect()}
    assert masked[2] == "see [SECRET] now" and masked[1] == "[SECRET] [SECRET]" and masked[4] is None


def test_random_keys_among_ordinary_identifiers(spark):
    # Made-up keys and identifiers.
    rng = random.Random(11)
    words = "account billing cache device export filter gateway header invoice journal kernel layout".split()
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in (24, 32, 40) for _ in range(40)]
    plain = [form(rng.choices(words, k=4)) for _ in range(80) for form in (
        "_".join, "/".join, lambda w: "".join(map(str.title, w)), lambda w: "_".join(w).upper() + "_2")]
    plain += [string.ascii_letters + string.digits, "20240101120000123456", "-" * 40]
    rows = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(keys + plain)], "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(rows).collect() if r.secrets}
    assert not {i for i in found if i >= len(keys)}
    for first in (0, 40, 80):
        assert len(found & set(range(first, first + 40))) >= 38


def test_random_keys_of_each_encoding(spark):
    # Made-up keys, and ordinary strings in the same encodings.
    rng = random.Random(12)
    alphabets = ["0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits]
    keys = ["".join(rng.choices(a, k=64)) for a in alphabets for _ in range(30)]
    words = "account billing cache device export filter gateway header invoice journal kernel layout".split()
    plain = ["".join(rng.choices(words, k=5)).upper() for _ in range(60)]
    plain += [" ".join(rng.choices(words, k=4)).encode().hex().upper() for _ in range(60)]
    plain += [str(rng.randrange(10**30)) for _ in range(60)]
    rows = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(keys + plain)], "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(rows).collect() if any(x.kind == "random" for x in r.secrets)}
    assert not {i for i in found if i >= len(keys)}
    assert all(len(found & set(range(k, k + 30))) >= 27 for k in (0, 30, 60))


def test_pseudonyms_leave_ordinary_numbers_alone(spark):
    texts = ["the 2019-2020 season", "in 1998, 1999 2001 2002", "pages 1234-1240", "between 10.50-20.75 and 11.25 12.50",
             "1 000 000 000 people", "1,000,000,000", "scores 21 14 17 20", "12 34 56 78", "3.14159 26535"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymise(rows, "key").collect()} == dict(enumerate(texts))
    # Made-up numbers; a word before a number says that it is one to call.
    calls = ["phone: 12 34 56 78", "Tel. 1234-1240", "call 555 0123 now", "(017) 555-7713", "030 1234 5678", "415.555.0123"]
    rows = spark.createDataFrame([*enumerate(calls)], "doc_id int, text string")
    assert all(r.n_replaced == 1 for r in pseudonyms.pseudonymise(rows, "key").collect())


def test_pseudonyms_keep_format_and_links(spark):
    text = "jo.3@x.org 4111111111111111 +1 (017) 555-7713 129.38.82.176 2024-02-29"
    rows = [(1, text), (2, "again " + text), (3, None), (4, ""), (5, "2023-02-30 999.1.1.1 12345")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(
        spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert found[2].text == "again " + found[1].text and found[1].n_replaced == 5
    assert re.fullmatch(r"\w\w\.\w@x\.org \d{16} \+1 \(\d{3}\) \d{3}-\d{4} [\d.]+ \d{4}-\d\d-\d\d", found[1].text)
    assert not set(text.split()) & set(found[1].text.split()) - {"+1"}
    assert (found[3].text, found[4].text, found[5].text) == (None, "", rows[4][1])


def test_pseudonyms_of_cards_and_phones_in_common_formats(spark):
    # Made-up numbers; the cards are well-known test numbers.
    texts = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111 1111 1111 1111 123",
             "3782 822463 10005", "6304 0000 0000 0000 000", "+14155550123", "+1 4155550123", "4155550123",
             "+44 7911 123456", "4111 1111 1111 1111 2024-02-29", "415-555-0123 2024-02-29"]
    rows = spark.createDataFrame([*enumerate(texts), (90, "0.4155550123 20240229 12345")], "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    digits = [re.sub(r"\D", "", found[i].text) for i in range(len(texts))]
    for i, text in enumerate(texts):
        assert re.sub(r"\d", "9", found[i].text) == re.sub(r"\d", "9", text)
        assert found[i].text != text and found[i].n_replaced == (2 if "2024" in text else 1)
    assert digits[0] == digits[1] == digits[2] == digits[3][:16] == digits[10][:16]
    for card in (digits[0], digits[4]):
        assert sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(card))) % 10 == 0
    assert digits[6] == digits[7] and found[6].text.startswith("+1") and found[9].text.startswith("+44 ")
    assert found[90].n_replaced == 0


def test_pseudonyms_of_dates_are_a_permutation(spark):
    days = spark.sql("SELECT id AS doc_id, CAST(date_add(DATE '1900-03-01', CAST(id AS INT)) AS STRING) AS text"
                     " FROM range(0, 73049, 7)")
    assert pseudonyms.pseudonymise(days, "key").select("text").distinct().count() == days.count()


def test_languages(spark):
    parts = {"aa": "bo ba bi bu", "bb": "ket kit kut kat"}
    rows = [(" ".join(random.Random(i).choices(parts[k].split(), k=20)), k) for i in range(30) for k in parts]
    model = language_mix.learn(spark.createDataFrame([*rows, (None, "aa"), ("bo", None)], "text string, lang string"))
    texts = ["bo ba bo", "KIT kut", "bo bi bu ba bo bi ket kit kut kat ket kit kit", None, "12 ...", "", "\u00bd \u00b2"]
    found = {r.doc_id: r for r in language_mix.identify(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "bb", "bb", "und", "und", "und", "und"]
    assert set(found[2].lang_mix) == {"aa", "bb"} and found[3].lang_score == 0


def test_all_languages_of_a_text_are_found(spark):
    parts = {f"l{k}": [a + v + a for v in "aeiou"] for k, a in enumerate("bdfgkmp")}
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(words, k=30)), lang) for lang, words in parts.items() for _ in range(10)]
    model = language_mix.learn(spark.createDataFrame(rows, "text string, lang string"))
    mix = language_mix.mixtures(pa.array([" ".join(w for words in list(parts.values())[:6] for w in words * 10),
                                          " ".join(parts["l2"] * 10)]), model)
    assert np.allclose(mix[0], [1 / 6] * 6 + [0], atol=0.02) and np.flatnonzero(mix[1]).tolist() == [2]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    words = [a + b for a in "bcdfgklm" for b in ("ano", "eri", "ulo", "ita")]

    def text(toxic):
        out = rng.choices(words, k=40)
        if toxic:
            out[rng.randrange(40)] = rng.choice(["Blargh!", "zonk"])
        return " ".join(out)

    labels = [k % 4 == 0 for k in range(400)]
    model = toxic_spans.fit([text(x) for x in labels], labels)
    held = [text(x) for x in labels]
    rows = spark.createDataFrame([*enumerate(held), (900, None), (901, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxic_spans.tag_documents(rows, model).collect()}
    assert [bool(found[k].predicted) for k in range(400)] == labels
    span = found[0].toxic_spans[0]
    assert held[0][span.start:span.end] in ("Blargh!", "zonk")
    assert found[900].predicted == found[901].predicted == 0


def test_toxicity_is_learned_from_long_texts(spark):
    rng = random.Random(7)
    words = [a + b for a in "bcdfgklm" for b in ("ano", "eri", "ulo", "ita")]
    rows = []
    for k in range(60):
        text = rng.choices(words, k=2500)
        for at in rng.sample(range(2500), 3 if k % 2 else 0):
            text[at] = "zonk"
        rows.append((k, " ".join(text), k % 2))
    table = spark.createDataFrame([*rows, (3, None, 1), (None, "zonk", 0)], "doc_id long, text string, toxic int")
    model = toxic_spans.fit_on(table.drop("toxic"), table.drop("text"))
    assert min(len(text) for _, text, _ in rows) > 8000
    scores, _ = toxic_spans.score_texts(pa.array([t for _, t, _ in rows] + ["bano zonk", "bano " * 20]), model)
    assert (scores >= 0.5).tolist() == [k % 2 == 1 for k in range(60)] + [True, False]


@pytest.mark.parametrize("labels", [[], [None, None], [0, 0], [1, 1]])
def test_no_text_is_toxic_without_labels_of_both_kinds(spark, labels):
    rows = spark.createDataFrame([(k, "a b c", x) for k, x in enumerate(labels)], "doc_id long, text string, toxic int")
    scores, spans = toxic_spans.score_texts(pa.array(["word " * 5000, "a b c", "", None]), toxic_spans.fit_on(rows, rows))
    assert len(set(scores)) == 1 and scores[0] < 0.5 and not any(spans)


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    """The driver has no room for the texts of a sample; here the model only tells which process made it."""
    monkeypatch.setattr(toxic_spans, "fit", lambda texts, labels, s: (os.getpid(), list(texts), labels))
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (2, "bc", 1), (3, None, 1)], "doc_id long, text string, toxic int")
    process, texts, labels = toxic_spans.fit_on(rows.drop("toxic"), rows.drop("text"))
    assert process != os.getpid()
    assert (texts, labels) == (["a", "bc"], [0, 1])


def test_toxicity_of_many_rare_insults():
    rng = random.Random(9)
    names = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(4300)]
    words, insults = names[:4000], names[4000:]

    def text(toxic):
        return " ".join(rng.sample(rng.choices(words, k=40) + rng.sample(insults, 3 * toxic), 40 + 3 * toxic))

    labels = [k % 2 for k in range(4000)]
    model = toxic_spans.fit([text(x) for x in labels], labels)
    scores, _ = toxic_spans.score_texts(pa.array([text(x) for x in labels]), model)
    found = scores >= 0.5
    assert found[1::2].mean() > 0.95 and found[::2].mean() < 0.05


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x", "allow")],
                                  url_rules.RULE_SCHEMA)
    urls = ["http://B.A.com/xyz?q#f", "http://a.com", "https://com/", "ftp://q.net/x", "a.com/x", None, "http://c.com?x/y"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert found == {0: ("b.a.com", "/xyz", "a.com/x", "block"), 1: ("a.com", "", None, "allow"),
                     2: ("com", "/", "com/", "allow"), 3: ("q.net", "/x", None, "allow"), 4: ("", "", None, "allow"),
                     5: ("", "", None, "allow"), 6: ("c.com", "", None, "allow")}


def test_pipeline_keeps_clean_documents(spark, tables_small, tokenizer_dir):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, tables_small)
    kept = packed.select("doc_id").distinct().count()
    total = spark.read.parquet(f"{tables_small}/documents.parquet").count()
    assert 0.6 * total < kept < total


def test_pipeline_stages_judge_rows_and_keep_all_columns(spark, tmp_path):
    """Repeated and missing ids, and columns named like those of the operators; all texts are made up."""
    import corpus_pipeline
    item = " ".join(f"item{k}" for k in range(40))
    clean = [" ".join(f"w{k}x{j}" for j in range(30)) for k in range(6)]
    key = "password = hunter2hunter2"
    texts = [clean[0], f"{clean[1]} {item}", clean[2], clean[2], f"{clean[3]} {key}", None, ""]
    ids = [1, 1, None, 4, None, None, 7]
    names = ["score", "predicted", "toxic_spans", "secrets", "_row", "others", "kept", "a.b"]
    docs = spark.createDataFrame([(i, t, *[f"{n}{k}" for n in names]) for k, (i, t) in enumerate(zip(ids, texts, strict=True))],
                                 "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(5, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {"toxicity": [0, 1, 2, 3, 4, 5, 6], "near_copies": [0, 1, 2, 4, 5, 6], "benchmark_leaks": [0, 2, 4, 5, 6],
            "secrets": [0, 2, 4, 5, 6]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        result = spark.read.parquet(f"{tmp_path}/{name}")
        assert result.columns == docs.columns
        rows = {int(r.score[5:]): r for r in result.collect()}
        assert [k if k != 3 or name != "near_copies" else 2 for k in sorted(rows)] == kept[name]
        assert all(r[n] == f"{n}{k}" for k, r in rows.items() for n in names)
        docs = result
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0 and empty.columns == docs.columns
    assert rows[4].text == f"{clean[3]} [SECRET]" and rows[5].text is None and rows[6].text == ""
