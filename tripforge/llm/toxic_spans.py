"""Toxic spans and document scores by a linear-chain conditional random field.

Only document labels exist, so the field learns from token labels derived from
them: a word, or the beginning it shares with others, marks toxicity when it
occurs far more often in toxic documents than in others, by more than chance
explains, and does so between several different neighbours. The last condition
keeps words out that merely repeat with copies of one document.

The field has two states (clean, toxic), a weight per word, a weight per word
beginning, and a weight for each pair of successive states.
Forward-backward gives each token's probability of being toxic; a document's
score is a logistic function of the evidence these add up to, and tokens above
one half are reported as offending spans.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.texts import plain_word, return_memory, split_words, text_slices


@dataclass(frozen=True)
class Settings:
    sample: int = 4000          # most labelled documents used to fit the model
    sample_chars: int = 16_000_000  # most characters these have together
    run: int = 1000             # words of a text that are fitted as one chain
    min_contexts: int = 5       # toxic documents and different neighbour pairs a marking word needs
    false_marks: float = 0.05   # share of marking words that may be due to chance
    min_ratio: float = 12.0     # its document frequency in toxic over other documents
    steps: int = 40             # gradient steps
    ridge: float = 1e-3


@dataclass(frozen=True)
class Model:
    """Log-potentials of toxic over clean per word feature, and of state pairs."""
    weights: dict[str, float]
    bias: float
    transitions: np.ndarray
    scale: float
    offset: float


# Scores every text the same and far below one half.
NO_EVIDENCE = Model({}, -12.0, np.zeros((2, 2)), 0.0, -3.0)
# Text bytes scored at once: every word takes several numbers.
SLICE = 2 << 20
BEGINNING = 4  # letters of a word's beginning


def _beginning(word: str) -> str:
    return word[:BEGINNING] + "*" if len(word) >= BEGINNING else ""


def marginals(odds: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """P(token is toxic) for the tokens of many documents.

    ``odds`` holds each token's log-potential of toxic over clean. All
    documents step forward together, longest first, so the active ones are
    always a prefix.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    out = np.zeros(len(odds))
    if not len(odds):
        return out
    t = np.exp(transitions)
    potential = np.exp(np.clip(odds, -50, 50))
    forward = np.empty(len(odds))
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    # Only the ratio toxic : clean of the forward and backward messages is kept.
    ratio = np.ones(len(starts))
    for k, n in enumerate(active):
        at = starts[:n] + k
        if k:
            r = ratio[:n]
            ratio[:n] = (t[0, 1] + r * t[1, 1]) / (t[0, 0] + r * t[1, 0])
        ratio[:n] *= potential[at]
        forward[at] = ratio[:n]
    ratio = np.ones(len(starts))
    for k in range(len(active) - 1, -1, -1):
        n = active[k]
        at = starts[:n] + k
        r = ratio[:n]
        both = forward[at] * r
        out[at] = both / (1 + both)
        r = r * potential[at]
        ratio[:n] = (t[1, 0] + r * t[1, 1]) / (t[0, 0] + r * t[0, 1])
    return out


def _significant(toxic: np.ndarray, other: np.ndarray, share: float, tested: int, false_share: float) -> np.ndarray:
    """Which features are in more toxic documents than chance explains, by the Benjamini-Hochberg rule.

    ``toxic`` and ``other`` count the documents of each feature that may be
    reported, out of ``tested`` features; ``share`` is that of toxic documents.
    """

    @cache
    def chance(c: int, d: int) -> float:
        """P(at least c of c + d documents are toxic)."""
        n = c + d
        return sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(share) + (n - k) * log(1 - share))
                   for k in range(c, n + 1))

    p = np.array([chance(*c) for c in zip(toxic.tolist(), other.tolist(), strict=True)])
    limit = max((x for k, x in enumerate(sorted(p), 1) if x * tested <= false_share * k), default=-1.0)
    return p <= limit


def _marking_features(codes: np.ndarray, offsets: np.ndarray, features: np.ndarray, toxic: np.ndarray,
                      s: Settings) -> np.ndarray:
    """Whether each feature marks toxicity.

    Word ``codes[i]`` has the features ``features[codes[i]]``: itself and its beginning; feature 0 is none.
    """
    size = int(features.max()) + 1
    counts = np.zeros((2, size), np.int64)
    for a, b, label in zip(offsets[:-1], offsets[1:], toxic, strict=True):
        counts[int(label), np.unique(features[codes[a:b]])] += 1
    counts[:, 0] = 0
    n = max(1, int(toxic.sum())), max(1, int((toxic == 0).sum()))
    often = np.flatnonzero((counts[1] >= s.min_contexts) & (counts[1] / n[0] >= s.min_ratio * (counts[0] + 0.5) / n[1]))
    tested = int((counts.sum(axis=0) >= s.min_contexts).sum())
    often = often[_significant(counts[1, often], counts[0, often], n[0] / sum(n), tested, s.false_marks)]

    marks = np.zeros(size, bool)
    marks[often] = True
    at = np.flatnonzero(marks[features].any(axis=1)[codes])
    document = np.searchsorted(offsets, at, side="right") - 1
    at, document = at[toxic[document] == 1], document[toxic[document] == 1]
    first, last = at == offsets[document], at + 1 == offsets[document + 1]
    before = np.where(first, 0, features[codes[at - 1], 0])
    after = np.where(last, -1, features[codes[(at + 1) % max(1, len(codes))], 0])
    seen = np.concatenate([np.c_[features[codes[at], k], before, after] for k in (0, 1)])
    contexts = np.bincount(np.unique(seen[marks[seen[:, 0]]], axis=0)[:, 0], minlength=size)
    return marks & (contexts >= s.min_contexts)


def fit(texts: Iterable[str], labels: list[int], s: Settings | None = None) -> Model:
    """Learn the field from a bounded number of labelled texts.

    Where no word tells toxic texts from others, as with labels of one kind
    only, the model finds nothing toxic.
    """
    s = s or Settings()
    toxic = np.asarray(labels, np.int64)
    # Most words are rare, so each is kept once and stands for itself by its number.
    vocabulary: dict[str, int] = {}
    docs = [np.fromiter((vocabulary.setdefault(plain_word(w), len(vocabulary)) for w in (text or "").split()), np.int64)
            for text in texts]
    offsets = np.r_[0, np.cumsum([len(d) for d in docs])].astype(np.int64)
    codes = np.concatenate([np.zeros(0, np.int64), *docs])
    del docs
    ids: dict[str, int] = {"": 0}
    features = np.fromiter((ids.setdefault(f, len(ids)) for w in vocabulary or [""] for f in (w, _beginning(w))),
                           np.int64).reshape(-1, 2)
    del vocabulary
    marks = _marking_features(codes, offsets, features, toxic, s)
    if not marks.any() or toxic.all():
        return NO_EVIDENCE
    truth = (marks[features].any(axis=1)[codes] & (np.repeat(toxic, np.diff(offsets)) == 1)).astype(float)
    # Long texts are cut into several chains, since all chains advance word by word.
    chains = np.unique(np.concatenate(
        [offsets, *(np.arange(a, b, s.run) for a, b in zip(offsets[:-1], offsets[1:], strict=True))]))
    follows = np.ones(len(codes), bool)   # the token before is of the same chain
    follows[chains[:-1]] = False
    follows = follows[1:]

    theta, bias, trans = np.zeros(len(ids)), -2.0, np.zeros((2, 2))
    moment = [np.zeros(len(ids)), 0.0, np.zeros((2, 2))]
    uses = np.bincount(codes, minlength=len(features))
    uses = np.bincount(features[:, 0], uses, len(ids)) + np.bincount(features[:, 1], uses, len(ids)) + 1.0
    prevalence = max(truth.mean(), 1e-6) if len(truth) else 1.0

    def odds() -> np.ndarray:
        return (theta[features].sum(axis=1) + bias)[codes]

    def pairs(x: np.ndarray) -> np.ndarray:
        """Expected number of each pair of successive states."""
        a, b = x[:-1][follows], x[1:][follows]
        one, two, both = a.sum(), b.sum(), (a * b).sum()
        return np.array([[len(a) - one - two + both, two - both], [one - both, both]])

    for _ in range(s.steps if len(codes) else 0):
        p = marginals(odds(), chains, trans)
        gap = truth - p
        word_gap = np.bincount(codes, gap, len(features))
        slope = sum(np.bincount(features[:, k], word_gap, len(ids)) for k in (0, 1)) / np.sqrt(uses)
        slope[0] = 0.0
        step = [slope - s.ridge * theta, gap.mean() / prevalence,
                (pairs(truth) - pairs(p)) / len(codes) / prevalence]
        moment = [0.8 * m + g for m, g in zip(moment, step, strict=True)]
        theta = np.clip(theta + 0.3 * moment[0], -10, 10)
        bias = float(np.clip(bias + 0.1 * moment[1], -12, 0))
        trans = np.clip(trans + 0.05 * moment[2], -3, 3)

    kept = {f: float(theta[i]) for f, i in ids.items() if abs(theta[i]) > 1e-2}
    evidence = _evidence(marginals(odds(), offsets, trans), offsets)
    return _calibrated(Model(kept, bias, trans, 1.0, 0.0), evidence, toxic)


def _evidence(p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-odds that a document holds at least one toxic token."""
    none = np.r_[0, np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-9)))][offsets]
    none = np.minimum(np.diff(none), -1e-12)
    return np.clip(np.log(-np.expm1(none)) - none, -20, 20)


def _calibrated(model: Model, evidence: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit score = logistic(scale * evidence + offset) by Newton steps."""
    x = np.c_[evidence / 10, np.ones(len(evidence))]
    w = np.array([1.0, 0.0])
    for _ in range(50 if 0 < toxic.sum() < len(toxic) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(h, x.T @ (toxic - p) - 1e-2 * w), -2, 2)
    return Model(model.weights, model.bias, model.transitions,
                 float(max(w[0], 0.0) / 10), float(w[1]))


_WORD = re.compile(r"[^ \t-\r]+")


def score_texts(text: pa.Array, model: Model) -> tuple[np.ndarray, list[list[dict]]]:
    """Score and toxic character spans of each whole text."""
    codes, vocabulary, offsets = split_words(text)
    plain = [plain_word(w) for w in vocabulary.to_pylist()]
    weight = model.weights.get
    odds = np.array([weight(w, 0.0) + weight(_beginning(w), 0.0) for w in plain] or [0.0]) + model.bias
    p = marginals(odds[codes], offsets, model.transitions)
    scores = 1 / (1 + np.exp(-(model.scale * _evidence(p, offsets) + model.offset)))
    spans: list[list[dict]] = [[] for _ in range(len(text))]
    hits = np.flatnonzero(p >= 0.5)
    owners = np.searchsorted(offsets, hits, side="right") - 1
    for d in np.unique(owners):
        wanted = set((hits[owners == d] - offsets[d]).tolist())
        spans[d] = [{"start": m.start(), "end": m.end()}
                    for k, m in enumerate(_WORD.finditer(text[int(d)].as_py())) if k in wanted]
    return scores, spans


def fit_on(documents: DataFrame, labels: DataFrame, settings: Settings | None = None) -> Model:
    """Fit on at most ``settings.sample`` of the documents that have a label.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``. The sample is chosen by a hash of doc_id, half from each label, so
    a rare label is represented; together its texts have at most
    ``settings.sample_chars`` characters, or one text of each label if that is
    longer. Only ids and text lengths are joined and sorted; one task gets the texts
    of the sample by its ids and learns from them. Null doc_ids, labels and texts are left out, of
    repeated doc_ids one row counts; no usable row gives a model that scores every
    document the same, below one half.
    """
    s = settings or Settings()
    marked = (labels.where("toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max((F.col("toxic") > 0).cast("int")).alias("label")))
    sizes = (documents.where("text IS NOT NULL").select("doc_id", F.length("text").alias("n"))
             .join(marked, "doc_id").groupBy("doc_id", "label").agg(F.max("n").alias("n"))
             .withColumn("h", F.xxhash64("doc_id")))
    chosen = {}
    for label in (0, 1):
        rows = sizes.where(F.col("label") == label).orderBy("h", "doc_id").limit(s.sample // 2).collect()
        total = np.cumsum([r["n"] for r in rows])
        fitting = max(1, int(np.searchsorted(total, s.sample_chars // 2, side="right")))
        chosen |= {r["doc_id"]: label for r in rows[:fitting]}
    if not chosen:
        return NO_EVIDENCE
    ids = documents.sparkSession.createDataFrame(
        [(i, k, label) for k, (i, label) in enumerate(chosen.items())],
        documents.select("doc_id", F.lit(0).alias("place"), F.lit(0).alias("label")).schema)
    sample = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(ids), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[str, int]] = {}
        for batch in batches:
            for place, text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found[place] = max((text, label), found.get(place, ("", label)), key=lambda x: (len(x[0]), x[0]))
        order = sorted(found)
        model = fit((found.pop(k)[0] for k in order), [found[k][1] for k in order], s)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})
        return_memory()

    # The sample is bounded, so one task can learn from it, and its texts stay off the driver.
    learned = sample.select("place", "text", "label").repartition(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(learned["model"])


def tag_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, ``predicted`` and ``toxic_spans`` to every document.

    ``score`` (0 to 1) rises with toxicity and ``predicted`` is 1 from one half
    on. ``toxic_spans`` holds offsets in code points, end exclusive. Columns of
    these names are replaced, all others pass through unchanged. Null and empty
    texts get the score of a text without evidence and no span; repeated rows
    are scored alike.
    """
    new = ["score", "predicted", "toxic_spans"]
    kept = documents.drop(*new)
    schema = kept.selectExpr("*", "0D AS score", "0 AS predicted",
                             "CAST(NULL AS array<struct<start:int,end:int>>) AS toxic_spans").schema
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE):
                scores, spans = score_texts(part.column("text"), model)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                     pa.array(spans, span)], names=[*part.schema.names, *new])

    return kept.mapInArrow(tag, schema)
