"""The languages of a document and their proportions.

Letter trigrams of words, counted over all labelled documents, give each word a
likelihood in every language. A document is a mixture: each of its words comes from
one language. Expectation-maximisation estimates the proportions; then the document
is explained by its most frequent language alone, by the two most frequent, and so
on, and the set with the best likelihood after a penalty per language is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.texts import split_words, text_slices

BINS = 1 << 16        # trigrams are hashed to this many counters
SLICE = 2 << 20
UNDETERMINED = "und"


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_likelihood: np.ndarray   # languages x BINS


@dataclass(frozen=True)
class Settings:
    rounds: int = 8              # of expectation-maximisation
    penalty: float = 2.0         # log-likelihood per language and log(words)


def _words(text: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Words with a letter, in lower case."""
    codes, vocabulary, offsets = split_words(text)
    words = [w.lower() for w in vocabulary.to_pylist()]
    spoken = np.array([any(map(str.isalpha, w)) for w in words], bool)[codes]
    return codes[spoken], words, np.r_[0, np.cumsum(spoken)][offsets]


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all words, spaces around them included, and whose they are."""
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    inner = b != 32
    h = (a * np.uint32(0x9E3779B1) ^ b) * np.uint32(0x85EBCA77) ^ c
    h = h * np.uint32(0xC2B2AE3D)
    return (h >> np.uint32(16))[inner].astype(np.int64), (np.cumsum(letters == 32)[1:-1] - 1)[inner]


def learn(labelled: DataFrame) -> Model:
    """Count trigrams over all rows of ``text`` and ``lang``; null values are left out.

    The counts gathered are bounded by the languages times ``BINS``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE):
                codes, words, offsets = _words(part.column("text"))
                bins, owner = _trigrams(words)
                lang = part.column("lang").dictionary_encode()
                spoken = np.repeat(lang.indices.to_numpy(), np.diff(offsets))
                for k, name in enumerate(lang.dictionary.to_pylist()):
                    uses = np.bincount(codes[spoken == k], minlength=len(words))
                    total = totals.setdefault(name, np.zeros(BINS))
                    total += np.bincount(bins, uses[owner], BINS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                 pa.array(total[used].astype(np.int64))], names=["lang", "bin", "n"])

    counts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
              .toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BINS))
    table[[languages.index(x) for x in counts["lang"]], counts["bin"]] = counts["n"]
    table += 0.5
    return Model(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def _mixture(likely: np.ndarray, offsets: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per document after some rounds, and the log-likelihood they give."""
    lengths = np.diff(offsets)
    for _ in range(rounds):
        joint = likely * np.repeat(shares, lengths, axis=0)
        joint /= joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint, offsets[:-1], axis=0) / lengths[:, None]
    total = (likely * np.repeat(shares, lengths, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(total), offsets[:-1])


def mixtures(text: pa.Array, model: Model, s: Settings | None = None) -> np.ndarray:
    """Proportion of every language per text; all zero where no word has a letter."""
    s = s or Settings()
    codes, words, offsets = _words(text)
    out = np.zeros((len(text), len(model.languages)))
    spoken = np.diff(offsets) > 0
    if not len(codes) or not len(model.languages):
        return out
    bins, owner = _trigrams(words)
    log = np.stack([np.bincount(owner, row[bins], len(words)) for row in model.log_likelihood], axis=1)
    likely = np.exp(np.maximum(log - log.max(axis=1, keepdims=True), -30.0)).astype(np.float32)[codes]
    ends = np.r_[0, offsets[1:][spoken]]
    even = np.full((len(ends) - 1, len(model.languages)), 1 / len(model.languages), np.float32)
    shares, _ = _mixture(likely, ends, even, s.rounds)
    order = np.argsort(-shares, axis=1, kind="stable")
    best, best_score = None, None
    for size in range(1, len(model.languages) + 1):
        # No likelihood exceeds one, so past this penalty no text can improve.
        if best is not None and (best_score >= -s.penalty * size * np.log(np.diff(ends) + 1)).all():
            break
        chosen = np.zeros_like(shares)
        np.put_along_axis(chosen, order[:, :size], np.take_along_axis(shares, order[:, :size], 1) + 1e-6, 1)
        chosen /= chosen.sum(axis=1, keepdims=True)
        chosen, score = _mixture(likely + np.float32(1e-13), ends, chosen, 2 if size > 1 else 0)
        score = score - s.penalty * size * np.log(np.diff(ends) + 1)
        if best is None:
            best, best_score = chosen, score
        else:
            better = score > best_score
            best, best_score = np.where(better[:, None], chosen, best), np.maximum(score, best_score)
    out[spoken] = best
    return out


def identify(documents: DataFrame, model: Model, settings: Settings | None = None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_mix`` to every document.

    ``lang_pred`` is the language with the largest proportion (the first by name
    on a tie), ``lang_score`` that proportion, ``lang_mix`` all languages found.
    A text that is null or has no letter is ``und`` with score 0 and an empty
    mix. Columns of these names are replaced, others pass through; repeated rows
    are treated alike.
    """
    new = ["lang_pred", "lang_score", "lang_mix"]
    kept = documents.drop(*new)
    schema = kept.selectExpr("*", "'' AS lang_pred", "0D AS lang_score",
                             "CAST(NULL AS map<string,double>) AS lang_mix").schema

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE):
                mix = mixtures(part.column("text"), model, settings)
                first = mix.argmax(axis=1) if model.languages else np.zeros(len(mix), int)
                score = mix.max(axis=1, initial=0.0)
                names = [model.languages[k] if p > 0 else UNDETERMINED for k, p in zip(first, score, strict=True)] \
                    if model.languages else [UNDETERMINED] * len(mix)
                found = [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row > 0)] for row in mix]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0).astype(float)),
                     pa.array(found, pa.map_(pa.string(), pa.float64()))], names=[*part.schema.names, *new])

    return kept.mapInArrow(tag, schema)
