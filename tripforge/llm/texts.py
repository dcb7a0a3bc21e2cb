"""Words of Arrow text batches as numpy arrays.

Distinct words are hashed, scored or encoded once per slice of text and then
gathered by code, so the per-word cost stays a few array operations.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a single longer text is handled alone.
SLICE_BYTES = 8 << 20

_EDGE = re.compile(r"^[\W_]+|[\W_]+$")


def plain_word(word: str) -> str:
    """The word in lower case without surrounding punctuation."""
    return _EDGE.sub("", word.lower())


def return_memory() -> None:
    """Give memory that is no longer used back to the system.

    A session's stages share their Python workers, so what one keeps the next one lacks.
    """
    pa.default_memory_pool().release_unused()
    # The C library keeps what numpy has freed; not every C library can return it.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``max_bytes`` of text each; then memory is returned."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // max_bytes
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)
    return_memory()


def split_words(text: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """``(codes, vocabulary, offsets)``: words between ASCII white space.

    Word ``i`` is ``vocabulary[codes[i]]``; text ``t`` has the words
    ``offsets[t]`` to ``offsets[t + 1]``. A null text has no word.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:
        kept = codes != blank
        offsets = np.r_[0, np.cumsum(kept)][offsets]
        codes = codes[kept]
    return codes, encoded.dictionary, offsets


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (an invertible mix)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine.

    The sum of the bytes, each times a random number for its position.
    """
    if not len(words):
        return np.zeros(0, np.uint64)
    words = words.cast(pa.string())
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    lengths = np.diff(offsets)
    data = words.buffers()[2]
    bytes_ = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    starts = offsets[:-1] - offsets[0]
    position = np.arange(len(bytes_)) - np.repeat(starts, lengths)
    factors = np.random.default_rng(7).integers(0, 2**64, int(lengths.max()), np.uint64)
    out = lengths.astype(np.uint64)
    filled = np.flatnonzero(lengths)
    if len(filled):
        out[filled] += np.add.reduceat((bytes_.astype(np.uint64) + np.uint64(1)) * factors[position], starts[filled])
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash per run of ``size`` consecutive word hashes.

    Fewer words than ``size`` give one hash of the whole sequence; no word
    gives none.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    size = min(size, n)
    h = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[k:n - size + 1 + k]
        h ^= h >> np.uint64(29)
    return mix(h)
