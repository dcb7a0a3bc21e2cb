"""Token ids of whole texts, encoding each distinct word once.

Byte-pair tokenizers split text into words before they merge anything, so the
ids of a text are the ids of its words in a row. Words are looked up by a 64-bit
hash in a per-worker cache; only new ones go through the tokenizer. Results equal
encoding each text as a whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripforge.llm.texts import hash_words, split_words

CACHED_WORDS = 2_000_000
_LINE_WORDS = 200
# Lines or texts that go through the tokenizer at once: what it returns takes some
# hundred bytes per token.
_ENCODED = 64
# Words whose ids are copied at once.
_GATHERED = 1 << 16
# Text bytes handled at once: every word takes several numbers.
ENCODED_BYTES = 4 << 20


class WordTokenizer:
    """Encodes Arrow arrays of texts with a tokenizer file of the tokenizers library.

    A special token that is spelled out in a text gets its own id, as it does in the
    library; without ``special_tokens`` it counts as ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special and special_tokens]
        self.special = "|".join(map(re.escape, special))
        # Either white space vanishes, or a word's ids include the space before it.
        self.drops_space = self._one("a \n b") == self._one("a") + self._one("b")
        self.lowers = self._one("AbC") == self._one("abc")
        self.mark = "|" if self.drops_space else "\n"
        self.mark_id, = self._one(self.mark)
        self._clear()

    def _clear(self) -> None:
        # Sorted hashes of the known words, and where the ids of each are.
        self.known = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def _one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for a in range(0, len(texts), _ENCODED)
                for e in self.tokenizer.encode_batch_fast(texts[a:a + _ENCODED], add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str], lead: str) -> None:
        """Encode words many to a line; the mark between them tells them apart."""
        marked = np.array([self.mark in w for w in words])
        hashes = np.r_[hashes[~marked], hashes[marked]]
        plain = [w for w in words if self.mark not in w]
        odd = [w for w in words if self.mark in w]
        between = f" {self.mark} " if self.drops_space else self.mark + lead
        lines = [plain[i:i + _LINE_WORDS] for i in range(0, len(plain), _LINE_WORDS)]
        pieces, lengths = [], []
        for line, ids in zip(lines, self._ids([lead + between.join(x) for x in lines]), strict=True):
            marks = ids == self.mark_id
            ends = np.r_[np.flatnonzero(marks), len(ids)]
            if len(ends) != len(line):
                raise ValueError("this tokenizer does not encode words independently")
            lengths.append(np.diff(np.r_[-1, ends]) - 1)
            pieces.append(ids[~marks])
        for ids in self._ids([lead + w for w in odd]):
            lengths.append(np.array([len(ids)]))
            pieces.append(ids)
        added = np.concatenate(lengths)
        begin = len(self.pool) + np.cumsum(added) - added
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.slots = np.insert(self.slots, at, (len(self.starts) + order).astype(np.int32))
        self.starts = np.concatenate([self.starts, begin])
        self.lengths = np.concatenate([self.lengths, added.astype(np.int32)])
        self.pool = np.concatenate([self.pool, *pieces])

    def _lookup(self, words: pa.Array, lead: str = "") -> np.ndarray:
        hashes = hash_words(words)
        if lead:
            hashes = ~hashes
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != hashes)
        if len(new):
            unique, first = np.unique(hashes[new], return_index=True)
            self._learn(unique, words.take(pa.array(new[first])).to_pylist(), lead)
            at = np.searchsorted(self.known, hashes)
        return self.slots[at]

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``t`` has the ids from ``offsets[t]`` to ``offsets[t + 1]``.

        A null text has no id.
        """
        if len(self.starts) > CACHED_WORDS:
            self._clear()
        if self.special:
            marked = pc.fill_null(pc.match_substring_regex(text, self.special), False)
            whole = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
            if len(whole):
                return self._whole(*self._encode(pc.if_else(marked, "", text)), whole, text)
        return self._encode(text)

    def _whole(self, ids: np.ndarray, ends: np.ndarray, whole: np.ndarray, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same ids, with those texts added that have to be encoded in one piece."""
        parts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for t, own in zip(whole, self._ids(text.take(pa.array(whole)).to_pylist()), strict=True):
            parts[t] = own
        return np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])]

    def _encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.drops_space:
            codes, vocabulary, offsets = split_words(pc.ascii_lower(text) if self.lowers else text)
            slots = self._lookup(vocabulary)[codes] if len(codes) else codes
            return self._gather(slots, offsets)
        text = pc.fill_null(text, "")
        lists = pc.split_pattern(text, " ")
        flat = lists.flatten().dictionary_encode()
        offsets = np.asarray(lists.offsets, np.int64)
        offsets = offsets - offsets[0]
        codes = flat.indices.to_numpy(zero_copy_only=False)
        words = flat.dictionary
        # Beside other white space a single space does not open a word: such
        # texts are encoded whole.
        trimmed = pc.utf8_trim_whitespace(words)
        odd = pc.or_(pc.not_equal(trimmed, words), pc.equal(words, "")).to_numpy(zero_copy_only=False)
        loose = np.r_[0, np.cumsum(odd[codes])]
        whole = np.flatnonzero(loose[offsets[1:]] > loose[offsets[:-1]])
        wanted = np.ones(len(codes), bool)
        for t in whole:
            wanted[offsets[t]:offsets[t + 1]] = False
        used = np.unique(codes[wanted])
        table = np.zeros(len(words), np.int64)
        table[used] = self._lookup(words.take(pa.array(used)), " ")
        slots = table[codes]
        # The first word of a text has no space before it.
        firsts = offsets[:-1][wanted[offsets[:-1]]]
        slots[firsts] = self._lookup(words.take(pa.array(codes[firsts])))
        ids, ends = self._gather(slots[wanted], np.r_[0, np.cumsum(wanted)][offsets])
        return self._whole(ids, ends, whole, text) if len(whole) else (ids, ends)

    def _gather(self, slots: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[slots]
        ends = np.r_[0, np.cumsum(lengths)]
        out = np.empty(ends[-1], np.uint32)
        for a in range(0, len(slots), _GATHERED):
            part, n = slots[a:a + _GATHERED], lengths[a:a + _GATHERED]
            first, last = ends[a], ends[a + len(part)]
            at = np.repeat(self.starts[part] - (ends[a:a + len(part)] - first), n) + np.arange(last - first)
            out[first:last] = self.pool[at]
        return out, ends[offsets]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    return WordTokenizer(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
