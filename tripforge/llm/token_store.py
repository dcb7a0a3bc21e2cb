"""Token ids of documents in a compressed, checksummed, parallel file format.

A store is a folder with two Parquet tables:

``symbols``  the shared frequency table: ``id`` and ``frequency``, which add up to
             at most 2**20 over all ids in use.
``blocks``   one row per block of whole documents in ascending doc_id order:
             ``part`` and ``block`` give the order, ``doc_ids`` and ``lengths`` its
             documents, ``payload`` the ids.

A payload is coded with a static range asymmetric numeral system. It is cut into
segments, each an independent stream of interleaved lanes. The payload's head
holds a checkpoint per segment (the coder states, where its words begin and their
CRC-32), so all segments are decoded side by side, or one alone. Integers are
little-endian:

``TANS``, u32 version, u32 ids, u32 segments, u32 steps, u32 lanes,
u32 words per segment, u32 CRC-32 per segment, u64 state per segment and lane,
u32 words. Id ``i`` of a payload belongs to segment ``i // (steps * lanes)``; within
it, lanes take turns.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.texts import text_slices
from tripforge.llm.tokens import ENCODED_BYTES, with_end, word_tokenizer
from tripforge.workspace import new_work_dir

MAGIC, VERSION = b"TANS", 1
SCALE_BITS = 20
LANES, STEPS = 128, 512
# A block is closed at the end of the document that reaches this many ids.
BLOCK_IDS = 1 << 19
_LOW = np.uint64(1 << 32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to at most 2**20 - 1, at least 1 for every id in use."""
    used = counts > 0
    room = (1 << SCALE_BITS) - 1 - int(used.sum())
    if room < 0:
        raise ValueError("too many different ids for the frequency table")
    total = max(1, int(counts.sum()))
    return used + (counts * (room / total)).astype(np.int64)


class Coder:
    """Encodes and decodes payloads with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        n = len(ids)
        lanes = min(LANES, max(1, n // 64))
        segments = max(1, -(-n // (lanes * STEPS)))
        steps = -(-n // (lanes * segments))
        padded = np.full(segments * steps * lanes, self.frequency.argmax(), np.int64)
        padded[:n] = ids
        grid = padded.reshape(segments, steps, lanes)
        state = np.full((segments, lanes), _LOW)
        words = np.zeros(grid.shape, np.uint32)
        written = np.zeros(grid.shape, bool)
        shift = np.uint64(64 - SCALE_BITS)
        for t in range(steps - 1, -1, -1):
            f, c = self.frequency[grid[:, t]], self.start[grid[:, t]]
            full = state >= f << shift
            written[:, t] = full
            words[:, t] = state  # keeps the low 32 bits
            state = np.where(full, state >> np.uint64(32), state)
            whole = state // f
            state = (whole << np.uint64(SCALE_BITS)) + (state - whole * f) + c
        sizes = written.sum(axis=(1, 2)).astype("<u4")
        stream = words[written].astype("<u4")
        ends = np.cumsum(sizes)
        sums = [zlib.crc32(stream[b - a:b]) for a, b in zip(sizes, ends, strict=True)]
        return b"".join([MAGIC, struct.pack("<5I", VERSION, n, segments, steps, lanes), sizes.tobytes(),
                         np.array(sums, "<u4").tobytes(), state.astype("<u8").tobytes(), stream.tobytes()])

    def decode(self, payload: bytes) -> np.ndarray:
        if payload[:4] != MAGIC:
            raise ValueError("not a token payload")
        version, n, segments, steps, lanes = struct.unpack_from("<5I", payload, 4)
        if version != VERSION:
            raise ValueError(f"unknown payload version {version}")
        at = 24
        sizes = np.frombuffer(payload, "<u4", segments, at).astype(np.int64)
        sums = np.frombuffer(payload, "<u4", segments, at + 4 * segments)
        state = np.frombuffer(payload, "<u8", segments * lanes, at + 8 * segments).reshape(segments, lanes)
        stream = np.frombuffer(payload, "<u4", offset=at + 8 * segments + 8 * segments * lanes)
        ends = np.cumsum(sizes)
        for k, (size, end) in enumerate(zip(sizes, ends, strict=True)):
            if end > len(stream) or zlib.crc32(stream[end - size:end]) != sums[k]:
                raise ValueError(f"segment {k} is damaged")
        stream = np.append(stream, np.uint32(0)).astype(np.uint64)
        position = (ends - sizes)[:, None]
        out = np.empty((segments, steps, lanes), np.uint32)
        mask, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        for t in range(steps):
            slot = state & mask
            ids = self.symbol[slot]
            out[:, t] = ids
            state = self.frequency[ids] * (state >> bits) + slot - self.start[ids]
            low = state < _LOW
            reads = np.cumsum(low, axis=1)
            words = stream[np.minimum(position + reads - 1, len(stream) - 1)]
            state = np.where(low, state << np.uint64(32) | words, state)
            position = position + reads[:, -1:]
        return out.ravel()[:n]


_BLOCKS = ("part int, block int, first long, n_ids long, doc_ids array<long>, lengths array<int>,"
           " payload binary")


def _encode_ids(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = word_tokenizer(tokenizer)
    for batch in batches:
        for part in text_slices(batch, max_bytes=ENCODED_BYTES):
            ids, offsets = with_end(*encoder.encode(part.column("text")), end_id)
            data = ids.astype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
            rows = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.binary())],
                                             names=["doc_id", "ids"])


def write_tokens(spark: SparkSession, documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every document, followed by ``end_id``, to a new store.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Null
    and empty texts hold the end id alone. Rows without a doc_id come first;
    repeated rows are all stored. An empty table gives a store without blocks.
    """
    from tokenizers import Tokenizer
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    plain = f"{new_work_dir(spark, 'token-ids')}/ids"
    (documents.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(lambda it: _encode_ids(it, tokenizer, end_id), "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(plain))
    stored = spark.read.schema("doc_id long, ids binary").parquet(plain)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for row in batch.column("ids"):
                total += np.bincount(np.frombuffer(row.as_buffer(), kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    # One row per id of the vocabulary.
    counts = np.zeros(vocabulary, np.int64)
    for row in (stored.select("ids").mapInArrow(tally, "id long, n long")
                .groupBy("id").agg(F.sum("n").alias("n")).collect()):
        counts[row["id"]] = row["n"]
    frequencies = scaled_frequencies(counts)
    (spark.createDataFrame([(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)],
                           "id long, frequency long").coalesce(1).write.parquet(f"{path}/symbols"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(frequencies), TaskContext.get().partitionId()
        first = block = held = 0
        ids: list[int] = []
        rows: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                 pa.array([held], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(r) for r in rows]], pa.list_(pa.int32())),
                 pa.array([coder.encode(np.concatenate(rows))], pa.binary())],
                names=["part", "block", "first", "n_ids", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for doc_id, row in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids.append(doc_id)
                rows.append(np.frombuffer(row.as_py(), kind))
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    yield closed()
                    first, block, held, ids, rows = first + held, block + 1, 0, [], []
        if rows:
            yield closed()

    (stored.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(encode, _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_documents(spark: SparkSession, path: str, schema: str,
                   each: Callable[[list, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Decode every block and apply ``each`` to its documents.

    ``each(doc_ids, starts, ids, offsets)`` gets the documents of one block: how
    many ids the whole store holds before each, and its own ids between two
    offsets. It returns rows of ``schema``.
    """
    symbols = spark.read.parquet(f"{path}/symbols").collect()
    frequencies = np.zeros(max((r["id"] for r in symbols), default=0) + 1, np.int64)
    for row in symbols:
        frequencies[row["id"]] = row["frequency"]
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One number per written partition.
    before, total = {}, 0
    for row in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():
        before[row["part"]], total = total, total + row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                offsets = np.r_[0, np.cumsum(row["lengths"])]
                starts = before[row["part"]] + row["first"] + offsets[:-1]
                yield each(row["doc_ids"], starts, coder.decode(row["payload"]), offsets)

    return blocks.select("part", "first", "doc_ids", "lengths", "payload").mapInArrow(decode, schema)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in the store) and ``ids`` of every document."""

    def whole(doc_ids: list, starts: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))],
            names=["doc_id", "start", "ids"])

    return read_documents(spark, path, "doc_id long, start long, ids array<int>", whole)
