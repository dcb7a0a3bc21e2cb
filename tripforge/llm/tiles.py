"""Work on groups of rows out of a partition that is sorted by the group's key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, in order; keys may continue over batches.

    One pass over many small groups costs far less than a function call per
    group by Spark. The caller keeps groups small enough for memory.
    """
    held: list[pa.RecordBatch] = []

    def ends_with(a: pa.RecordBatch, b: pa.RecordBatch) -> bool:
        return all(a.column(c)[-1] == b.column(c)[0] for c in key)

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and not ends_with(held[-1], batch):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in key:
            column = batch.column(c).to_numpy(zero_copy_only=False)
            changed |= column[1:] != column[:-1]
        edges = np.r_[0, np.flatnonzero(changed) + 1, batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` positions that each can reach by links ``a`` to ``b``.

    Every link has to be given in both directions.
    """
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            return root
        root = new
