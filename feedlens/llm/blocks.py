"""Rows in blocks of bounded size, for matrix products inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def in_blocks(rows: DataFrame, key: str, order: list[str], size: int) -> DataFrame:
    """Rows of equal `key` in blocks of at most `size`: one row per block, with `key` and the
    other columns as arrays, in the order of `order`.

    Rows are dealt out by ranges of `key` and `order`, so a frequent key is split over tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(key)
            changed = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
            ends = np.append(changed, len(batch))
            starts = np.concatenate([np.arange(a, b, size) for a, b in zip(np.append(0, changed), ends)])
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, batch.column(name)) for name in others]
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(starts)), *lists], [key, *others])

    others = [x for x in rows.columns if x != key]
    types = dict(rows.dtypes)
    schema = ", ".join([f"`{key}` {types[key]}", *(f"`{x}` array<{types[x]}>" for x in others)])
    dealt = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    return dealt.select(key, *others).mapInArrow(run, schema)
