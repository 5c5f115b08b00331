"""Document fingerprints: the smallest hashes of a text's word shingles (a bottom-k sketch).

A fingerprint is an array of the `SIZE` smallest distinct shingle hashes in ascending order, or of all
if there are fewer. Hashes are below 2**63 and spread evenly, so the smallest ones are a random draw
from the set. Fingerprints of the parts of a text collection merge to that of the whole. They tell
how alike two sets are, which share of one lies in the other, and how many shingles a set has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.operators.ranks import top_k

SIZE = 128
WIDTH = 5
LARGEST = float(1 << 63)


def fingerprint(text: str | Column, width: int = WIDTH, size: int = SIZE) -> Column:
    """The fingerprint of a text column: words end at ASCII white space, A-Z count as a-z, and a shingle
    is `width` words. A text with fewer words is one shingle; a null text or one without words has an empty
    fingerprint. Whole texts are read, however long."""
    def smallest(texts: pa.Array) -> pa.Array:
        found = []
        for _, _, data, bounds in T.blocks(texts):
            values, rows = T.shingles(*T.words(data, bounds)[2:], width)
            values = (values >> np.uint64(1)).view(np.int64)
            found += [T.distinct(values[a:b])[:size] for a, b in zip(rows[:-1], rows[1:])]
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(smallest, "array<long>")(text)


def merge(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """The fingerprint of all shingles of two fingerprints' texts."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_groups(rows: DataFrame, groups: list[str], column: str, size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows, in `column` beside the columns `groups`.

    Repeated hashes are dropped before the smallest are chosen in buckets, so no task holds a group.
    Groups in which no row has a shingle are left out.
    """
    hashes = rows.select(*groups, F.explode(column).alias("_hash")).distinct()
    kept = top_k(hashes, groups, [F.asc("_hash")], size, rank="_rank", key=F.xxhash64("_hash"))
    return kept.groupBy(*groups).agg(F.array_sort(F.collect_list("_hash")).alias(column))


def resemblance(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts (0 to 1): the share among the
    smallest hashes of both. Exact while both have fewer than `size` shingles together; two empty
    fingerprints are alike."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: str | Column, b: str | Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of `a` that are also in `b`: the share among the hashes that both
    fingerprints reach. Null if `a` has none."""
    reach = F.least(*(F.when(F.size(x) >= size, F.element_at(x, -1)).otherwise((1 << 63) - 1) for x in (a, b)))
    seen = F.filter(a, lambda x: x <= reach)
    return F.try_divide(F.size(F.array_intersect(seen, b)), F.size(seen))


def distinct_shingles(a: str | Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles, exact below `size`."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * F.lit(LARGEST) / F.element_at(a, -1))


def as_text(a: str | Column) -> Column:
    """A fingerprint as 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")
