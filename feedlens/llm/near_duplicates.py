"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A document is the set of its word shingles. Its signature has 16 bits for each of many
MinHash values, so that documents of similarity s differ in about 1 - s of the values.
The join is a multi-index one: the values are split into chunks of six, and each chunk
is indexed under each way to leave one value out. Two signatures that differ in fewer
than two values per chunk on average therefore share an index key (pigeonhole), and most
pairs well beyond that distance do too; the number of chunks is chosen so that a pair at
the similarity threshold is missed with a probability below `MISS`. Pairs found must also be
close in a longer sketch (one bit of each of `SKETCH` further values) and are then confirmed
on their full shingle sets.

Groups of copies are never expanded into all pairs. Equal sets are one representative.
Within an index key, documents are first compared with the key's smallest id alone, then with
its best-linked document, which in a group of edited copies is their common original. Only
documents whose components still differ after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text
from feedlens.llm.components import connected_components
from feedlens.session import Scratch

CHUNK = 6
MISS = 1e-4
SKETCH = 1024
PRINT = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bits array<long>"
MEMBER = "key long, id long"


def _odd(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def chunks_for(similarity: float) -> int:
    """Chunks needed so that a pair at the threshold shares no key with chance `MISS`."""
    shared = similarity**CHUNK + CHUNK * (1 - similarity) * similarity**(CHUNK - 1)
    return max(1, ceil(log(MISS) / log(max(1 - shared, 1e-9))))


def bits_apart(similarity: float) -> int:
    """Sketch bits in which a pair at the threshold may differ: four standard deviations above
    the mean."""
    differ = (1 - similarity) / 2
    return ceil(SKETCH * differ + 4 * sqrt(SKETCH * differ * (1 - differ)))


def fingerprints(width: int, chunks: int):
    """Arrow batches of (doc_id, text) to one row of `PRINT` per document."""
    indexed = CHUNK * chunks
    factors, short_factors = _odd(indexed), _odd(SKETCH).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, signatures, bits = [], [], [], []
            for _, _, data, bounds in text.blocks(batch.column(1)):
                values, rows = text.shingles(*text.words(data, bounds)[2:], width)
                sets = [text.distinct(values[a:b]) for a, b in zip(rows[:-1], rows[1:])]
                n = np.array([len(x) for x in sets], dtype=np.int64)
                full = n > 0
                least = np.zeros((len(n), indexed), dtype=np.uint64)
                sketch = np.zeros((len(n), SKETCH), dtype=np.uint32)
                total = np.zeros((2, len(n)), dtype=np.uint64)
                if full.any():
                    values = np.concatenate(sets)
                    starts = (np.cumsum(n) - n)[full]
                    for k, factor in enumerate(factors):
                        least[full, k] = np.minimum.reduceat(values * factor, starts)
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(short_factors):
                        sketch[full, k] = np.minimum.reduceat(short * factor, starts)
                    total[0, full] = np.add.reduceat(text.mix(values), starts)
                    total[1, full] = np.add.reduceat(text.mix(values ^ factors[0]), starts)
                sizes.append(n)
                sums.append(total.view(np.int64))
                signatures += [x.tobytes() for x in (text.mix(least) >> np.uint64(48)).astype(np.uint16)]
                bits.append(np.packbits((text.mix(sketch.astype(np.uint64)) & np.uint64(1)).astype(bool)).view(np.int64))
            if sizes:
                a, b = np.concatenate(sums, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(a), pa.array(b),
                     pa.array(signatures, pa.binary()), pa.ListArray.from_arrays(
                         np.arange(len(batch) + 1, dtype=np.int32) * (SKETCH // 64), pa.array(np.concatenate(bits)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bits"])
    return run


def index_keys(chunks: int):
    """Arrow batches of (id, signature) to the rows of `MEMBER`: each chunk of the signature
    with one of its values left out."""
    factors = _odd(CHUNK * chunks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = _values(batch.column(1)).astype(np.uint64) * factors
                whole = parts.reshape(len(batch), chunks, CHUNK).sum(axis=2, dtype=np.uint64)
                left_out = np.repeat(whole, CHUNK, axis=1) - parts
                keys = text.mix(left_out + np.arange(CHUNK * chunks, dtype=np.uint64) * np.uint64(text.BASE))
                ids = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])
    return run


def _values(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16).reshape(len(signatures), -1)


def shingle_sets(width: int):
    """Arrow batches of (doc_id, text) to (id, shingles): the distinct shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text.blocks(batch.column(1)):
                values, rows = text.shingles(*text.words(data, bounds)[2:], width)
                sets = [text.distinct(values[a:b]).view(np.int64) for a, b in zip(rows[:-1], rows[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sets, pa.list_(pa.int64()))],
                    ["id", "shingles"])
    return run


class _Links:
    """Confirms candidate pairs, each once, and keeps the links and their components."""

    def __init__(self, scratch: Scratch, bits: DataFrame, sets: DataFrame, percent: int):
        self.scratch, self.bits, self.sets, self.percent = scratch, bits, sets, percent
        spark = bits.sparkSession
        self.checked = self.links = spark.createDataFrame([], "a long, b long")
        self.groups = spark.createDataFrame([], "id long, component long")

    def close(self, a: str, b: str) -> Column:
        """Whether two rows can be links by their set sizes and sketches."""
        apart = sum((F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k]))
                     for k in range(SKETCH // 64)), F.lit(0))
        small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
        return (small * 100 >= large * self.percent) & (apart <= bits_apart(self.percent / 100))

    def add(self, pairs: DataFrame) -> None:
        """Confirm pairs (x, y) on their full sets."""
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        pairs = pairs.join(self.checked, ["a", "b"], "left_anti")
        first, second = self.bits.alias("p"), self.bits.alias("q")
        pairs = self.scratch.table(pairs.join(first, F.col("a") == F.col("p.id")).join(second, F.col("b") == F.col("q.id"))
                                   .where(self.close("p", "q")).select("a", "b"))
        first = self.sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
        second = self.sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - both
        found = self.scratch.table(pairs.join(first, "a").join(second, "b")
                                   .where(both * 100 >= union * self.percent).select("a", "b"))
        self.checked = self.checked.union(pairs)
        if not found.isEmpty():
            self.links = self.links.union(found)
            self.groups = self.scratch.table(connected_components(self.links, self.scratch))

    def apart(self, members: DataFrame) -> DataFrame:
        """Members of keys that still hold more than one component, with their component and
        the key's largest one (`main`)."""
        placed = (members.select("key", "id").join(self.groups, "id", "left")
                  .withColumn("component", F.coalesce("component", "id")))
        mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        placed = self.scratch.table(placed.join(mixed.select("key"), "key"))
        main = (placed.groupBy("key", "component").agg(F.count("*").alias("rows"))
                .groupBy("key").agg(F.max_by("component", F.struct("rows", "component")).alias("main")))
        return placed.join(main, "key")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-duplicate texts.

    Links join documents whose sets of `width`-word shingles have an intersection of at
    least `percent` hundredths of their union. Returns doc_id, n_shingles (set size),
    component_id (smallest doc_id reachable over links) and kept (doc_id = component_id),
    one row per row of `docs`, whose other columns are not read.

    A null text or one without words has an empty set and links with nothing. A text of
    fewer than `width` words is one shingle. Rows without doc_id link with nothing and have
    a null component and kept true. Rows that repeat a doc_id count as copies by their texts.
    """
    spark = docs.sparkSession
    chunks = chunks_for(percent / 100)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(spark, "near-duplicates") as scratch:
        prints = scratch.table(texts.mapInArrow(fingerprints(width, chunks), PRINT))
        same = ["set_a", "set_b", "n_shingles"]
        sets = scratch.table(prints.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                             .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("bits").alias("bits")))
        keys = sets.select("id", "signature").mapInArrow(index_keys(chunks), MEMBER)
        shared = (keys.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
                  .where("pivot < last").select("key", "pivot"))
        members = scratch.table(keys.join(shared, "key"))
        bits = sets.select("id", F.col("n_shingles").alias("n"), "bits")
        wanted = members.select("id").distinct().withColumnRenamed("id", "doc_id")
        shingled = scratch.table(texts.join(wanted, "doc_id", "left_semi")
                                 .mapInArrow(shingle_sets(width), "id long, shingles array<long>"))

        links = _Links(scratch, bits, shingled, percent)
        links.add(members.where("id > pivot").select(F.col("pivot").alias("x"), F.col("id").alias("y")))
        degree = links.links.select("a").union(links.links.select("b")).toDF("id").groupBy("id").agg(F.count("*").alias("links"))
        apart = links.apart(members).join(degree, "id", "left")
        best = apart.groupBy("key").agg(F.max_by("id", F.struct(F.coalesce("links", F.lit(0)), "id")).alias("best"))
        links.add(apart.join(best, "key").where("id != best").select(F.col("best").alias("x"), F.col("id").alias("y")))
        links.add(_pairs_between(links.apart(members), links))
        groups = links.groups
        found = sets.join(groups, "id").select(*same, "component")
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "least_id", "doc_id"))
        copies = sets.select(*same, F.col("id").alias("least_id"))
        out = (prints.drop("signature", "bits").join(copies.join(found, same, "left"), same, "left")
               .select("doc_id", "n_shingles", component.alias("component_id"),
                       F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
        return scratch.result(out)


def _pairs_between(apart: DataFrame, links: _Links) -> DataFrame:
    """Close pairs under one key whose components differ, each under its first common key.

    The largest component of a key is compared with the key's other rows only, so a big
    group of copies that already hangs together costs nothing more.
    """
    keys = apart.groupBy("id").agg(F.collect_list("key").alias("keys"))
    apart = links.scratch.table(apart.join(keys.join(links.bits, "id"), "id"))
    x, y = apart.where("component != main").alias("x"), apart.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component"))
    first = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                   & once & links.close("x", "y") & first)
            .select(F.col("x.id").alias("x"), F.col("y.id").alias("y")))
