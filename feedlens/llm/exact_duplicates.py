"""Exact duplicates: new documents looked up in a minimal perfect hash of known texts.

The index of a corpus is sharded by digest. A shard maps each of its distinct digests to a
slot of its own, without gaps, by a cascade of bitmaps: a digest takes the first level where
no other one shares its bit, and the rank of that bit is its slot. Slots hold the full
digest, the id of the row that stays and the number of rows, so a look-up compares all 32
bytes and a text that the index doesn't know is never taken for a known one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.text import BASE, LOWER_BYTES, mix
from feedlens.session import Scratch

SHARD_DIGESTS = 100_000
CLASS = "digest binary, keep_id long, group_size long"
INDEX = "shard long, levels array<binary>, digests binary, keep_ids binary, sizes binary"


def text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, digest, text_sha256): SHA-256 of the text with A-Z lower-cased,
    as bytes and as hexadecimal text."""
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        digests = [hashlib.sha256(x.as_py().translate(LOWER_BYTES)).digest() for x in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array([x.hex() for x in digests], pa.string())],
            ["doc_id", "digest", "text_sha256"])


def _places(digests: np.ndarray, level: int, bits: int) -> np.ndarray:
    salted = mix(digests[:, level % 4] + np.uint64(level) * np.uint64(BASE & 0xFFFFFFFF)) ^ digests[:, (level + 1) % 4]
    return (mix(salted) % np.uint64(bits)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Bitmaps that give every one of the distinct `digests` (n x 4 words) its own slot."""
    levels = []
    while len(digests):
        places = _places(digests, len(levels), 2 * len(digests))
        alone = np.bincount(places, minlength=2 * len(digests)) == 1
        levels.append(alone)
        digests = digests[~alone[places]]
    return levels


def slots(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest, -1 where no level has its bit."""
    found, before = np.full(len(digests), -1, dtype=np.int64), 0
    for k, level in enumerate(levels):
        open_ = np.flatnonzero(found < 0)
        places = _places(digests[open_], k, len(level))
        hit = level[places]
        found[open_[hit]] = before + (np.cumsum(level) - 1)[places[hit]]
        before += int(level.sum())
    return found


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, 4)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """Ids as integers; a class whose rows all lack an id gets the smallest integer."""
    return column.fill_null(NO_ID).to_numpy().astype(np.int64)


NO_ID = -(1 << 63)


def build_shard(key: tuple, classes: pa.Table) -> pa.Table:
    """One row of `INDEX` from the classes (`CLASS`) of a shard."""
    digests = _words(classes["digest"])
    levels = perfect_hash(digests)
    order = np.argsort(slots(digests, levels))
    packed = [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in levels]
    return pa.table({
        "shard": [key[0].as_py()], "levels": pa.array([packed], pa.list_(pa.binary())),
        "digests": [digests[order].tobytes()], "keep_ids": [_numbers(classes["keep_id"])[order].tobytes()],
        "sizes": [_numbers(classes["group_size"])[order].tobytes()]})


def merge_shard(new: pa.Table, index: pa.Table) -> pa.Table:
    """Classes of new texts merged into the slots that hold the same digest; the others,
    unknown to the index, stay classes of their own."""
    digests, keep, size = _words(new["digest"]), _numbers(new["keep_id"]), _numbers(new["group_size"])
    if index.num_rows:
        levels = [np.unpackbits(np.frombuffer(x, np.uint8, offset=8))[:int.from_bytes(x[:8], "little")].astype(bool)
                  for x in index["levels"][0].as_py()]
        known = np.frombuffer(index["digests"][0].as_py(), np.uint64).reshape(-1, 4)
        known_keep = np.frombuffer(index["keep_ids"][0].as_py(), np.int64).copy()
        known_size = np.frombuffer(index["sizes"][0].as_py(), np.int64).copy()
        slot = slots(digests, levels)
        repeat = (slot >= 0) & (known[slot] == digests).all(axis=1)
        np.maximum.at(known_keep, slot[repeat], keep[repeat])
        np.add.at(known_size, slot[repeat], size[repeat])
        digests = np.concatenate((known, digests[~repeat]))
        keep, size = np.concatenate((known_keep, keep[~repeat])), np.concatenate((known_size, size[~repeat]))
    return pa.table({"digest": pa.array([x.tobytes() for x in digests], pa.binary()),
                     "keep_id": pa.array(keep, mask=keep == NO_ID), "group_size": size})


def classes_of(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the largest doc_id, which stays, and the row count."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def build_index(classes: DataFrame, shards: int) -> DataFrame:
    """The sharded index (`INDEX`) of known texts, to be stored and reused."""
    return _sharded(classes, shards).groupBy("shard").applyInArrow(build_shard, INDEX)


def merge_classes(classes: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Classes of the known and the new texts together, from look-ups in the index."""
    return (_sharded(classes, shards).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(merge_shard, CLASS))


def _sharded(classes: DataFrame, shards: int) -> DataFrame:
    return classes.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal after lower-casing A-Z.

    The rows up to the middle of the id range are the known corpus and are indexed; the
    later ones are looked up in it. Returns doc_id, keep_id (largest doc_id of the group,
    which stays), group_size, kept and text_sha256, one row per row of `docs`, whose other
    columns are not read.

    A null text counts as empty. Rows without doc_id never win against a row with one; a
    group of such rows only has a null keep_id and they all stay. Rows that repeat both
    doc_id and text are the same document: they stay or go together.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(docs.sparkSession, "exact-duplicates") as scratch:
        digests = scratch.table(texts.mapInArrow(text_digests, "doc_id long, digest binary, text_sha256 string"))
        rows, first, last = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
        shards = rows // SHARD_DIGESTS + 1
        known = F.coalesce(F.col("doc_id") <= ((first or 0) + (last or 0)) // 2, F.lit(False))
        index = scratch.table(build_index(classes_of(digests.where(known)), shards))
        classes = merge_classes(classes_of(digests.where(~known)), index, shards)
        out = (digests.join(classes, "digest")
               .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       "text_sha256"))
        return scratch.result(out)
