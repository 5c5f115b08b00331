"""Hard negatives: for an anchor and a positive, the best rows of other labels that score nearly as well.

Scores are inner products, searched with the pruning of LEMP. Rows are sorted by length into buckets. For an anchor and the
score it needs, the bucket's longest row gives the least cosine that can reach it; buckets that are too short for the
anchor are passed over. A high cosine leaves a narrow range of each coordinate. The ranges of the anchor's largest (focus)
coordinates are then looked up in the bucket's rows, sorted by each coordinate, and only rows within all of them are scored.
A low one prunes next to nothing, so anchors that need it are scored together, by a matrix product with the bucket.

Rows are dealt over tasks whatever their label. A task holds a bounded group of anchors and their best rows so far, while
the rows of its part go by in buckets, so the score needed rises as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import Scratch

BUCKET_ROWS = 1024
BLOCK_ANCHORS = 256
#: Anchors that a task holds at a time, and the fewest rows worth a task.
GROUP_ANCHORS = 32_768
PART_ROWS = 16_384
FOCUS = 4
#: Cosine from which the ranges of coordinates are narrow enough to look them up.
NARROW = 0.9
#: Room for rounding in cosines and coordinates.
SLACK = 1e-9
ROW = "id long, kind string, length double, vector binary, anchor boolean"
FOUND = "anchor long, place int, id long, score long"


def _whole_vectors(scale: float):
    """(vec_id, label, embedding, anchor) to the rows of `ROW`, with components rounded down after scaling.
    `kind` holds the number of components and the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            bounds = vectors.offsets.to_numpy()
            values = np.floor(scale * vectors.values.to_numpy(zero_copy_only=False).astype(np.float64))
            bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))[bounds]
            keep = np.flatnonzero((np.diff(bad) == 0) & (np.diff(bounds) > 0))
            rows = [values[bounds[k]:bounds[k + 1]] for k in keep]
            kept = batch.take(pa.array(keep))
            kinds = [f"{len(x)}:{label}" for x, label in zip(rows, kept.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), pa.array(kinds, pa.string()), pa.array([np.sqrt(x @ x) for x in rows], pa.float64()),
                 pa.array([x.tobytes() for x in rows], pa.binary()), kept.column(3)],
                ["id", "kind", "length", "vector", "anchor"])
    return run


def _units(vectors: np.ndarray) -> np.ndarray:
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


class Bucket:
    def __init__(self, kind: str, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray):
        self.kind, self.ids, self.vectors, self.lists = kind, ids, vectors, lists
        self.units = _units(vectors)
        self.longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())

    def candidates(self, anchor: np.ndarray, length: float, needed: float) -> np.ndarray:
        """Rows whose inner product with the anchor can be `needed` or more."""
        everything = np.arange(len(self.ids))
        reach = length * self.longest
        if needed > reach * (1 + SLACK):
            return everything[:0]
        if needed < 0 or reach == 0:
            return everything
        widest = np.arccos(min(1.0, needed / reach))
        hits = np.zeros(len(self.ids), dtype=np.int8)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        for k in focus:
            angle = np.arccos(np.clip(anchor[k] / length, -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)) - SLACK, np.cos(max(0.0, angle - widest)) + SLACK
            first, end = np.searchsorted(self.units[:, k], (low, high), sorter=self.lists[k])
            hits[self.lists[k][first:end]] += 1
        return np.flatnonzero(hits == len(focus))


class Block:
    """Anchors with the best rows found so far for each of their places: score ranges from `low` to `high`."""

    def __init__(self, ids: np.ndarray, kinds: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        self.ids, self.kinds, self.vectors, self.low, self.high = ids, kinds, vectors, low, high
        self.lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.scores = np.full((*low.shape, most), -np.inf)
        self.found = np.zeros(self.scores.shape, dtype=np.int64)
        self.needed = low.copy()

    def visit(self, bucket: Bucket, kinds: np.ndarray, alike: bool) -> None:
        """Look for better rows in a bucket, whose rows have `kinds`: of the anchor's kind if `alike`, else of others."""
        needed, reach = self.needed.min(axis=1), self.lengths * bucket.longest
        asking = needed <= reach * (1 + SLACK)
        if alike:
            asking &= self.kinds == bucket.kind
        if not asking.any():
            return
        narrow = asking & (needed >= NARROW * reach) & (reach > 0)
        i, j, scores = self._scored(bucket, np.flatnonzero(asking & ~narrow), needed)
        parts = [(i, j, scores)]
        for k in np.flatnonzero(narrow):
            rows = bucket.candidates(self.vectors[k], self.lengths[k], needed[k])
            parts.append((np.full(len(rows), k), rows, bucket.vectors[rows] @ self.vectors[k]))
        i, j, scores = map(np.concatenate, zip(*parts))
        fit = (bucket.ids[j] != self.ids[i]) & ((kinds[j] == self.kinds[i]) == alike)
        i, j, scores = i[fit], j[fit], scores[fit]
        at, place = np.nonzero((scores[:, None] >= self.needed[i]) & (scores[:, None] <= self.high[i]))
        if len(at):
            self._keep(i[at] * self.low.shape[1] + place, scores[at], bucket.ids[j[at]])

    def _scored(self, bucket: Bucket, asking: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of the rows that reach the score needed, by one matrix product."""
        least, most = needed[asking], self.scores.shape[2]
        # Sums of whole numbers are exact in single precision if none can pass 2**24.
        small = self.lengths.max() * bucket.longest * (1 + SLACK) < 2**24
        number = np.float32 if small else np.float64
        scores = self.vectors[asking].astype(number) @ bucket.vectors.astype(number).T
        if len(asking) and np.isneginf(least).any() and scores.shape[1] > most + 1:
            # Without a range, only the best rows of the bucket matter, one more in case the anchor is among them.
            least = np.where(np.isneginf(least), np.partition(scores, -most - 1, axis=1)[:, -most - 1], least)
        # Rounding down keeps every row that reaches the score needed; the caller compares in double precision.
        least = np.nextafter(least.astype(number), number(-np.inf))
        i, j = np.divmod(np.flatnonzero(scores >= least[:, None]), scores.shape[1])
        return asking[i], j, scores[i, j].astype(np.float64)

    def _keep(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows found for places (counted over all anchors) with the best ones so far."""
        most = self.scores.shape[2]
        best, found = self.scores.reshape(-1, most), self.found.reshape(-1, most)
        changed = np.unique(places)
        places = np.concatenate([places, np.repeat(changed, most)])
        scores, ids = np.concatenate([scores, best[changed].ravel()]), np.concatenate([ids, found[changed].ravel()])
        order = np.lexsort((ids, -scores, places))
        places, scores, ids = places[order], scores[order], ids[order]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        kept = rank < most
        best[places[kept], rank[kept]], found[places[kept], rank[kept]] = scores[kept], ids[kept]
        self.needed = np.maximum(self.low, self.scores[:, :, -1])

    def results(self) -> pa.RecordBatch:
        anchor, place, k = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(place.astype(np.int32)), pa.array(self.found[anchor, place, k]),
             pa.array(self.scores[anchor, place, k].astype(np.int64))], ["anchor", "place", "id", "score"])


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _blocks(batch: pa.RecordBatch, most: int, lowest: int, highest: int) -> Iterator[Block]:
    for start in range(0, len(batch), BLOCK_ANCHORS):
        rows = batch.slice(start, BLOCK_ANCHORS)
        scores = rows["scores"].to_pylist()
        low, high = (np.full((len(rows), max(len(x or [0]) for x in scores)), x) for x in (np.inf, -np.inf))
        for k, found in enumerate(scores):
            ranges = [(-np.inf, np.inf)] if found is None else [(-(-lowest * x // 100), highest * x // 100) for x in found]
            for place, (a, b) in enumerate(ranges):
                if a <= b:
                    low[k, place], high[k, place] = a, b
        yield Block(rows["id"].to_numpy(), np.array(rows["kind"].to_pylist(), dtype=object), _vectors(rows["vector"]), low, high, most)


def _buckets(batch: pa.RecordBatch, alike: bool) -> Iterator[tuple[Bucket, np.ndarray]]:
    """Buckets of rows that follow each other, with the kinds of their rows; one kind to a bucket if `alike`."""
    kinds, ids, vectors = np.array(batch["kind"].to_pylist(), dtype=object), batch["id"].to_numpy(), _vectors(batch["vector"])
    bounds = [0, *(np.flatnonzero(kinds[1:] != kinds[:-1]) + 1 if alike else ()), len(ids)]
    for first, end in zip(bounds, bounds[1:]):
        for start in range(first, end, BUCKET_ROWS):
            rows = slice(start, min(end, start + BUCKET_ROWS))
            lists = np.argsort(_units(vectors[rows]), axis=0, kind="stable").T
            yield Bucket(kinds[start], ids[rows], vectors[rows], lists), kinds[rows]


def _searched(alike: bool, most: int, lowest: int, highest: int):
    """Sorted rows of (place of work, anchors first) to the rows of `FOUND`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, blocks = None, []
        for batch in batches:
            works = np.array(batch["work"].to_pylist(), dtype=object)
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            changes = np.flatnonzero((works[1:] != works[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(works)]):
                if start == end:
                    continue
                if works[start] != work:
                    yield from (x.results() for x in blocks)
                    work, blocks = works[start], []
                rows = batch.slice(start, end - start)
                if asks[start]:
                    blocks += _blocks(rows, most, lowest, highest)
                elif blocks:
                    for bucket, kinds in _buckets(rows, alike):
                        for block in blocks:
                            block.visit(bucket, kinds, alike)
        yield from (x.results() for x in blocks)
    return run


def _search(anchors: DataFrame, rows: DataFrame, alike: bool, most: int, lowest: int, highest: int) -> DataFrame:
    """The best `most` rows of each anchor and place, ranked: `FOUND` and `rank`.

    `anchors` has id, kind, vector and scores. If `alike`, they look for rows of their kind, whatever the score; else for
    rows of other kinds with as many components, once for each score.
    """
    size = F.substring_index("kind", ":", 1)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(tasks, rows.count() // PART_ROWS + 1)
    groups = anchors.groupBy(size.alias("size")).agg(F.ceil(F.count("*") / GROUP_ANCHORS).cast("int").alias("groups"))

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        """Anchors go to one group and all parts, rows to one part and all groups."""
        df, hashed = df.withColumn("size", size).join(groups, "size"), F.xxhash64("id")
        every = F.explode(F.sequence(F.lit(0), (F.lit(parts) if asks else F.col("groups")) - 1))
        one = F.pmod(hashed, F.col("groups") if asks else F.lit(parts)).cast("int")
        df = df.withColumn("every", every).withColumn("work", F.concat_ws("/", "size", *((one, "every") if asks else ("every", one))))
        turn = F.col("every") + one * parts if asks else one + F.col("every") * parts
        return df.select("work", turn.cast("int").alias("turn"), F.lit(asks).alias("asks"), "id", "kind", "length", "vector",
                         (F.col("scores") if asks else F.lit(None).cast("array<long>")).alias("scores"))

    order = ["work", F.desc("asks"), *(["kind"] if alike else []), F.desc("length"), "id"]
    together = dealt(anchors, True).union(dealt(rows, False)).repartitionById(tasks, "turn").sortWithinPartitions(*order)
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return (together.mapInArrow(_searched(alike, most, lowest, highest), FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, highest: int = 100) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    `rows` has vec_id, embedding and label; `is_anchor` is a condition on it. Components are multiplied by `scale` and
    rounded down, so that scores (inner products with the anchor) are whole numbers, exact up to 2**53. Positives are the
    `positives` best other rows with the anchor's label; negatives are the `negatives` best rows with another label that score
    between `lowest` and `highest` hundredths of the positive. Of equal scores, the smallest vec_id comes first.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Positives without such negatives have no
    row. Rows with a null vec_id, label or vector, an empty vector, or a null or non-finite component take no part. Rows that
    repeat a vec_id count once. Vectors of different lengths aren't compared. Other columns are not read.
    """
    usable = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"),
                         F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = usable.where("id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    with Scratch(rows.sparkSession, "hard-negatives") as scratch:
        whole = scratch.table(usable.mapInArrow(_whole_vectors(scale), ROW)
                              .groupBy("id").agg(F.min(F.struct("kind", "length", "vector", "anchor")).alias("row")).select("id", "row.*"))
        anchors = whole.where("anchor").drop("anchor")
        alike = scratch.table(_search(anchors.withColumn("scores", F.lit(None).cast("array<long>")), whole, True, positives, lowest, highest))
        scores = alike.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
        asking = anchors.join(scores, F.col("id") == F.col("anchor")).withColumn("scores", F.transform("found", lambda x: x["score"]))
        other = _search(asking, whole, False, negatives, lowest, highest)
        positive = alike.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        return scratch.result(other.join(positive, ["anchor", "place"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
