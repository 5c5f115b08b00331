"""Near-duplicate embeddings by iterative quantisation (ITQ).

Unit vectors are centred, reduced to at most 64 principal directions and turned by learned rotations that bring them
close to the corners of a cube; the signs are their binary code. Codes are cut into chunks, each the key of a table of its
own, and vectors that agree in a chunk are compared by the original vectors.

Centre and rotations are learned from vectors that lie well apart, so that a large group of near copies weighs no more than
one vector. The number of tables follows from the data: it grows until pairs at the wanted cosine, made from
the sample, agree in a chunk almost surely.

Most vectors have no near copy. Codes alone go to all tables first, and only vectors that share a chunk with one whose whole
code is as close as those of linked pairs follow them there.

Equal vectors of one label are a single representative with a weight. Within a table, vectors are compared in blocks by matrix
products. Only link counts and the links that hold a block's components together leave a task, never all links of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.blocks import in_blocks
from feedlens.llm.components import connected_components
from feedlens.session import Scratch

SAMPLE = 5_000
CODE_BITS = 64
CHUNK_BITS = 12
BLOCK = 512
ROTATIONS = 50
#: Cosine from which sampled vectors count as copies of each other.
APART = 0.9
#: Share of pairs at the threshold that may agree in no chunk.
MISSED = 0.002
#: A centre is left out if it lets fewer pairs than this agree in a chunk.
FEWEST_AGREE = 0.15
#: In chunks that more vectors share, all vectors are compared, whatever their codes.
CROWD = 8192


def vectors_apart(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of which no two are nearly the same: one of each group of near copies."""
    apart = np.ones(len(vectors), dtype=bool)
    for k in range(len(vectors)):
        if apart[k]:
            apart[k + 1:] &= vectors[k + 1:] @ vectors[k] < APART
    return vectors[apart]


def learn_rotation(vectors: np.ndarray, start: int = 0, rounds: int = ROTATIONS) -> np.ndarray:
    """Projection (dimensions x bits) that gives centred vectors balanced codes. Each `start` leads to another one."""
    _, directions = np.linalg.eigh(vectors.T @ vectors)
    directions = directions[:, ::-1][:, :CODE_BITS]
    reduced = vectors @ directions
    rotation, _ = np.linalg.qr(np.random.default_rng(start).normal(size=(reduced.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (u @ v).T
    return directions @ rotation


def chunk_values(centred: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The chunks of the vectors' codes as whole numbers, one column per table."""
    bits = min(CHUNK_BITS, projection.shape[1])
    signs = (centred @ projection >= 0)[:, :projection.shape[1] // bits * bits]
    return (signs.reshape(len(centred), -1, bits) @ (1 << np.arange(bits))).astype(np.int16)


def learn_tables(vectors: np.ndarray, least: float) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Centre and projections whose chunks let pairs of cosine `least` meet, and the most bits in which such pairs differ."""
    vectors, rng = vectors_apart(vectors), np.random.default_rng(1)
    # Pairs at the threshold: half of them differ in any direction, half in those in which the vectors differ.
    x = vectors[rng.integers(0, len(vectors), 4000)]
    away = np.where(np.arange(4000)[:, None] % 2, rng.normal(size=x.shape), x[rng.permutation(4000)] + 1e-9 * rng.normal(size=x.shape))
    away -= np.einsum("ij,ij->i", away, x)[:, None] * x
    y = least * x + np.sqrt(1 - least**2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    for centre in (vectors.mean(axis=0), np.zeros(vectors.shape[1])):
        projections, missed, differ = [], np.ones(len(x), dtype=bool), np.zeros(len(x), dtype=int)
        while missed.mean() > MISSED:
            projections.append(learn_rotation(vectors - centre, len(projections)))
            change = chunk_values(x - centre, projections[-1]) ^ chunk_values(y - centre, projections[-1])
            agree = change == 0
            if centre.any() and agree.mean() < FEWEST_AGREE:
                break
            missed &= ~agree.any(axis=1)
            differ += np.bitwise_count(change).sum(axis=1, dtype=int)
        else:
            break
    return centre, projections, int(differ.max())


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, label, embedding) to usable rows, with unit vectors in double precision."""
    for batch in batches:
        keep, units = [], []
        for k, x in enumerate(batch.column(2).to_pylist()):
            x = np.array([np.nan if y is None else y for y in x or ()], dtype=np.float64)
            size = np.abs(x).max(initial=0)
            if np.isfinite(size) and size > 0:
                x = x / size
                keep.append(k)
                units.append((x / np.sqrt(x @ x)).tobytes())
        rows = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(units, pa.binary())],
                                         ["vec_id", "label", "unit"])


def _coded(centre: np.ndarray, projections: list[np.ndarray]):
    """Batches of (id, label, unit, copies) with the chunks of their codes. Vectors of another length are cut or
    filled with zeros for the code; their cosines use all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [np.frombuffer(x)[:len(centre)] for x in batch.column(2).to_pylist()]
            if units:
                centred = np.stack([np.pad(x, (0, len(centre) - len(x))) for x in units]) - centre
                chunks = np.hstack([chunk_values(centred, x) for x in projections])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(chunks), pa.list_(pa.int16()))],
                                                 ["id", "label", "unit", "copies", "chunks"])
    return run


def _close(farthest: int):
    """Sorted rows of (bucket, id, chunks) to the ids of those that differ in at most `farthest` bits from another row of
    their bucket. All rows of a bucket of more than `CROWD` count."""
    def close(buckets: np.ndarray, codes: np.ndarray) -> np.ndarray:
        found, i, step = np.zeros(len(buckets), dtype=bool), np.arange(len(buckets)), 1
        while len(i := i[i < len(buckets) - step]) and len(i := i[buckets[i] == buckets[i + step]]):
            a = i[~(found[i] & found[i + step])]
            a = a[np.bitwise_count(codes[a] ^ codes[a + step]).sum(axis=1, dtype=int) <= farthest]
            found[a] = found[a + step] = True
            step += 1
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.unique(ids))], ["id"])

        # The last bucket of a batch may go on in the next one. Of a crowded one, only its number is kept.
        rest, crowded = None, None
        for batch in batches:
            if not len(batch):
                continue
            buckets, ids = batch["bucket"].to_numpy(), batch["id"].to_numpy()
            codes = batch["chunks"].flatten().to_numpy().reshape(len(batch), -1)
            codes = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4))).view(np.int64)
            if crowded is not None:
                more = np.searchsorted(buckets, crowded, "right")
                yield result(ids[:more])
                buckets, ids, codes = buckets[more:], ids[more:], codes[more:]
                if not len(ids):
                    continue
                crowded = None
            if rest:
                buckets, ids, codes = (np.concatenate(x) for x in zip(rest, (buckets, ids, codes)))
            last = np.searchsorted(buckets, buckets[-1])
            yield result(ids[:last][close(buckets[:last], codes[:last])])
            rest = buckets[last:], ids[last:], codes[last:]
            if len(rest[0]) > CROWD:
                yield result(rest[1])
                rest, crowded = None, buckets[-1]
        if rest:
            yield result(rest[1][close(rest[0], rest[2])])
    return run


def _with_company(coded: DataFrame, farthest: int) -> DataFrame:
    """The vectors that may have links, by their codes."""
    bucket = F.xxhash64(F.length("unit"), "label", "table", "value").alias("bucket")
    rows = coded.select("*", F.posexplode("chunks").alias("table", "value")).select(bucket, "id", "chunks")
    close = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_close(farthest), "id long").distinct()
    return coded.join(close, "id", "left_semi")


def _linked(least: float):
    """Pairs of blocks of one bucket to (id, other, linked): for each vector with links in the other block, how many vectors
    it links to, and the smallest id that the links of the two blocks connect it with.

    A pair of vectors counts in the first table in which its chunks agree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, units, copies, chunks = ([np.array(row[f"{x}_{side}"]) if x != "unit" else np.stack([np.frombuffer(y) for y in row[f"unit_{side}"]])
                                               for side in "ab"] for x in ("id", "unit", "copies", "chunks"))
                i, j = np.nonzero(units[0] @ units[1].T >= least)
                new = (ids[0][i] != ids[1][j]) & ~(chunks[0][i, :row["table"]] == chunks[1][j, :row["table"]]).any(axis=1)
                i, j = i[new], j[new]
                if row["id_a"] == row["id_b"]:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                every, place = np.unique(np.concatenate(ids), return_inverse=True)
                a, b = place[i], place[len(ids[0]) + j]
                linked = np.bincount(a, copies[1][j], len(every)) + np.bincount(b, copies[0][i], len(every))
                root, before = np.arange(len(every)), None
                while before is None or (root != before).any():
                    before = root.copy()
                    np.minimum.at(root, a, before[b])
                    np.minimum.at(root, b, before[a])
                    root = root[root]
                k = np.flatnonzero(linked)
                yield pa.RecordBatch.from_arrays([pa.array(every[k]), pa.array(every[root[k]]), pa.array(linked[k].astype(np.int64))],
                                                 ["id", "other", "linked"])
    return run


def _links(coded: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """(id, other, linked) from all pairs of vectors of one label and length that agree in a chunk."""
    bucket = F.concat_ws("/", F.length("unit"), "table", "value", "label")
    rows = coded.select("*", F.posexplode("chunks").alias("table", "value")).select(bucket.alias("bucket"), "id", "unit", "copies", "chunks")
    blocks = scratch.table(in_blocks(rows, "bucket", ["id"], BLOCK))
    # A bucket of many blocks is split over tasks: each block on one side goes to one part, each on the other to all.
    parts = blocks.groupBy("bucket").agg(F.ceil(F.count("*") / 4).cast("int").alias("parts"), F.sum(F.size("id")).alias("rows")).where("rows > 1")
    a, b = (blocks.join(parts, "bucket").select("bucket", "parts", *[F.col(x).alias(f"{x}_{side}") for x in ("id", "unit", "copies", "chunks")])
            for side in "ab")
    a = a.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    b = b.withColumn("part", F.pmod(F.xxhash64(F.col("id_b")[0]), "parts").cast("int")).drop("parts")
    pairs = a.join(b, ["bucket", "part"]).where(F.col("id_a")[0] <= F.col("id_b")[0])
    pairs = pairs.withColumn("table", F.split("bucket", "/")[1].cast("int")).drop("bucket", "part")
    return (pairs.mapInArrow(_linked(least), "id long, other long, linked long")
            .groupBy("id", "other").agg(F.sum("linked").alias("linked")))


def near_embeddings(embeddings: DataFrame, least: float = 0.98, sample: int = SAMPLE) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least `least`.

    `embeddings` has vec_id, embedding and label. Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable over links) and kept (vec_id =
    component_id), one row per row of `embeddings`. Codes are learned from up to `sample`
    vectors, drawn by a hash of their ids; every vector is indexed.

    Rows whose label is null, or whose vector is null, zero or has null or non-finite
    components, link with nothing. So do rows without vec_id, whose component is null and
    which are kept. Vectors of different lengths don't link.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    with Scratch(spark, "near-embeddings") as scratch:
        usable = scratch.table(rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
                               .mapInArrow(_unit, "vec_id long, label string, unit binary"))
        drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("unit").toArrow()["unit"].to_pylist()
        size = max(map(len, drawn), default=8)
        drawn = [np.frombuffer(x) for x in drawn if len(x) == size] or [np.ones(1)]
        centre, projections, farthest = learn_tables(np.stack(drawn), least)
        classes = scratch.table(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
        coded = scratch.table(classes.select("id", "label", "unit", "copies").mapInArrow(
            _coded(centre, projections), "id long, label string, unit binary, copies long, chunks array<short>"))
        links = scratch.table(_links(_with_company(coded, farthest), least, scratch))
        groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")), scratch)
        linked = links.groupBy("id").agg(F.sum("linked").alias("linked"))
        classes = (classes.join(linked, "id", "left").join(groups, "id", "left")
                   .select("label", "unit", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")))
        found = usable.join(classes, ["label", "unit"]).select("vec_id", "n_links", "component_id")
        unusable = (rows.select("vec_id").join(usable.select("vec_id"), "vec_id", "left_anti")
                    .select("vec_id", F.lit(0).cast("long"), "vec_id"))
        out = found.union(unusable)
        return scratch.result(out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
