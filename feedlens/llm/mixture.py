"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order. A document's virtual finish
time is the number of words its source has sent up to and including it, divided by the
source's target. Taking documents of all sources by finish time until the word budget is
spent gives each source its target share, whatever the lengths of its documents. A source
whose target exceeds its size is sent again, up to `most` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 10_000
PLACE_BITS = 60


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share the total
    by weight. None gets more than `most` times its size; what that leaves over goes to the
    others by weight, until no target is above. Sources sorted by size over weight reach
    their limit in that order, so running sums find which do.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = F.col("source_size") * most
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = weighted.withColumn("level", left / weight_left).withColumn(
        "limited", limit <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("limited"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)
    return level.select("source", "source_size", F.when(F.col("limited"), limit.cast("double"))
                        .otherwise(final["level"] * F.col("weight")).alias("target"))


def _order() -> list[Column]:
    return [F.col(x) for x in ("finish", "place", "doc_id", "size", "turn")]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 7,
                row_key: str | None = None) -> DataFrame:
    """How many words of each document a mixture of its sources takes.

    The budget is the number of words in `docs`. Returns doc_id, size (words of the text),
    source_size, target (of its source), copies (0 to `most`) and taken (copies * size), one
    row per row of `docs`, whose other columns are not read. Runs with the same seed agree.

    Null texts have size 0; documents of size 0 are never taken. Null is a source like any
    other. Rows that repeat a doc_id are mixed as separate documents; `row_key` names a column
    that tells them apart and is returned too.
    """
    key = [row_key] if row_key else []
    with Scratch(docs.sparkSession, "mixture") as scratch:
        place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - PLACE_BITS)
        sized = scratch.table(docs.select(
            *key, F.col("doc_id"), F.col("source"), place.alias("place"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
        width = (1 << PLACE_BITS) // (sized.count() // SLICE_ROWS + 1) + 1
        sized = sized.withColumn("slice", F.expr(f"place div {width}L"))

        slices = scratch.table(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
        sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
        sources = scratch.table(source_targets(sources, weights, most))
        earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
        slices = (slices.withColumn("earlier", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).alias("s")
                  .join(sources.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                  .select("s.source", "slice", "earlier", "source_size", "target"))
        upto = (Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size", *key)
                .rowsBetween(Window.unboundedPreceding, 0))
        queued = scratch.table(
            sized.withColumn("within", F.sum("size").over(upto)).alias("d")
            .join(slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
            .select(*key, "doc_id", "size", "place", "source_size", "target", (F.col("earlier") + F.col("within")).alias("sent")))

        def finish(turn: Column) -> Column:
            return (turn * F.col("source_size") + F.col("sent")) / F.col("target")

        turns = (queued.where("size > 0").withColumn("turn", F.explode(F.array(*map(F.lit, range(most)))))
                 .select("doc_id", "size", "place", "turn", finish(F.col("turn")).alias("finish")))
        last = _last_taken(scratch.table(turns.repartitionByRange(*_order()).withColumn("part", F.spark_partition_id())))
        if last is None:
            copies = F.lit(0)
        else:
            bound = F.struct(*(F.lit(last[x]).alias(x) for x in ("finish", "place", "doc_id", "size", "turn")))
            copies = sum((F.when(F.struct(finish(F.lit(k)).alias("finish"), "place", "doc_id", "size", F.lit(k).alias("turn"))
                                 <= bound, 1).otherwise(0) for k in range(most)), F.lit(0))
            copies = F.when(F.col("size") > 0, copies).otherwise(0)
        out = queued.select(*key, "doc_id", "size", "source_size", "target", copies.alias("copies"))
        return scratch.result(out.withColumn("taken", F.col("copies") * F.col("size")))


def _last_taken(turns: DataFrame):
    """The last row, in range-sorted order, up to which sizes stay within the budget.

    Running sums over the sorted parts find the part where the budget ends; only that
    part's rows are then summed one by one.
    """
    budget = turns.where("turn = 0").agg(F.sum("size")).first()[0]
    if not budget:
        return None
    parts = turns.groupBy("part").agg(F.sum("size").alias("part_size"))
    ends = parts.withColumn("end", F.sum("part_size").over(Window.orderBy("part")))
    part, end, size = ends.where(F.col("end") >= budget).orderBy("part").select("part", "end", "part_size").first()
    upto = Window.partitionBy("part").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, 0)
    within = turns.where(F.col("part") == part).withColumn("end", F.sum("size").over(upto) + (end - size))
    taken = within.where(F.col("end") <= budget).orderBy(F.desc("end")).first()
    return taken or turns.where(F.col("part") < part).orderBy(*(x.desc() for x in _order())).first()
