"""Rejoin annotation records that a line end inside a field broke over several lines.

A line starts a record when it begins with the record id (`<14 digits>-[T]<digits>`)
and a tab; every other line continues the nearest preceding start line of its file.
Continuation lines before any start line of their file form one record together.

Nearly every record is one line, so start lines stay where the deduplication puts them,
and only the few continuation lines are moved to their record:

1. Per file and chunk (a fixed range of `line_no`, so that no group grows with its file),
   continuation lines are gathered with the positions of the chunk's start lines, which
   give each its record.
2. Those at the top of a chunk belong to the last start line of the earlier chunks, found
   over one row per chunk.
3. The continuation lines of a record are joined to its start line on file and position,
   as the start lines already are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_RE = r"^[0-9]{14}-T?[0-9]+\t"
CHUNK_LINES = 4096


def _without_final_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def continuations(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """`(source_file, line_no, rest)`: the continuation lines of each record, in order, under the
    position of its start line, or of the file's first line if no start line precedes them."""
    starts = F.col("line").rlike(START_RE)
    chunks = lines.groupBy("source_file", F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk")).agg(
        F.min("line_no").alias("first_line"),
        F.collect_set(F.when(starts, F.col("line_no"))).alias("starts"),
        F.collect_set(F.when(~starts, F.struct("line_no", "line"))).alias("rest"))
    earlier = (Window.partitionBy("source_file").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    owned = F.transform("rest", lambda x: F.struct(
        F.array_max(F.filter("starts", lambda s: s < x["line_no"])).alias("owner"),
        x["line_no"].alias("no"), x["line"].alias("line")))
    placed = (chunks.select("source_file", "chunk", "first_line", F.array_max("starts").alias("last_start"),
                            owned.alias("rest"))
              .withColumn("before", F.coalesce(F.max("last_start").over(earlier),
                                               F.min("first_line").over(earlier), F.col("first_line"))))
    return (placed.select("source_file", "before", F.inline("rest"))
            .groupBy("source_file", F.coalesce("owner", "before").alias("line_no"))
            .agg(F.array_sort(F.collect_list(F.struct("no", "line"))).alias("rest")))


def with_continuations(starts: DataFrame, lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Start lines (one row per file and position) with the lines that continue them in `rest`."""
    return starts.join(continuations(lines, chunk_lines), ["source_file", "line_no"], "full")


def whole_record(line: Column, rest: Column) -> Column:
    """A record's text: its start line, if any, and the lines that continue it.

    The CR of every line end that is removed goes too.
    """
    parts = F.concat(F.array_compact(F.array(line)),
                     F.coalesce(F.transform(rest, lambda x: x["line"]), F.array().cast("array<string>")))
    last = F.size(parts) - 1
    return F.array_join(F.transform(
        parts, lambda x, i: F.when(i < last, _without_final_cr(x)).otherwise(x)), "")


def repair_split_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per record: `source_file`, `line_no` of its first line, `n_lines`, `record`."""
    starts = (lines.where(F.col("line").rlike(START_RE)).select("source_file", "line_no", "line")
              .dropDuplicates(["source_file", "line_no"]))
    n_lines = F.col("line").isNotNull().cast("int") + F.coalesce(F.size("rest"), F.lit(0))
    return with_continuations(starts, lines, chunk_lines).select(
        "source_file", "line_no", n_lines.alias("n_lines"), whole_record(F.col("line"), F.col("rest")).alias("record"))
