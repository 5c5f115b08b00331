"""Raw feed files as line tables (`source_file, line_no, line`).

A feed file is read whole (one task per file, the unit the feed publishes) and split on
line feeds, so each line keeps its 1-based position and a carriage return before a line
feed stays in the line, as a line reader returns it. The result feeds the same
cleaning as the line tables (`feedlens.operators.ingest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import TABLE_SUFFIX


def lines_of_text(files: DataFrame) -> DataFrame:
    """`(source_file, value)` whole-file rows to one row per line."""
    parts = F.split(F.col("value"), "\n", -1)
    # A final line feed ends the last line; it does not start an empty one.
    parts = F.when(F.col("value").endswith("\n"),
                   F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("source_file", F.posexplode(parts).alias("pos", "line")).select(
        "source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Lines of every `*.<suffix>` file of `table` under `path` (recursively)."""
    files = (spark.read.option("pathGlobFilter", f"*.{TABLE_SUFFIX[table]}")
             .option("recursiveFileLookup", "true").text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("source_file"), "value"))
    return lines_of_text(files)


def lines_from_archives(zip_lines: DataFrame) -> DataFrame:
    """Lines read by `feedlens.sources.archives.zip_scan` as a line table."""
    return zip_lines.select("source_file", F.col("line_ord").alias("line_no"), "line")
