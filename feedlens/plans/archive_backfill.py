"""Backfill from the feed's zip archives: unpack, clean and store what is new, and report on every archive.

The archives lie in a folder on any storage that Spark reads. For each feed table a ledger keeps what became of
each archive that was expected:

- `stored`: unpacked, cleaned and stored by slot day, rejects apart;
- `damaged`: it can't be unpacked in full, or lacks the file it is named for; nothing of it is stored;
- `missing`: not in the folder.

The ledger also has the archive's length and time of change, by which a later run tells what it must read: archives that
came, were mended or were published anew. An archive once stored stays so until another whole version of it is found.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.plans.backfill import load_files
from feedlens.schemas import TABLES
from feedlens.session import Scratch
from feedlens.sources import store
from feedlens.sources.archives import listed_archives, read_archives
from feedlens.sources.manifest import slot_manifest

LEDGER = (T.StructType().add("source_file", "string").add("slot_ts", "timestamp").add("status", "string")
          .add("length", "long").add("modified", "timestamp").add("records_stored", "long")
          .add("records_rejected", "long").add("slot_date", "date"))


def ledger(spark: SparkSession, store_root: str, table: str) -> DataFrame:
    """What became of each archive of a table: one row per archive that a run has looked for."""
    return store.scan(spark, f"{store_root}/{table}/archives", schema=LEDGER)


def load_archives(spark: SparkSession, folder: str, store_root: str, table: str, expected: DataFrame,
                  pattern: str = "*.zip", put=store.replace_files) -> None:
    """Load the archives of one table that `expected` (source_file, slot_ts, slot_date) names and that the ledger
    doesn't know as they are now. Their names match the glob `pattern`; `put` stores the rows of files."""
    base = f"{store_root}/{table}"
    with Scratch(spark, f"archives-{table}") as scratch:
        known = ledger(spark, store_root, table).select(
            "source_file", F.col("status").alias("was"), F.struct("length", "modified").alias("seen"))
        changed = ~F.struct("length", "modified").eqNullSafe(F.col("seen"))
        gone = F.col("path").isNull() & F.col("was").eqNullSafe("stored")
        wanted = scratch.table(
            expected.join(listed_archives(spark, folder, pattern), "source_file", "left").join(known, "source_file", "left")
            .where((F.col("was").isNull() | changed) & ~gone)
            .select(*expected.columns, "path", "length", "modified", "was"))
        if wanted.isEmpty():
            return
        paths = [x["path"] for x in wanted.where("path IS NOT NULL").select("path").collect()]
        done = wanted.withColumn("status", F.lit("missing")).withColumns(
            {x: F.lit(0).cast("long") for x in ("records_stored", "records_rejected")})
        if paths:
            content = scratch.table(read_archives(spark, paths))
            found = scratch.table(content.where("line_no IS NULL").select("source_file", "whole"))
            files = scratch.table(wanted.join(found.where("whole"), "source_file", "left_semi").select("source_file", "slot_date"))
            lines = content.where("line_no IS NOT NULL").select("source_file", "line_no", "line")
            counts = load_files(table, lines, files, base, scratch, put).select(
                "source_file", F.col("accepted").alias("records_stored"), F.col("rejected").alias("records_rejected"))
            status = F.when(F.col("whole"), "stored").when(~F.col("whole"), "damaged").otherwise("missing")
            done = (wanted.join(found, "source_file", "left").join(counts, "source_file", "left")
                    .withColumn("status", status).fillna(0, ["records_stored", "records_rejected"])
                    .where("whole OR was IS NULL OR was != 'stored'"))
        entries = scratch.table(done.select(*LEDGER.names))
        put(entries, entries.select("source_file", "slot_date"), f"{base}/archives", scratch)


def archive_report(spark: SparkSession, store_root: str, manifest: DataFrame, tables: list[str] = TABLES) -> DataFrame:
    """The rows of `manifest` (table_name, slot_ts) with status, records_stored and records_rejected of their archives."""
    seen = reduce(DataFrame.unionByName, (ledger(spark, store_root, x).select(
        F.lit(x).alias("table_name"), "slot_ts", "status", "records_stored", "records_rejected") for x in tables))
    return (manifest.join(seen, ["table_name", "slot_ts"], "left")
            .fillna("missing", ["status"]).fillna(0, ["records_stored", "records_rejected"]))


def expected_archives(manifest: DataFrame, table: str) -> DataFrame:
    return manifest.where(F.col("table_name") == table).select(F.col("file_name").alias("source_file"), "slot_ts", "slot_date")


def backfill_archives(spark: SparkSession, folder: str, store_root: str, first_day: str, last_day: str,
                      tables: list[str] = TABLES) -> DataFrame:
    """Bring the store up to date with the archives of `first_day` to `last_day` (UTC, inclusive) in `folder`.

    Returns one row per expected archive: its status, and the accepted and rejected records of its file.
    """
    manifest = slot_manifest(spark, first_day, last_day, tables)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(load_archives, spark, folder, store_root, x, expected_archives(manifest, x)) for x in tables]:
            done.result()
    return archive_report(spark, store_root, manifest.select("table_name", "slot_ts"), tables)
