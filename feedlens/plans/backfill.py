"""Backfill: land, clean and store a date range of the three feeds, and report on it.

For each table the job

1. lists the expected slots of the range (96 a day, no night gap);
2. finds which expected files the raw line tables hold (exact name and suffix);
3. skips files that are stored already with as many lines (the per-file ledger says so);
4. cleans the remaining files with the batch operators, quarantining rejects;
5. stores accepted rows, rejects and the ledger partitioned by slot day, rewriting
   whole days, so that new versions of files replace the old ones;

and reports, per table and day, files expected, present and missing, and records
stored and rejected, read back from the stored ledger.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlens.functions.parse import slot_from_file_name, utc_date
from feedlens.operators import ingest as I
from feedlens.operators.joins import bounded_broadcast
from feedlens.schemas import LINE_TABLE, TABLES
from feedlens.session import Scratch, work_dir
from feedlens.sources import store
from feedlens.sources.manifest import slot_manifest
from feedlens.sources.tables import read_table

SLOTS_PER_DAY = 96
FIRST_DAY, LAST_DAY = "2024-03-04", "2024-03-17"


LEDGER = (T.StructType().add("source_file", "string").add("lines", "long").add("accepted", "long")
          .add("rejected", "long").add("slot_date", "date"))


def load_files(table: str, lines: DataFrame, files: DataFrame, base: str, scratch: Scratch,
               put=store.replace_files) -> DataFrame:
    """Clean `lines`, which are all lines of `files` (source_file, slot_date), and store accepted rows and rejects
    under `base` in place of those files' earlier ones, by `put`. Returns `files` with accepted and rejected."""
    spark, stored = lines.sparkSession, files
    in_days = F.col("slot_date").isin([x["slot_date"] for x in files.select("slot_date").distinct().collect()])
    parts = {"accepted": "records", "rejected": "rejects"}
    for (count, part), rows in zip(parts.items(), I.clean_table(table, lines)):
        rows = rows.withColumn("slot_date", utc_date(slot_from_file_name("source_file")))
        put(rows, files, f"{base}/{part}", scratch)
        counts = (store.scan(spark, f"{base}/{part}", ["source_file", "slot_date"], schema=rows.schema)
                  .where(in_days).join(files, ["source_file", "slot_date"], "left_semi")
                  .groupBy("source_file").agg(F.count(F.lit(1)).alias(count)))
        stored = stored.join(counts, "source_file", "left").fillna(0, [count])
    return stored


def backfill_table(spark: SparkSession, root: str, store_root: str, table: str,
                   manifest: DataFrame) -> None:
    """Clean and store the files of one table that are new or have another number of lines than stored."""
    base = f"{store_root}/{table}"
    expected = bounded_broadcast(manifest.filter(F.col("table_name") == table).select(
        F.col("file_name").alias("source_file"), "slot_date"))
    # File names start with their slot, so a range on the name is a range of slots that
    # the Parquet scan can use to skip row groups outside the period.
    first, last = manifest.agg(F.min("file_name"), F.max("file_name")).first()
    lines = read_table(spark, root, LINE_TABLE[table]).filter(
        F.col("source_file").between(first[:14], last[:14] + "\uffff"))
    with Scratch(spark, f"backfill-{table}") as scratch:
        found = (lines.groupBy("source_file").agg(F.count_distinct("line_no").alias("lines"))
                 .join(expected, "source_file"))
        ledger = store.scan(spark, f"{base}/files", ["source_file", "lines"], schema=LEDGER)
        changed = scratch.table(found.join(ledger, ["source_file", "lines"], "left_anti"))
        if changed.isEmpty():
            return
        files = changed.select("source_file", "slot_date")
        done = load_files(table, lines.join(files.select("source_file"), "source_file", "left_semi"), files, base, scratch)
        entries = done.join(changed.select("source_file", "lines"), "source_file")
        store.replace_files(entries.select(*LEDGER.names), files, f"{base}/files", scratch)


def report(spark: SparkSession, store_root: str, manifest: DataFrame,
           tables: list[str] = TABLES) -> DataFrame:
    """Files expected, present and missing, records stored and rejected, per table and day."""
    days = manifest.groupBy("table_name", "slot_date").agg(
        F.count(F.lit(1)).cast("int").alias("files_expected"))
    parts = []
    for table in tables:
        ledger = _ledger(spark, f"{store_root}/{table}/files")
        if ledger is None:
            continue
        parts.append(ledger.groupBy("slot_date").agg(
            F.countDistinct("source_file").cast("int").alias("files_present"),
            F.sum("accepted").cast("bigint").alias("records_stored"),
            F.sum("rejected").cast("bigint").alias("records_rejected"),
        ).withColumn("table_name", F.lit(table)))
    done = reduce(lambda a, b: a.unionByName(b), parts) if parts else None
    out = days if done is None else days.join(done, ["table_name", "slot_date"], "left")
    if done is None:
        out = out.withColumn("files_present", F.lit(None).cast("int")).withColumn(
            "records_stored", F.lit(None).cast("bigint")).withColumn(
            "records_rejected", F.lit(None).cast("bigint"))
    present = F.coalesce("files_present", F.lit(0)).cast("int")
    return out.select(
        "table_name", "slot_date", "files_expected", present.alias("files_present"),
        (F.col("files_expected") - present).cast("int").alias("files_missing"),
        F.coalesce("records_stored", F.lit(0)).cast("bigint").alias("records_stored"),
        F.coalesce("records_rejected", F.lit(0)).cast("bigint").alias("records_rejected"))


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_backfill(spark: SparkSession, root: str, store_root: str, first_day: str,
                 last_day: str, tables: list[str] = TABLES) -> DataFrame:
    """Backfill `first_day`..`last_day` (UTC, inclusive) into `store_root`; return the report."""
    manifest = slot_manifest(spark, first_day, last_day, tables)
    # The tables are independent; their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(backfill_table, spark, root, store_root, table, manifest)
                     for table in tables]:
            done.result()
    return report(spark, store_root, manifest, tables)


def ingest_summary(report_rows: DataFrame) -> DataFrame:
    """Totals per table of a backfill report: files present and missing, records
    stored and rejected."""
    return report_rows.groupBy("table_name").agg(
        F.sum("files_expected").cast("bigint").alias("files_expected"),
        F.sum("files_present").cast("bigint").alias("files_present"),
        F.sum("files_missing").cast("bigint").alias("files_missing"),
        F.sum("records_stored").cast("bigint").alias("records_stored"),
        F.sum("records_rejected").cast("bigint").alias("records_rejected"))


def backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the stored feed's period into a fresh store under the checkpoint root."""
    return run_backfill(spark, root, work_dir(spark, "backfill"), FIRST_DAY, LAST_DAY)


def ingest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-table totals of a backfill of the stored feed's period."""
    return ingest_summary(backfill_job(spark, root))
