"""Following feed files from their announcement to their staged records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ingest import clean_table
from feedlens.sources.manifest import pending_files, update_manifest


def records_per_file(lines: dict[str, DataFrame]) -> DataFrame:
    """(file_name, records_stored, records_rejected) of every feed file in the line tables, by feed table."""
    def counted(table: str, rows: DataFrame) -> DataFrame:
        accepted, rejected = clean_table(table, rows)
        return accepted.select("source_file", F.lit(1).alias("good")).union(rejected.select("source_file", F.lit(0)))

    rows = reduce(DataFrame.union, (counted(*x) for x in lines.items()))
    return rows.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum("good").alias("records_stored"), F.sum(1 - F.col("good")).alias("records_rejected"))


def feed_audit(manifest: DataFrame, lines: dict[str, DataFrame], notices: DataFrame, arrivals: DataFrame,
               listing: DataFrame, store_root: str) -> DataFrame:
    """For each expected file: whether it was announced, when and how often it arrived, its records, whether it is staged,
    and the first of these steps that failed (`announce`, `arrive`, `clean` or `stage`)."""
    announced = update_manifest(notices).select("table_name", "slot_ts").distinct().withColumn("announced", F.lit(True))
    landed = arrivals.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_arrivals"), F.min("arrived_at").alias("first_arrival"))
    pending = pending_files(manifest, listing, store_root).select("table_name", "slot_ts", F.lit(False).alias("staged"))
    files = (manifest.select("table_name", "slot_ts", "file_name").join(announced, ["table_name", "slot_ts"], "left")
             .join(pending, ["table_name", "slot_ts"], "left").join(landed, "file_name", "left")
             .join(records_per_file(lines), "file_name", "left")
             .fillna(False, ["announced"]).fillna(True, ["staged"]).fillna(0, ["n_arrivals", "records_stored", "records_rejected"]))
    lost = (F.when(~F.col("announced"), "announce").when(F.col("n_arrivals") == 0, "arrive")
            .when(F.col("records_stored") == 0, "clean").when(~F.col("staged"), "stage"))
    late = F.floor((F.unix_micros("first_arrival") - F.unix_micros("slot_ts")) / F.lit(1_000_000))
    return files.select("table_name", "slot_ts", "announced", "n_arrivals", "first_arrival", late.alias("delay_seconds"),
                        "records_stored", "records_rejected", "staged", lost.alias("lost_at"))
