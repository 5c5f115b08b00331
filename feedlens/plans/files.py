"""Storage, manifest and notice jobs over a folder of feed tables.

`file_listing` is a recursive listing of the feed's storage (`path, modified, length`);
`update_notices` holds every polled "last update" notice (`notice_id, polled_at, body`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import LINE_TABLE

from feedlens.sources import manifest as M
from feedlens.sources import names as N
from feedlens.sources.tables import read_table

# The backfill period the stored feed covers (UTC days, inclusive), and the storage
# root that the listing's paths start with.
BACKFILL_FIRST_DAY = "2024-03-04"
BACKFILL_LAST_DAY = "2024-03-17"
STORE_ROOT = "/feed"


def route_by_filename(spark: SparkSession, root: str) -> DataFrame:
    return N.route_by_filename(read_table(spark, root, "file_listing"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return N.file_inventory(read_table(spark, root, "file_listing"))


def update_manifest(spark: SparkSession, root: str) -> DataFrame:
    return M.update_manifest(read_table(spark, root, "update_notices")).drop("polled_at")


def covered_days(spark: SparkSession, root: str) -> tuple[str, str]:
    """First and last UTC day of the file slots found in the three line tables."""
    slots = None
    for table in LINE_TABLE.values():
        names = read_table(spark, root, table).select(F.substring("source_file", 1, 8).alias("d"))
        slots = names if slots is None else slots.unionByName(names)
    first, last = slots.filter(F.col("d").rlike("^[0-9]{8}$")).agg(F.min("d"), F.max("d")).first()
    return (f"{first[:4]}-{first[4:6]}-{first[6:]}", f"{last[:4]}-{last[4:6]}-{last[6:]}")


def slot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Expected files of every table for each day the stored line tables cover."""
    return M.slot_manifest(spark, *covered_days(spark, root))


def backfill_manifest(spark: SparkSession) -> DataFrame:
    return M.slot_manifest(spark, BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return M.pending_files(backfill_manifest(spark), read_table(spark, root, "file_listing"),
                           STORE_ROOT)


def slot_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return M.slot_neighbours(M.update_manifest(read_table(spark, root, "update_notices")))

