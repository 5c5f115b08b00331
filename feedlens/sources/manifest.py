"""Expected feed files, announced files, and what is still missing.

- `slot_manifest`: every 15-minute slot of a date range for each table, with the file
  name and archive URL the feed publishes for it. Days have 96 slots, no night gap.
- `update_manifest`: the archives announced by saved "last update" notices, routed to
  tables by the file suffix (not by line order).
- `pending_files`: expected files that are not yet staged as cleaned files.
- `slot_neighbours`: each announced slot with its neighbours and the previous URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.parse import compact_timestamp, utc_date, utc_text
from feedlens.schemas import TABLE_STEM, TABLE_SUFFIX, TABLES
from feedlens.sources.names import file_name

# Where the feed publishes its archives.
DEFAULT_FEED_URL = "http://feed.example/v2/"
SLOT_SECONDS = 15 * 60


def slot_interval() -> Column:
    return F.expr("INTERVAL 15 MINUTES")


ANNOUNCED_RE = r"^([0-9]{14})\.(export\.CSV|mentions\.CSV|gkg\.csv)\.zip\z"


def _table_of_suffix(suffix: Column) -> Column:
    out = None
    for table, sfx in TABLE_SUFFIX.items():
        out = F.when(suffix == sfx, table) if out is None else out.when(suffix == sfx, table)
    return out


def _suffix_of_table(table: Column) -> Column:
    out = None
    for name, sfx in TABLE_SUFFIX.items():
        out = F.when(table == name, sfx) if out is None else out.when(table == name, sfx)
    return out


def slot_text(ts: Column | str) -> Column:
    return utc_text(ts, "yyyyMMddHHmmss")


def feed_file(slot_ts: Column, table: Column) -> Column:
    """Name of the feed file of a table and slot."""
    return F.concat(slot_text(slot_ts), F.lit("."), _suffix_of_table(table))


def archive_url(slot_ts: Column, table: Column, base_url: str = DEFAULT_FEED_URL) -> Column:
    return F.concat(F.lit(base_url), feed_file(slot_ts, table), F.lit(".zip"))


def slot_manifest(spark: SparkSession, first_day: str, last_day: str,
                  tables: list[str] = TABLES, base_url: str = DEFAULT_FEED_URL) -> DataFrame:
    """One row per table and expected slot from `first_day` to `last_day` (UTC, inclusive)."""
    def midnight_utc(day: str, hour: int, minute: int) -> Column:
        d = F.to_date(F.lit(day))
        return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour),
                                F.lit(minute), F.lit(0), F.lit("UTC"))

    slots = spark.range(1).select(F.explode(F.sequence(
        midnight_utc(first_day, 0, 0), midnight_utc(last_day, 23, 45), slot_interval())).alias("slot_ts"))
    table = F.col("table_name")
    every_table = slots.select("slot_ts", F.explode(
        F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    return every_table.select(
        "table_name", "slot_ts",
        feed_file(F.col("slot_ts"), table).alias("file_name"),
        archive_url(F.col("slot_ts"), table, base_url).alias("url"),
        utc_date("slot_ts").alias("slot_date"),
    )


def notice_lines(notices: DataFrame) -> DataFrame:
    """One row per non-empty line of each notice, trimmed, with its space-separated tokens."""
    lines = notices.select("notice_id", "polled_at",
                           F.explode(F.split("body", "\r?\n", -1)).alias("text"))
    trimmed = F.regexp_replace("text", r"^\s+|\s+$", "")
    return (lines.select("notice_id", "polled_at", trimmed.alias("text"))
            .filter(F.col("text") != "")
            .withColumn("tokens", F.split("text", " ", -1)))


def update_manifest(notices: DataFrame) -> DataFrame:
    """Announced archives: `notice_id, table_name, slot_ts, url, size, md5` (+ `polled_at`).

    A line is routed by its URL's file name; lines that name no feed archive are dropped,
    so a notice missing a line simply yields fewer rows.
    """
    lines = notice_lines(notices)
    url = F.element_at("tokens", -1)
    name = file_name(url)
    routed = lines.select(
        "notice_id", "polled_at", url.alias("url"), name.alias("name"),
        F.get(F.col("tokens"), F.lit(0)).alias("size_text"),
        F.get(F.col("tokens"), F.lit(1)).alias("md5"),
    ).filter(F.col("name").rlike(ANNOUNCED_RE))
    return routed.select(
        "notice_id",
        _table_of_suffix(F.regexp_extract("name", ANNOUNCED_RE, 2)).alias("table_name"),
        compact_timestamp(F.regexp_extract("name", ANNOUNCED_RE, 1)).alias("slot_ts"),
        "url",
        F.when(F.col("size_text").rlike(r"^[0-9]+$"), F.col("size_text").try_cast("bigint"))
        .alias("size"),
        "md5", "polled_at",
    ).filter(F.col("slot_ts").isNotNull())


def staged_path(table: Column, slot_ts: Column, store_root: str) -> Column:
    """Where the cleaned (staged) file of a table and slot is stored."""
    stem = None
    for name, value in TABLE_STEM.items():
        stem = F.when(table == name, value) if stem is None else stem.when(table == name, value)
    return F.concat(F.lit(store_root.rstrip("/") + "/batch/clean/"), table, F.lit("/"),
                    slot_text(slot_ts), F.lit("."), stem, F.lit(".json"))


def pending_files(manifest: DataFrame, listing: DataFrame, store_root: str) -> DataFrame:
    """Expected table slots whose staged file is not in the listing (exact path match)."""
    expected = manifest.select(
        "table_name", "slot_ts", "file_name",
        staged_path(F.col("table_name"), F.col("slot_ts"), store_root).alias("path"))
    return expected.join(listing.select("path"), "path", "left_anti").select(
        "table_name", "slot_ts", "file_name")


def slot_neighbours(announced: DataFrame, base_url: str = DEFAULT_FEED_URL) -> DataFrame:
    """Each distinct announced table slot with its previous and next slot.

    `prev_announced` comes from a left semi-check against the same distinct slots,
    joined on `(table_name, slot)` — an equi-join, so no window spans a table.
    """
    slots = announced.select("table_name", "slot_ts").filter(
        F.col("slot_ts").isNotNull()).distinct()
    prev = slots.select("table_name", F.col("slot_ts").alias("prev_slot"),
                        F.lit(True).alias("prev_announced"))
    return (
        slots.withColumn("prev_slot", F.col("slot_ts") - slot_interval())
        .withColumn("next_slot", F.col("slot_ts") + slot_interval())
        .join(prev, ["table_name", "prev_slot"], "left")
        .select("table_name", "slot_ts", "prev_slot", "next_slot",
                archive_url(F.col("prev_slot"), F.col("table_name"), base_url).alias("prev_url"),
                F.coalesce("prev_announced", F.lit(False)).alias("prev_announced"))
    )
