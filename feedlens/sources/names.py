"""Feed file names: which table, slot and kind a stored file holds.

A feed file is named `<yyyyMMddHHmmss>.<suffix>` after its 15-minute slot. Raw files
end in `export.CSV`, `mentions.CSV` or `gkg.csv`, archives add `.zip`, and staged
(cleaned) files end in `export.json`, `mentions.json` or `gkg.json`. Matching is exact
and case-sensitive; anything else is an unrecognised file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.parse import col, compact_timestamp

RAW_OR_ZIP_RE = r"^([0-9]{14})\.(export\.CSV|mentions\.CSV|gkg\.csv)(\.zip)?\z"
STAGED_RE = r"^([0-9]{14})\.(export|mentions|gkg)\.json\z"

# File stem of each table, as it appears in file names.
STEM_TABLE = {"export": "events", "mentions": "mentions", "gkg": "gkg"}


def file_name(path: Column | str) -> Column:
    """Text after the last `/`."""
    return F.substring_index(col(path), "/", -1)


def _table_of_stem(stem: Column) -> Column:
    out = None
    for key, table in STEM_TABLE.items():
        out = F.when(stem == key, table) if out is None else out.when(stem == key, table)
    return out


def classify_name(name: Column | str) -> Column:
    """Struct of `table_name`, `slot_ts`, `kind`, `recognised` for a file name."""
    name = col(name)
    raw = name.rlike(RAW_OR_ZIP_RE)
    staged = name.rlike(STAGED_RE)
    digits = F.substring(name, 1, 14)
    slot = compact_timestamp(digits)
    stem = F.substring_index(F.substring(name, 16, 1 << 20), ".", 1)
    recognised = F.coalesce((raw | staged) & slot.isNotNull(), F.lit(False))
    kind = (F.when(raw & name.endswith(".zip"), "zip").when(raw, "raw")
            .when(staged, "staged"))
    return F.struct(
        F.when(recognised, _table_of_stem(stem)).alias("table_name"),
        F.when(recognised, slot).alias("slot_ts"),
        F.when(recognised, kind).alias("kind"),
        recognised.alias("recognised"),
    )


def route_by_filename(listing: DataFrame) -> DataFrame:
    """Every listed path with its file name, table, slot, kind and whether it is a feed file."""
    named = listing.select("path", file_name("path").alias("file_name"))
    return named.select("path", "file_name", classify_name("file_name").alias("c")).select(
        "path", "file_name", "c.table_name", "c.slot_ts", "c.kind", "c.recognised")


def storage_zone(path: Column | str) -> Column:
    """The folders after the top one, at most two, joined by `/` (e.g. `batch/raw`)."""
    parts = F.split(col(path), "/", -1)
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    folders = F.filter(folders, lambda x: x != "")
    return F.array_join(F.slice(folders, 2, 2), "/")


def file_inventory(listing: DataFrame) -> DataFrame:
    """Files and bytes per storage zone and table; unrecognised names form a null table."""
    routed = listing.select(
        storage_zone("path").alias("zone"),
        classify_name(file_name("path"))["table_name"].alias("table_name"),
        "length")
    return routed.groupBy("zone", "table_name").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("bigint").alias("total_bytes"))
