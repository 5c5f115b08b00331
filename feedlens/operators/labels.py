"""Readable labels for small enumerated codes, and the parts of an annotation id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.parse import compact_timestamp

# Event quad classes.
QUAD_CLASS_LABELS = {1: "Verbal Cooperation", 2: "Material Cooperation",
                     3: "Verbal Conflict", 4: "Material Conflict"}

# Place resolution of a geographic match.
GEO_TYPE_LABELS = {1: "COUNTRY", 2: "USSTATE", 3: "USCITY", 4: "WORLDCITY", 5: "WORLDSTATE"}

# Source collection of a mention; web and non-textual sources carry a URL identifier.
MENTION_TYPE_LABELS = {"1": "WEB", "2": "CITATIONONLY", "3": "CORE", "4": "DTIC",
                       "5": "JSTOR", "6": "NONTEXTUALSOURCE"}
URL_MENTION_TYPES = ["1", "6"]

GKG_ID_RE = r"^([0-9]{14})-(T?)([0-9]+)\z"


def _lookup(c: Column, labels: dict) -> Column:
    """Exact-match label of a small closed code set; other values give null."""
    out = None
    for key, label in labels.items():
        out = (F.when(c == F.lit(key), F.lit(label)) if out is None
               else out.when(c == F.lit(key), F.lit(label)))
    return out


def label_event_classes(events: DataFrame) -> DataFrame:
    return events.select(
        "source_file", "line_no",
        _lookup(F.col("QuadClass"), QUAD_CLASS_LABELS).alias("QuadClass_label"),
        *[_lookup(F.col(f"{p}_Type"), GEO_TYPE_LABELS).alias(f"{p}_Type_label")
          for p in ("Actor1Geo", "Actor2Geo", "ActionGeo")])


def label_mention_types(mentions: DataFrame) -> DataFrame:
    t = F.col("MentionType")
    return mentions.select(
        "source_file", "line_no", "MentionType",
        _lookup(t, MENTION_TYPE_LABELS).alias("MentionType_label"),
        F.when(t.isin(URL_MENTION_TYPES), F.lit(True))
        .when(t.isin(list(MENTION_TYPE_LABELS)), F.lit(False)).alias("identifier_is_url"))


def gkg_id_parts(gkg: DataFrame) -> DataFrame:
    """Slot time, sequence number and translated flag from `<slot>-[T]<n>` ids."""
    gid = F.col("GKGRECORDID")
    well_formed = F.coalesce(gid.rlike(GKG_ID_RE), F.lit(False))
    return gkg.select(
        "source_file", "line_no", "GKGRECORDID",
        F.when(well_formed, compact_timestamp(F.regexp_extract(gid, GKG_ID_RE, 1)))
        .alias("id_slot_ts"),
        F.when(well_formed, F.regexp_extract(gid, GKG_ID_RE, 3).try_cast("bigint"))
        .alias("sequence"),
        F.when(well_formed, F.regexp_extract(gid, GKG_ID_RE, 2) == "T").alias("translated"))
