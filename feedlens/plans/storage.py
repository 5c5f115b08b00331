"""Staging and storage jobs: JSON staging round trip, day-partitioned store and scans.

Each job writes under a fresh folder in the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens import schemas as S
from feedlens.plans import feed
from feedlens.session import work_dir
from feedlens.sources import staging, store

MENTION_SCHEMA = T.StructType(
    [T.StructField(name, S.SPARK_TYPES[kind]) for name, kind in S.MENTION_KEPT]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
       T.StructField("slot_ts", T.TimestampType())])

SCAN_COLUMNS = ["source_file", "line_no", "GLOBALEVENTID", "MentionTimeDate", "Confidence",
                "MentionIdentifier"]


def json_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage cleaned mentions as JSON (one file per source file) and load them back."""
    path = f"{work_dir(spark, 'staged-mentions')}/mentions"
    staging.write_staged_json(feed.ingest_mentions(spark, root), path)
    # `source_file` comes back from the staged file's folder name.
    loaded = staging.read_staged_json(spark, path, MENTION_SCHEMA)
    return loaded.select(*[f.name for f in MENTION_SCHEMA.fields])


def table_store(spark: SparkSession, root: str) -> DataFrame:
    """Load cleaned events by slot day twice; the stored table has each row once."""
    path = f"{work_dir(spark, 'stored-events')}/events"
    events = store.with_slot_date(feed.ingest_events(spark, root))
    store.store_days(events, path)
    store.store_days(events, path)
    return store.scan(spark, path).select(*S.EVENT_VIEW_COLUMNS, *S.LINEAGE, "slot_date")


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Store cleaned mentions, then read back only the columns profiling needs."""
    path = f"{work_dir(spark, 'stored-mentions')}/mentions"
    store.store_days(feed.ingest_mentions(spark, root), path)
    return store.scan(spark, path, SCAN_COLUMNS)
