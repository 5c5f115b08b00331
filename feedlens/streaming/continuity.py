"""Order checks on announced slots: first, next, repeat, gap or late, and carry on.

Notices are read in poll order. For each table the state is one value, the latest
slot announced so far, so a stream keeps a few bytes per table however long it runs.
The batch form computes the same statuses with a running max per table; the stream
form keeps the running max in `applyInPandasWithState` and survives restarts through
its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.sources.manifest import SLOT_SECONDS

OUTPUT_SCHEMA = ("notice_id long, table_name string, slot_ts timestamp, status string, "
                 "missing_slots int")
STATE_SCHEMA = "latest long"


def _status(slot: Column, latest: Column) -> Column:
    step = F.unix_seconds(slot) - F.unix_seconds(latest)
    return (F.when(latest.isNull(), "first").when(step == 0, "repeat")
            .when(step == SLOT_SECONDS, "next").when(step > SLOT_SECONDS, "gap")
            .otherwise("late"))


def _missing(slot: Column, latest: Column) -> Column:
    step = F.unix_seconds(slot) - F.unix_seconds(latest)
    return F.when(step > SLOT_SECONDS, (step / SLOT_SECONDS - 1).cast("int")).otherwise(0)


def announced_slots(manifest: DataFrame) -> DataFrame:
    """One row per notice and table: the slot it announces, with the poll time."""
    return (manifest.filter(F.col("slot_ts").isNotNull())
            .groupBy("notice_id", "table_name")
            .agg(F.max("slot_ts").alias("slot_ts"), F.first("polled_at").alias("polled_at")))


def continuity_batch(manifest: DataFrame) -> DataFrame:
    """Statuses for all notices at once: a running max of earlier slots per table.

    A notice feed has one notice per 15 minutes (about 35,000 a year), so the three
    per-table window partitions stay small.
    """
    rows = announced_slots(manifest)
    earlier = (Window.partitionBy("table_name").orderBy("polled_at", "notice_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    latest = F.max("slot_ts").over(earlier)
    return rows.select("notice_id", "table_name", "slot_ts",
                       _status(F.col("slot_ts"), latest).alias("status"),
                       _missing(F.col("slot_ts"), latest).alias("missing_slots"))


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
    """Statuses for one table's notices in this micro-batch, in poll order."""
    (table,) = key
    latest = state.get[0] if state.exists else None
    frames = list(batches)
    rows = pd.concat(frames).sort_values(["polled_at", "notice_id"], kind="stable")
    out = []
    step = SLOT_SECONDS * 1_000_000
    for notice_id, slot in zip(rows["notice_id"], rows["slot_us"]):
        if latest is None:
            status, missing = "first", 0
        elif slot == latest:
            status, missing = "repeat", 0
        elif slot == latest + step:
            status, missing = "next", 0
        elif slot > latest:
            status, missing = "gap", int((slot - latest) // step - 1)
        else:
            status, missing = "late", 0
        out.append((int(notice_id), table, int(slot), status, missing))
        latest = slot if latest is None else max(latest, slot)
    state.update((int(latest),))
    frame = pd.DataFrame(out, columns=["notice_id", "table_name", "slot_us", "status",
                                       "missing_slots"])
    frame["slot_ts"] = pd.to_datetime(frame["slot_us"], unit="us", utc=True)
    yield frame[["notice_id", "table_name", "slot_ts", "status", "missing_slots"]]


def continuity_stream(manifest_stream: DataFrame) -> DataFrame:
    """Streaming statuses keyed by table, with the latest slot kept as state."""
    rows = manifest_stream.filter(F.col("slot_ts").isNotNull()).select(
        "notice_id", "table_name", "polled_at",
        F.unix_micros("slot_ts").alias("slot_us"))
    return rows.groupBy("table_name").applyInPandasWithState(
        _advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


NOTICE_SCHEMA = "notice_id long, polled_at timestamp, body string"


def run_continuity(spark, landing: str, work: str, max_files_per_trigger: int | None = 1):
    """Run the continuity stream over landed notice files until caught up.

    Notice files are taken in arrival order (one per trigger by default, all at once
    with `None`); within a micro-batch notices are ordered by poll time. The statuses
    are appended to `<work>/statuses` and progress is kept in `<work>/checkpoint`, so
    running again with the same `work` after more notices land continues from the
    stored state.
    """
    from feedlens.sources.manifest import update_manifest

    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    query = (continuity_stream(update_manifest(stream)).writeStream
             .format("parquet").outputMode("append")
             .option("path", f"{work}/statuses")
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{work}/statuses")
