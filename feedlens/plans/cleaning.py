"""Cleaning jobs: parse one feed table's raw lines, store accepted rows by slot day and
quarantine the rest, then return the stored rows.

Records are written as they are parsed, and the few rejects by a second, filtered scan, so no
raw text is kept in between. Stored rows and rejects are partitioned by `slot_date` and
loaded like the store: the days present are replaced, other days are left as they are.
Rejects keep `source_file`, `line_no`, the reason and the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens import schemas as S
from feedlens.functions.parse import slot_from_file_name, utc_date
from feedlens.operators import ingest as I
from feedlens.session import work_dir
from feedlens.sources import store
from feedlens.sources.tables import read_table


def clean_and_store(spark: SparkSession, root: str, table: str, dest: str) -> DataFrame:
    """Store `table`'s accepted rows under `<dest>/records` and rejects under `<dest>/rejects`."""
    lines = read_table(spark, root, S.LINE_TABLE[table])
    accepted, rejected = I.clean_table(table, lines)
    records = store.with_slot_date(accepted)
    store.store_days(records, f"{dest}/records")
    rejects = rejected.withColumn("slot_date", utc_date(slot_from_file_name("source_file")))
    store.store_days(rejects, f"{dest}/rejects")
    return store.scan(spark, f"{dest}/records", schema=records.schema).drop("slot_date")


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    return clean_and_store(spark, root, "events", work_dir(spark, "clean-events"))


def ingest_mentions(spark: SparkSession, root: str) -> DataFrame:
    return clean_and_store(spark, root, "mentions", work_dir(spark, "clean-mentions"))


def ingest_gkg(spark: SparkSession, root: str) -> DataFrame:
    return clean_and_store(spark, root, "gkg", work_dir(spark, "clean-gkg"))
