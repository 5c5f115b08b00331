"""Following the live feed from its update notices.

Polled notices are the stream. Each micro-batch takes the archives that its notices announce and, for each, the
table's archive of the slot before, so a slot whose notice was missed is caught up. They are unpacked, cleaned and
added to one live table per feed by the archive backfill, whose ledger keeps each archive from being stored twice. A batch
that runs again after a failure, repeated notices and late ones therefore change nothing.

Archives that were missing or damaged are tried again with every batch for a while (`RETRY_DAYS`); a backfill of
their days picks up those that come even later. A batch reads only the days that it looks for.

Under the store's root, `wanted/batch=<id>` lists what each batch asked for.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.parse import utc_date
from feedlens.plans.archive_backfill import archive_report, ledger, load_archives
from feedlens.schemas import TABLE_SUFFIX, TABLES
from feedlens.sources import store
from feedlens.sources.manifest import feed_file, slot_interval, update_manifest

NOTICE = "notice_id long, polled_at timestamp, body string"
RETRY_DAYS = 2


def wanted_archives(notices: DataFrame) -> DataFrame:
    """(table_name, slot_ts, announced): every announced archive and the one of the slot before it, each once."""
    slots = update_manifest(notices).select("table_name", F.explode(F.array(
        F.struct("slot_ts", F.lit(True).alias("announced")),
        F.struct((F.col("slot_ts") - slot_interval()).alias("slot_ts"), F.lit(False).alias("announced")))).alias("slot"))
    return slots.groupBy("table_name", "slot.slot_ts").agg(F.bool_or("slot.announced").alias("announced"))


def follow_notices(notices: DataFrame, batch_id: int, archives: str, store_root: str, retry_days: int = RETRY_DAYS) -> None:
    """Load what one batch of notices asks for, and what earlier ones of the last days still lack."""
    spark = notices.sparkSession
    path = f"{store_root}/wanted/batch={batch_id}"
    wanted_archives(notices).write.mode("overwrite").parquet(path)
    wanted = spark.read.schema("table_name string, slot_ts timestamp, announced boolean").parquet(path).select(
        "table_name", feed_file(F.col("slot_ts"), F.col("table_name")).alias("source_file"), "slot_ts",
        utc_date("slot_ts").alias("slot_date"))
    days = {x["slot_date"] for x in wanted.select("slot_date").distinct().collect()}
    if not days:
        return
    retried = {max(days) - timedelta(days=k) for k in range(retry_days)}
    pattern = "{" + ",".join(sorted(f"{x:%Y%m%d}" for x in days | retried)) + "}*"

    def load(table: str) -> None:
        asked = wanted.where(F.col("table_name") == table).drop("table_name")
        lacking = ledger(spark, store_root, table).where(F.col("slot_date").isin(list(retried)) & (F.col("status") != "stored"))
        load_archives(spark, archives, store_root, table, asked.unionByName(lacking.select(*asked.columns)).distinct(),
                      f"{pattern}.{TABLE_SUFFIX[table]}.zip", store.append_files)

    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        list(pool.map(load, TABLES))


def follow_feed(spark: SparkSession, notices: str, archives: str, work: str, max_files_per_trigger: int | None = None) -> str:
    """Follow all notices landed in the folder `notices` so far, then stop. Returns the root of the live tables.

    Calling it again with the same `work` goes on after the last finished batch.
    """
    reader = spark.readStream.schema(NOTICE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store_root = f"{work}/live"
    (reader.parquet(notices).writeStream
     .foreachBatch(lambda batch, batch_id: follow_notices(batch, batch_id, archives, store_root))
     .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return store_root


def followed_archives(spark: SparkSession, store_root: str) -> DataFrame:
    """One row per archive that any notice asked for: whether it was announced, its status, and the accepted and rejected
    records of its file."""
    wanted = spark.read.parquet(f"{store_root}/wanted").groupBy("table_name", "slot_ts").agg(F.bool_or("announced").alias("announced"))
    return archive_report(spark, store_root, wanted)
