"""Live ingest: clean feed files as they land and append them to live tables.

Each feed table is a file stream of landed line files (`source_file, line_no, line`,
whole feed files per landed file). Every micro-batch runs the same cleaning as the
batch jobs (`feedlens.operators.ingest`, split-record repair included) and writes,
under `<live>/<table>/`:

- `records/batch=<id>/`: accepted rows, with `slot_date`;
- `rejects/batch=<id>/`: quarantined lines or records with their reason;
- `lines/batch=<id>/`: all raw lines so far of the feed files that the batch added to;
- `files/batch=<id>/`: the ledger, one row per feed file stored by that batch.

A feed file may land in several parts. Lines are known by file and `line_no`: when a file
gains lines, all its lines so far are cleaned again, since a record can be broken across
two parts, and the new version replaces the file's earlier rows. Readers therefore take
each file's rows from the last batch that stored it (`live_table`). Parts that bring
nothing new change nothing.

Exactly once: a micro-batch that is replayed after a failure overwrites its own
`batch=<id>` folders and looks at earlier batches only, and the stream's checkpoint records
which landed files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlens import schemas as S
from feedlens.functions.parse import slot_from_file_name, utc_date
from feedlens.operators import ingest as I
from feedlens.sources.manifest import slot_text


LINE_VERSIONS = T.StructType([*S.LINES_SCHEMA.fields, T.StructField("batch", T.LongType()),
                              T.StructField("slot_day", T.StringType())])
LEDGER = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("slot_ts", T.TimestampType()),
                       T.StructField("accepted", T.LongType()), T.StructField("rejected", T.LongType()),
                       T.StructField("batch", T.LongType())])


def _grown_files(spark: SparkSession, table_root: str, lines: DataFrame, batch_id: int) -> DataFrame:
    """All lines so far of the feed files to which `lines` adds any.

    Most files land whole in one batch. Earlier lines are read only if the ledger knows a file of the
    batch, and only for the slot days of such files.
    """
    lines = lines.select("source_file", "line_no", "line",
                         F.substring("source_file", 1, 8).alias("slot_day"))
    try:
        ledger = spark.read.schema(LEDGER).parquet(f"{table_root}/files")
    except AnalysisException:
        return lines
    known = (lines.select("source_file", "slot_day").distinct()
             .join(ledger.filter(F.col("batch") < batch_id), "source_file", "left_semi"))
    days = [r["slot_day"] for r in known.select("slot_day").distinct().collect()]
    if not days:
        return lines
    stored = spark.read.schema(LINE_VERSIONS).parquet(f"{table_root}/lines")
    earlier = stored.filter(F.col("slot_day").isin(days) & (F.col("batch") < batch_id)).drop("batch")
    grown = lines.join(earlier, ["source_file", "line_no"], "left_anti").select("source_file").distinct()
    return (lines.unionByName(earlier).join(grown, "source_file", "left_semi")
            .dropDuplicates(["source_file", "line_no"]))


def store_batch(spark: SparkSession, table: str, lines: DataFrame, batch_id: int,
                live_root: str, start_slot: str | None = None) -> None:
    """Clean one micro-batch of landed lines and write its live-table folders."""
    table_root = f"{live_root}/{table}"
    if start_slot is not None:
        # 14-digit UTC slot text compares in time order.
        lines = lines.filter(F.substring("source_file", 1, 14) >= F.lit(start_slot))
    folder = f"batch={batch_id}"
    (_grown_files(spark, table_root, lines, batch_id)
     .write.mode("overwrite").partitionBy("slot_day").parquet(f"{table_root}/lines/{folder}"))
    lines = spark.read.schema(S.LINES_SCHEMA).parquet(f"{table_root}/lines/{folder}")
    accepted, rejected = I.clean_table(table, lines)
    (accepted.withColumn("slot_date", utc_date("slot_ts"))
     .write.mode("overwrite").partitionBy("slot_date").parquet(f"{table_root}/records/{folder}"))
    rejected.write.mode("overwrite").parquet(f"{table_root}/rejects/{folder}")

    def files_of(part: str, accepted: bool) -> DataFrame:
        return (spark.read.schema("source_file string").parquet(f"{table_root}/{part}/{folder}")
                .select("source_file", F.lit(accepted).alias("accepted")))

    per_file = (
        files_of("records", True).unionByName(files_of("rejects", False))
        .groupBy("source_file").agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
        .select("source_file", slot_from_file_name("source_file").alias("slot_ts"), "accepted", "rejected"))
    per_file.coalesce(1).write.mode("overwrite").parquet(f"{table_root}/files/{folder}")


def start_live_ingest(spark: SparkSession, landing: dict[str, str], live_root: str,
                      checkpoint_root: str, start_slot: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      after_batch=None):
    """Start one checkpointed stream per table; return the running queries.

    `landing` maps a table name to the folder its line files land in.
    `start_slot` (`yyyyMMddHHmmss`, UTC) keeps only files of that slot or later.
    `after_batch` is a hook `(spark, table, batch_id, live_root)`, or a list of them,
    run after each stored batch.
    """
    hooks = after_batch if isinstance(after_batch, (list, tuple)) else (
        [after_batch] if after_batch else [])
    queries = []
    for table, folder in landing.items():
        reader = spark.readStream.schema(S.LINES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(folder)

        def sink(batch: DataFrame, batch_id: int, table: str = table) -> None:
            store_batch(batch.sparkSession, table, batch, batch_id, live_root, start_slot)
            for hook in hooks:
                hook(batch.sparkSession, table, batch_id, live_root)

        writer = (stream.writeStream.foreachBatch(sink)
                  .option("checkpointLocation", f"{checkpoint_root}/{table}")
                  .queryName(f"live_{table}_{abs(hash(live_root)) % 10**8}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def run_live_ingest(spark: SparkSession, landing: dict[str, str], work: str,
                    start_slot: str | None = None,
                    max_files_per_trigger: int | None = None, after_batch=None) -> str:
    """Ingest everything landed so far (`availableNow`), then stop. Returns the live root.

    Calling it again with the same `work` resumes from the checkpoints: files already
    consumed are not read again, and newly landed files are added.
    """
    live_root = f"{work}/live"
    for query in start_live_ingest(spark, landing, live_root, f"{work}/checkpoints",
                                   start_slot, max_files_per_trigger,
                                   after_batch=after_batch):
        query.awaitTermination()
    return live_root


def live_table(spark: SparkSession, live_root: str, table: str, part: str = "records"):
    """Read one live table (`records`, `rejects` or `files`) of one feed: of each feed file,
    the rows of the last batch that stored it."""
    ledger = spark.read.schema(LEDGER).parquet(f"{live_root}/{table}/files")
    if part == "files":
        # One row per file and batch, so the last one is found without a join.
        last = F.max(F.struct("batch", "slot_ts", "accepted", "rejected")).alias("last")
        return ledger.groupBy("source_file").agg(last).select("source_file", "last.*")
    latest = ledger.groupBy("source_file").agg(F.max("batch").alias("batch"))
    return (spark.read.parquet(f"{live_root}/{table}/{part}")
            .join(latest, ["source_file", "batch"], "left_semi"))


def records_per_slot(spark: SparkSession, live_root: str, tables=S.TABLES) -> DataFrame:
    """Accepted records per table and file slot, read from the live tables."""
    out = None
    for table in tables:
        try:
            rows = live_table(spark, live_root, table).select("slot_ts")
        except AnalysisException:
            continue
        counts = rows.groupBy("slot_ts").agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(table).alias("table_name"), "slot_ts", "records")
        out = counts if out is None else out.unionByName(counts)
    return out


def _utc_hour(ts: str):
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def _hours_of(ledger: DataFrame) -> DataFrame:
    """Records, files and last batch per hour of a ledger that has one row per file."""
    has_records = F.col("accepted") > 0
    return (ledger.groupBy(_utc_hour("slot_ts").alias("window_start"))
            .agg(F.sum("accepted").alias("records"), F.count_if(has_records).alias("files"), F.max("batch").alias("last_batch"))
            .filter(F.col("files") > 0))


def update_hourly_counts(spark: SparkSession, table: str, batch_id: int,
                         live_root: str) -> None:
    """After-batch hook: recount the hours this batch added files to.

    Only those hours are rewritten (dynamic partition overwrite of `window_start`), from
    the ledger of every batch so far, so late or repeated files and replays of a batch
    leave the counts right.
    """
    counts = _hours_of(live_table(spark, live_root, table, "files")).filter(
        (F.col("last_batch") == batch_id) & F.col("window_start").isNotNull())
    # Folders are named by UTC text: local times repeat when clocks go back.
    (counts.select("window_start", "records", "files", F.col("last_batch").alias("updated_by_batch"),
                   F.concat(F.lit("h"), slot_text("window_start")).alias("hour"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour")
     .parquet(f"{live_root}/{table}/hourly"))


def live_hourly_counts(spark: SparkSession, live_root: str, tables=S.TABLES) -> DataFrame:
    """The hourly counts kept by `update_hourly_counts`, for every table."""
    out = None
    for table in tables:
        try:
            hours = spark.read.parquet(f"{live_root}/{table}/hourly")
        except AnalysisException:
            continue
        hours = hours.select(F.lit(table).alias("table_name"), "window_start", "records",
                             "files")
        out = hours if out is None else out.unionByName(hours)
    return out


def hourly_counts(spark: SparkSession, live_root: str, tables=S.TABLES) -> DataFrame:
    """Accepted records and files per table and UTC hour of the file slot.

    Recomputed from the per-file ledgers, which hold one row per stored feed file.
    """
    out = None
    for table in tables:
        try:
            ledger = live_table(spark, live_root, table, "files")
        except AnalysisException:
            continue
        hours = _hours_of(ledger).select(F.lit(table).alias("table_name"), "window_start",
                                         "records", "files")
        out = hours if out is None else out.unionByName(hours)
    return out
