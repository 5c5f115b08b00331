"""Profiles of completed windows of N slots of all feeds, kept current as files arrive.

One stream reads the landed files of all feeds, so there is one clock: the latest slot of any feed. Each micro-batch is
cleaned and stored by the live ingest. Then the values of every view of the new files are counted, per file. A window
is complete when each feed has all its slots, or when the clock has passed the window's end by `grace_slots`; a
complete window is profiled once, and again by every batch that brings a late or longer file for it.

A window's profile is made from the stored counts of its files, added up, without reading records again. It has the
statistics of the batch profiles of the same records: `summary` (missing and distinct values, moments and quantiles),
`top_values`, `frequency_histogram`, `extreme_values`, `histogram` and `uniformity`, for all views of the feeds. All windows due
in a batch are profiled together.

Under the live folder: `<table>/value_counts` and `<table>/view_rows` by batch, `profiled_windows` by batch, and
`window_profiles/<statistics>` by window, which a later profile replaces.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas as S
from feedlens.operators import profile as P
from feedlens.operators import views as V
from feedlens.session import Scratch
from feedlens.sources.manifest import SLOT_SECONDS, slot_text
from feedlens.streaming.ingest import live_table, store_batch

STATISTICS = ("summary", "top_values", "frequency_histogram", "extreme_values", "histogram", "uniformity")
FILE = ("source_file", "slot_ts")
DONE = "window_start timestamp, batch long"


def _window_start(ts: Column, window_slots: int) -> Column:
    size = window_slots * SLOT_SECONDS
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(size)))


def table_views(table: str, records: DataFrame, carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The profiled views of one feed table's live records, keeping `carry` columns."""
    if table == "events":
        return {"events": V.events_view(records, carry)}
    if table == "mentions":
        return {"mentions": V.mentions_view(records, carry)}
    out = {"gkg_main": V.gkg_main_view(records, carry)}
    for name in V.EXPLODED:
        out[f"gkg_{name}"] = V.explode_view(records, name, carry)
    return out


def _per_view(rows: DataFrame, views: list[str], name: str) -> DataFrame:
    """One row for each view in place of one column for each."""
    return rows.select(*[c for c in rows.columns if c not in views], F.inline(F.array(*[
        F.struct(F.lit(x).alias("view"), F.col(x).alias(name)) for x in views])))


def count_annotations(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Value counts and row counts of all annotation views, per file.

    An exploded view repeats a record's main columns for each item. Their values are counted once for all views,
    as often as the record has rows in each, so that only the items themselves are exploded.
    """
    sizes = V.annotation_sizes()
    views = list(sizes)
    main = V.gkg_main_view(records.withColumns(sizes), (*FILE, *views))
    cols = [c for c in main.columns if c not in (*FILE, *views)]
    counts = [_per_view(P.column_counts(main, cols, FILE, tuple(views)), views, "freq")]
    for name in V.EXPLODED:
        items = V.explode_view(records, name, FILE).drop(*cols)
        counts.append(P.column_counts(items, [c for c in items.columns if c not in FILE], FILE).withColumn("view", F.lit(f"gkg_{name}")))
    rows = main.groupBy(*FILE).agg(*[F.sum(x).alias(x) for x in views])
    return reduce(DataFrame.unionByName, counts), _per_view(rows, views, "n_rows")


def count_batch(spark: SparkSession, table: str, batch_id: int, live_root: str) -> None:
    """Count the rows and values of every view, for each file that a batch stored."""
    base, folder = f"{live_root}/{table}", f"batch={batch_id}"
    records = live_table(spark, live_root, table).where(F.col("batch") == batch_id)
    if table == "gkg":
        counts, rows = count_annotations(records)
    else:
        (view, df), = table_views(table, records, FILE).items()
        counts = P.column_counts(df, [c for c in df.columns if c not in FILE], FILE).withColumn("view", F.lit(view))
        rows = df.groupBy(*FILE).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("view", F.lit(view))
    counts.write.mode("overwrite").parquet(f"{base}/value_counts/{folder}")
    rows.write.mode("overwrite").parquet(f"{base}/view_rows/{folder}")


def due_windows(spark: SparkSession, live_root: str, tables: list[str], batch_id: int, window_slots: int,
                grace_slots: int) -> list:
    """Starts of the windows to profile after a batch (a short list)."""
    files = reduce(DataFrame.unionByName, (live_table(spark, live_root, x, "files").select("source_file", "slot_ts", "batch")
                                           for x in tables))
    windows = files.groupBy(_window_start(F.col("slot_ts"), window_slots).alias("window_start")).agg(
        F.count_distinct("source_file").alias("files"), F.max("batch").alias("batch"), F.max("slot_ts").alias("latest"))
    clock = windows.agg(F.max("latest")).first()[0]
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit((window_slots + grace_slots) * SLOT_SECONDS))
    complete = windows.where((F.col("files") >= len(tables) * window_slots) | (F.lit(clock).cast("timestamp") >= end))
    done = spark.read.schema(DONE).parquet(f"{live_root}/profiled_windows") if batch_id else spark.createDataFrame([], DONE)
    seen = done.where(F.col("batch") < batch_id).select("window_start").distinct().withColumn("seen", F.lit(True))
    due = complete.join(seen, "window_start", "left").where((F.col("batch") == batch_id) | F.col("seen").isNull())
    return [x["window_start"] for x in due.collect()]


def _columns(spark: SparkSession, live_root: str, tables: list[str]) -> DataFrame:
    """(view, name, position, column_kind, number) of the columns of all views. Kinds are `number`, `time` and `text`."""
    rows = []
    for table in tables:
        for view, df in table_views(table, live_table(spark, live_root, table)).items():
            for k, field in enumerate(df.schema):
                kind = ("number" if isinstance(field.dataType, P.NUMERIC_TYPES) else
                        "time" if isinstance(field.dataType, T.TimestampType) else "text")
                rows.append((view, field.name, k + 1, kind, len(rows)))
    return spark.createDataFrame(rows, "view string, name string, position int, column_kind string, number int")


def profile_windows(spark: SparkSession, live_root: str, tables: list[str], windows: list, window_slots: int) -> None:
    """Profile windows from the counts of their files, and store the results in place of earlier ones."""
    start = _window_start(F.col("slot_ts"), window_slots)
    columns = _columns(spark, live_root, tables)
    # Statistics are computed per `column`, which here is the number of a column of a view in a window.
    key = (F.unix_seconds("window_start") * columns.count() + F.col("number")).alias("column")

    def merged(part: str) -> DataFrame:
        parts = (live_table(spark, live_root, x, part) for x in tables)
        return reduce(DataFrame.unionByName, parts).withColumn("window_start", start).where(F.col("window_start").isin(windows))

    with Scratch(spark, "window-profiles") as scratch:
        sizes = merged("view_rows").groupBy("window_start", "view").agg(F.sum("n_rows").alias("n_rows"))
        names = scratch.table(sizes.join(F.broadcast(columns), "view").select(key, "*"))
        values = merged("value_counts").withColumnRenamed("column", "name").join(F.broadcast(columns), ["view", "name"])
        values = scratch.table(values.groupBy(key, "column_kind", "value", "x", "whole").agg(F.sum("freq").alias("freq")))

        numbers, texts = (values.where(F.col("column_kind") == x) for x in ("number", "text"))
        distinct = scratch.table(P.distinct_of_counts(values, names))
        histogram = scratch.table(P.histogram(values.where("x IS NOT NULL")))
        totals = distinct.join(names, "column").withColumn("n_missing", F.col("n_rows") - F.col("n"))
        found = {
            "summary": (totals.select("column", "n_missing", *distinct.columns[1:])
                        .join(P.moments_of_counts(numbers, names).drop("n"), "column")
                        .join(P.quantiles_of_counts(numbers, names), "column")),
            "top_values": P.top_of_counts(texts, totals.where("column_kind = 'text'").select("column", F.col("n").alias("non_null"), "n_missing")),
            "frequency_histogram": P.frequency_histogram(texts),
            "extreme_values": P.extremes_of_counts(numbers),
            "histogram": histogram,
            "uniformity": P.uniformity_of_cells(texts.select("column", F.col("freq").alias("f")).union(histogram.select("column", "count"))),
        }
        places = names.select("column", "window_start", "view", "name", "position", "column_kind", "n_rows")

        def save(name: str) -> None:
            rows = places.join(found[name], "column").drop("column").withColumnRenamed("name", "column")
            # Folders are named by UTC text: local times repeat when clocks go back.
            (rows.withColumn("window", F.concat(F.lit("w"), slot_text("window_start"))).repartition("window")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window")
             .parquet(f"{live_root}/window_profiles/{name}"))

        with ThreadPoolExecutor(max_workers=len(STATISTICS)) as pool:
            list(pool.map(save, STATISTICS))


def profile_stream(spark: SparkSession, landing: dict[str, str], work: str, window_slots: int, grace_slots: int,
                   max_files_per_trigger: int | None = None) -> str:
    """Ingest everything landed so far and profile the windows it completes, then stop. Returns the live root.

    `landing` maps feed tables to the folders their line files land in. Calling it again with the same `work`
    goes on after the last finished batch. `max_files_per_trigger` holds for each feed.
    """
    live_root, tables = f"{work}/live", list(landing)

    def landed(table: str) -> DataFrame:
        reader = spark.readStream.schema(S.LINES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(landing[table]).withColumn("table_name", F.lit(table))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def store(table: str) -> None:
            store_batch(session, table, batch.where(F.col("table_name") == table).drop("table_name"), batch_id, live_root)
            count_batch(session, table, batch_id, live_root)

        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(store, tables))
        due = due_windows(session, live_root, tables, batch_id, window_slots, grace_slots)
        if due:
            profile_windows(session, live_root, tables, due, window_slots)
        session.createDataFrame([(x,) for x in due], "window_start timestamp").coalesce(1).write.mode("overwrite").parquet(
            f"{live_root}/profiled_windows/batch={batch_id}")

    (reduce(DataFrame.unionByName, map(landed, tables)).writeStream.foreachBatch(sink)
     .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return live_root


def read_window_profiles(spark: SparkSession, live_root: str, statistics: str = "summary") -> DataFrame:
    """One kind of statistics (of `STATISTICS`) of all windows profiled so far."""
    return spark.read.parquet(f"{live_root}/window_profiles/{statistics}").drop("window")
