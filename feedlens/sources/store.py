"""The stored tables: Parquet partitioned by slot day, loaded idempotently.

Loads overwrite whole `slot_date` partitions with dynamic partition overwrite, so
reloading a day replaces it, days not in the load stay as they were, and a second load
of the same days adds nothing. Readers select only the columns they need, so the
Parquet scan reads only those.

`replace_files` loads single feed files: it takes their rows out of the days they are in and puts
the new ones there, so a file that grew or was mended replaces what was stored of it before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlens.functions.parse import utc_date
from feedlens.session import Scratch


def with_slot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("slot_date", utc_date("slot_ts"))


def store_days(df: DataFrame, path: str) -> None:
    """Replace the `slot_date` partitions present in `df`; leave the others untouched.

    Rows are rebalanced by day before writing: adaptive execution clusters each day
    into few files, splits a day too large for one task, and merges small ones, so
    neither a hot day nor a quiet one becomes a problem.
    """
    rows = df if "slot_date" in df.columns else with_slot_date(df)
    (rows.hint("rebalance", "slot_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot_date").parquet(path))


def replace_files(rows: DataFrame, files: DataFrame, path: str, scratch: Scratch) -> None:
    """Store `rows` in place of all that is stored of `files` (source_file, slot_date), to which they belong.

    Only the days of `files` are read and rewritten. Running it again changes nothing.
    """
    spark = rows.sparkSession
    try:
        stored = spark.read.schema(rows.schema).parquet(path)
    except AnalysisException:
        store_days(rows, path)
        return
    days = [x["slot_date"] for x in files.select("slot_date").distinct().collect()]
    stored = stored.where(F.col("slot_date").isin(days))
    merged = scratch.table(stored.join(files.select("source_file"), "source_file", "left_anti").unionByName(rows))
    left = merged.select("slot_date").distinct()
    emptied = stored.select("slot_date").distinct().join(left, "slot_date", "left_anti").collect()
    store_days(merged, path)
    # The write above leaves days alone that have no row any more.
    for day in emptied:
        merged.drop("slot_date").limit(0).write.mode("overwrite").parquet(f"{path}/slot_date={day['slot_date']}")


def append_files(rows: DataFrame, files: DataFrame, path: str, scratch: Scratch) -> None:
    """Like `replace_files`, but add the rows of files that aren't stored yet beside what is there, so that the
    days' other rows are neither moved nor hidden from readers."""
    spark = rows.sparkSession
    days = [x["slot_date"] for x in files.select("slot_date").distinct().collect()]
    stored = scan(spark, path, schema=rows.schema).where(F.col("slot_date").isin(days)).select("source_file")
    if stored.join(files, "source_file", "left_semi").isEmpty():
        rows.hint("rebalance", "slot_date").write.mode("append").partitionBy("slot_date").parquet(path)
    else:
        replace_files(rows, files, path, scratch)


def scan(spark: SparkSession, path: str, columns: list[str] | None = None,
         days: tuple[str, str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table: only `columns`, and only the `days` (first, last) asked for.

    With `schema`, a table that has no rows yet (no data files) reads as empty.
    """
    if schema is None:
        df = spark.read.parquet(path)
    else:
        try:
            df = spark.read.schema(schema).parquet(path)
        except AnalysisException:
            df = spark.createDataFrame([], schema)
    if days is not None:
        df = df.filter(F.col("slot_date").between(F.to_date(F.lit(days[0])),
                                                  F.to_date(F.lit(days[1]))))
    return df.select(*columns) if columns else df
