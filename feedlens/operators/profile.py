"""Exploratory profile statistics for any flat DataFrame.

Every function takes a DataFrame and the columns to profile and returns a small, long
table keyed by `column`. The number of passes over the data does not grow with the
number of columns:

- counts and null counts: one `agg` over all columns;
- moments, ranges and correlations: one unpivot to `(column, x)` (or one row per
  column pair) and one grouped aggregate, combined map-side before the shuffle;
- the value-count table (`column_counts`): one unpivot + `groupBy(column, value)`, which feeds
  distinct counts, top values, extremes, moments, quantiles, histograms and uniformity. A caller that
  wants several of these counts once and passes `counts`. Counts of parts of the data add up to
  those of the whole;
- histograms and grids: one more pass, with per-column bin bounds broadcast (one row
  per column, so the broadcast is bounded by the number of columns).

Only bounded summaries (a few rows per column) are ever brought together; order
statistics use the bucketed helpers in `feedlens.operators.ranks`.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.parse import utc_text
from feedlens.operators.joins import bounded_broadcast
from feedlens.operators.ranks import cumulative_counts, select_quantiles, top_k, values_at_positions
from feedlens.session import Scratch

MAX_BINS = 40
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
QUANTILE_NAMES = ["q05", "q25", "q50", "q75", "q95"]
URL_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+(/[^?#\s]*)?(\?[^#\s]*)?(#\S*)?\z"
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                 T.ByteType, T.DecimalType)


# ---------------------------------------------------------------- column helpers

def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _names(df: DataFrame, cols: list[str]) -> DataFrame:
    """A tiny table of column names in the given order (`column`, `position`)."""
    return df.sparkSession.createDataFrame(
        [(c, i + 1) for i, c in enumerate(cols)], "column string, position int")


def _as_number(df: DataFrame, c: str) -> Column:
    """Numbers as double; timestamps as seconds since 1970 UTC; booleans as 0/1."""
    dt = _dtype(df, c)
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(F.col(c)) / F.lit(1e6)
    return F.col(c).cast("double")


def numeric_long(df: DataFrame, cols: list[str]) -> DataFrame:
    """`(column, x)` for the non-null values of numeric or time columns."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), _as_number(df, c).alias("x"))
                      for c in cols])
    return df.select(F.inline(items)).filter(F.col("x").isNotNull())


def text_values(df: DataFrame, cols: list[str], carry: list[str] | None = None) -> DataFrame:
    """`(column, value)` for the non-null values as text, after any `carry` columns.

    Both zeros of a floating-point column are one value; times are told apart in UTC.
    """
    df = df.withColumns({c: F.col(c) + 0.0 for c in cols if isinstance(_dtype(df, c), T.DoubleType)})
    df = df.withColumns({c: F.unix_micros(c) for c in cols if isinstance(_dtype(df, c), T.TimestampType)})
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*(carry or []), F.inline(items)).filter(F.col("value").isNotNull())


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """`(column, value, freq)`: rows per non-null value, values compared as text."""
    return text_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))


def _whole(df: DataFrame, c: str) -> Column:
    """The exact value of a 64-bit integer, which tells apart ids that are equal as double."""
    return F.col(c) if isinstance(_dtype(df, c), T.LongType) else F.lit(0).cast("bigint")


def numeric_values(df: DataFrame, cols: list[str], carry: list[str] | None = None) -> DataFrame:
    """`(column, x, whole)` for the non-null values of numeric or time columns; ordering by
    `x` and `whole` is exact for every type."""
    items = F.array(*[F.struct(F.lit(c).alias("column"), (_as_number(df, c) + 0.0).alias("x"),
                               _whole(df, c).alias("whole")) for c in cols])
    return df.select(*(carry or []), F.inline(items)).filter(F.col("x").isNotNull())


def numeric_value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """`(column, x, whole, freq)`: rows per non-null numeric value."""
    return numeric_values(df, cols).groupBy("column", "x", "whole").agg(F.count(F.lit(1)).alias("freq"))


def column_counts(df: DataFrame, cols: list[str], carry: tuple[str, ...] = (), weights: tuple[str, ...] = ()) -> DataFrame:
    """`(column, value, x, whole, freq)`: rows per non-null value of any columns, after the `carry`
    columns, which keep parts of the data apart. Numbers and times are told apart and ordered by `x` and `whole`, and
    others by `value`. With `weights`, columns that say how often a row counts, their sums stand in place of `freq`."""
    def key(c: str) -> list[Column]:
        kind, text, whole = _dtype(df, c), F.lit(None).cast("string"), _whole(df, c)
        if isinstance(kind, T.TimestampType):
            whole = F.unix_micros(c)
        elif isinstance(kind, T.DecimalType):
            text = F.col(c).cast("string")
        elif not isinstance(kind, NUMERIC_TYPES):
            return [F.col(c).cast("string"), F.lit(None).cast("double"), F.lit(None).cast("bigint")]
        return [text, _as_number(df, c) + 0.0, whole]

    items = F.array(*[F.struct(F.lit(c).alias("column"), *[x.alias(name) for x, name in zip(key(c), ("value", "x", "whole"))])
                      for c in cols])
    values = df.select(*carry, *weights, F.inline(items)).filter(F.col("value").isNotNull() | F.col("x").isNotNull())
    return values.groupBy(*carry, "column", "value", "x", "whole").agg(
        *([F.sum(w).alias(w) for w in weights] or [F.count(F.lit(1)).alias("freq")]))


def _of(counts: DataFrame, cols: list[str]) -> DataFrame:
    return counts.filter(F.col("column").isin(cols))


# ---------------------------------------------------------------- frame level

def frame_info(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, non-null count, and the row count."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    items = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(_dtype(df, c).simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null"))
        for i, c in enumerate(cols)])
    return row.select(F.inline(items), F.col("_n").alias("n_rows"))


def missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: null count and share of rows (null when there are no rows)."""
    cols = cols or df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing"))
                      for i, c in enumerate(cols)])
    return row.select(F.inline(items), "_n").select(
        "column", "n_missing",
        F.when(F.col("_n") > 0, F.col("n_missing") / F.col("_n")).alias("p_missing"))


def column_kinds(df: DataFrame, cols: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Profiling kind per column: numeric, boolean, datetime, url or categorical.

    Types decide, except that a text column is `url` when it has a value and every
    value reads as a URL; that check is one `agg` over all text columns, or over their distinct values in `counts`.
    """
    cols = cols or df.columns
    text = [c for c in cols if isinstance(_dtype(df, c), T.StringType)]
    url_flags = {}
    if text and counts is not None:
        url_flags = dict(_of(counts, text).groupBy("column").agg(F.bool_and(F.col("value").rlike(URL_RE))).collect())
    elif text:
        row = df.agg(*[
            (F.coalesce(F.bool_and(F.col(c).rlike(URL_RE)), F.lit(False))).alias(f"_u{i}")
            for i, c in enumerate(text)]).first()
        url_flags = {c: bool(row[f"_u{i}"]) for i, c in enumerate(text)}
    rows = []
    for c in cols:
        dt = _dtype(df, c)
        if isinstance(dt, T.BooleanType):
            kind = "boolean"
        elif isinstance(dt, NUMERIC_TYPES):
            kind = "numeric"
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            kind = "datetime"
        elif url_flags.get(c):
            kind = "url"
        else:
            kind = "categorical"
        rows.append((c, kind))
    return df.sparkSession.createDataFrame(rows, "column string, kind string")


def overview(df: DataFrame, kinds: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows, columns, missing cells, duplicate rows and column counts per kind.

    Duplicate rows are the extra copies of `repeated_rows`, which a caller that has them passes as `repeated`.
    """
    cols = df.columns
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    extra = (repeated_rows(df) if repeated is None else repeated).agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]
    per_kind = {r["kind"]: r["n"] for r in kinds.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("missing_cells"))
    return stats.select(
        "n_rows", F.lit(len(cols)).alias("n_columns"), "missing_cells",
        F.when(F.col("n_rows") > 0,
               F.col("missing_cells") / (F.col("n_rows") * F.lit(len(cols)))).alias(
            "p_missing_cells"),
        F.lit(extra).cast("bigint").alias("n_duplicate_rows"),
        *[F.lit(per_kind.get(k, 0)).cast("int").alias(f"n_{k}")
          for k in ("numeric", "categorical", "boolean", "datetime", "url")])


def time_span(df: DataFrame, time_col: str) -> DataFrame:
    """Earliest and latest time, and the span label `yyyy-MM-dd'h'HH'm'mm_to_...`."""
    pattern = "yyyy-MM-dd'h'HH'm'mm"
    return df.agg(F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")).select(
        "earliest", "latest",
        F.concat(utc_text("earliest", pattern), F.lit("_to_"), utc_text("latest", pattern))
        .alias("span_label"))


# ---------------------------------------------------------------- distinct values

def distinct_stats(df: DataFrame, cols: list[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per column: non-null count, distinct values and values seen exactly once."""
    cols = cols or df.columns
    return distinct_of_counts(value_counts(df, cols) if counts is None else counts, _names(df, cols))


def distinct_of_counts(counts: DataFrame, names: DataFrame) -> DataFrame:
    """`distinct_stats` of the columns in `names`."""
    per_col = counts.groupBy("column").agg(
        F.sum("freq").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("freq") == 1).alias("n_unique"))
    return names.join(per_col, "column", "left").select(
        "column",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.when(F.col("n") > 0, F.col("n_distinct") / F.col("n")).alias("p_distinct"),
        F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
        F.when(F.col("n") > 0, F.col("n_unique") / F.col("n")).alias("p_unique"),
    )


def top_values(df: DataFrame, cols: list[str], k: int = 30, counts: DataFrame | None = None) -> DataFrame:
    """The `k` most common values per column, plus `other` and `missing` totals."""
    counts = value_counts(df, cols) if counts is None else _of(counts, cols)
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    per_col = totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_nn{i}").alias("non_null"),
                 (F.col("_rows") - F.col(f"_nn{i}")).alias("n_missing"))
        for i, c in enumerate(cols)])))
    return top_of_counts(counts, per_col, k)


def top_of_counts(counts: DataFrame, per_col: DataFrame, k: int = 30) -> DataFrame:
    """`top_values` of the columns in `per_col` (column, non_null, n_missing)."""
    kept = top_k(counts.select("column", "value", "freq"), ["column"], [F.desc("freq"), F.asc("value")], k,
                 key=F.hash("value"))
    kept_sum = kept.groupBy("column").agg(F.sum("freq").alias("kept"))
    extra = per_col.join(kept_sum, "column", "left").select(
        "column", F.inline(F.array(
            F.struct(F.lit("other").alias("kind"),
                     (F.col("non_null") - F.coalesce("kept", F.lit(0))).alias("count")),
            F.struct(F.lit("missing").alias("kind"), F.col("n_missing").alias("count")))))
    values = kept.select("column", F.lit("value").alias("kind"), F.col("rank").cast("int"),
                         "value", F.col("freq").alias("count"))
    return values.unionByName(extra.select(
        "column", "kind", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("value"), F.col("count").cast("bigint")))


def extreme_values(df: DataFrame, cols: list[str], k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The `k` smallest and `k` largest distinct values per column, with row counts."""
    return extremes_of_counts(numeric_value_counts(df, cols) if counts is None else _of(counts, cols), k)


def extremes_of_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    lows = top_k(counts, ["column"], [F.asc("x"), F.asc("whole")], k, key=F.hash("x", "whole")).withColumn(
        "end", F.lit("min"))
    highs = top_k(counts, ["column"], [F.desc("x"), F.desc("whole")], k, key=F.hash("x", "whole")).withColumn(
        "end", F.lit("max"))
    return lows.unionByName(highs).select(
        "column", "end", F.col("rank").cast("int"), F.col("x").alias("value"),
        F.col("freq").alias("count"))


# ---------------------------------------------------------------- numbers

def moments_of_counts(counts: DataFrame, names: DataFrame) -> DataFrame:
    """`numeric_summary` of the columns in `names`, from value counts: their means first, then the
    moments about them."""
    x, f = F.col("x"), F.col("freq")
    # The mean of a constant is the constant, without rounding, so that its spread is zero.
    means = counts.groupBy("column").agg(F.sum(f).alias("n"), F.when(F.min(x) == F.max(x), F.min(x)).otherwise(
        F.sum(x * f) / F.sum(f)).alias("mean"))
    d = x - F.col("mean")
    m2, m3, m4 = (F.sum(f * d**k) / F.first("n") for k in (2, 3, 4))
    stats = counts.join(F.broadcast(means), "column").groupBy("column").agg(
        F.first("n").alias("n"), F.sum(x * f).alias("sum"), F.first("mean").alias("mean"),
        F.min(x).alias("min"), F.max(x).alias("max"), m2.alias("m2"), m3.alias("m3"), m4.alias("m4"),
        *[F.sum(F.when(hit, f)).alias(name) for name, hit in (
            ("n_zeros", x == 0), ("n_negative", x < 0), ("n_infinite", F.abs(x) == F.lit(math.inf)))])
    return _summary(names, stats.withColumns({
        "var": F.col("m2") * F.col("n") / F.nullif(F.col("n") - 1, F.lit(0)), "g1": F.try_divide("m3", F.col("m2")**1.5),
        "g2": F.try_divide("m4", F.col("m2")**2) - 3}))


def numeric_summary(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Moments, range, corrected skewness and kurtosis, zeros, negatives, infinities.

    Values are unpivoted to `(column, x)` and aggregated per column: one small set of
    aggregate functions instead of one per column, and map-side partial aggregation.
    """
    if counts is not None:
        return moments_of_counts(_of(counts, cols), _names(df, cols))
    x = F.col("x")
    stats = numeric_long(df, cols).groupBy("column").agg(
        F.count(x).alias("n"), F.sum(x).alias("sum"), F.avg(x).alias("mean"),
        F.min(x).alias("min"), F.max(x).alias("max"), F.var_samp(x).alias("var"),
        F.var_pop(x).alias("m2"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"),
        F.count_if(x == 0).alias("n_zeros"), F.count_if(x < 0).alias("n_negative"),
        F.count_if(F.abs(x) == F.lit(math.inf)).alias("n_infinite"))
    return _summary(_names(df, cols), stats)


def _summary(names: DataFrame, stats: DataFrame) -> DataFrame:
    out = names.join(stats, "column", "left")
    n = F.col("n").cast("double")
    spread = (F.col("n") >= 2) & (F.col("m2") > 0)
    var = F.when(F.col("n") >= 2, F.col("var"))
    return out.select(
        "column", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "sum", "mean", "min",
        "max", (F.col("max") - F.col("min")).alias("range"), var.alias("variance"),
        F.sqrt(var).alias("stddev"),
        F.when(F.col("mean") != 0, F.sqrt(var) / F.col("mean")).alias("cv"),
        F.when(spread & (F.col("n") > 2),
               F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        F.when(spread & (F.col("n") > 3),
               ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurtosis"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_zeros", "n_negative", "n_infinite")])


def _exact_quantiles(counts: DataFrame, ps: list[float]) -> DataFrame:
    """`(column, p, q)` from a `(column, x, freq)` table of values, exactly. Values may repeat."""
    spark, last = counts.sparkSession, F.col("n") - 1
    places = {f"{end}{k}": f(last * F.lit(p)) for k, p in enumerate(ps) for end, f in (("lo", F.floor), ("hi", F.ceil))}
    with Scratch(spark, "quantiles") as scratch:
        found = values_at_positions(counts, "column", "x", "freq", places, scratch)
        found = found.select("column", F.inline(F.array(*[F.struct(
            F.lit(p).alias("p"), F.when(F.col(f"lo{k}") == F.col(f"hi{k}"), F.col(f"lo{k}")).otherwise(
                F.col(f"lo{k}") + (last * p - F.floor(last * F.lit(p))) * (F.col(f"hi{k}") - F.col(f"lo{k}"))).alias("q"))
            for k, p in enumerate(ps)])))
        return spark.createDataFrame(found.collect(), found.schema)


def quantiles(df: DataFrame, cols: list[str], ps: list[float] = QUANTILES,
              names: list[str] = QUANTILE_NAMES, counts: DataFrame | None = None) -> DataFrame:
    """Exact linear quantiles, IQR and median absolute deviation per column."""
    if counts is not None:
        return quantiles_of_counts(_of(counts, cols), _names(df, cols), ps, names)
    numbers = {c: _as_number(df, c) for c in cols}
    found = select_quantiles(df, numbers, sorted({*ps, 0.5}))
    medians = {c: dict(zip(sorted({*ps, 0.5}), q))[0.5] for c, q in found.items()}
    mads = select_quantiles(df, {c: F.abs(numbers[c] - F.lit(m)) for c, m in medians.items() if m is not None}, [0.5])
    rows = []
    for c in cols:
        q = dict(zip(sorted({*ps, 0.5}), found[c]))
        rows.append((c, *[q[p] for p in ps], *mads.get(c, [None])))
    fields = ", ".join(f"{x} double" for x in names)
    return df.sparkSession.createDataFrame(rows, f"column string, {fields}, mad double").select(
        "column", *names, (F.col("q75") - F.col("q25")).alias("iqr"), "mad")


def quantiles_of_counts(counts: DataFrame, columns: DataFrame, ps: list[float] = QUANTILES,
                        names: list[str] = QUANTILE_NAMES) -> DataFrame:
    """`quantiles` of the columns in `columns`, from stored value counts: looked up by position, so no task
    holds a column's values. The deviations from the median are a second pass."""
    q = _exact_quantiles(counts, ps)
    wide = q.groupBy("column").pivot("p", ps).agg(F.first("q"))
    for p, name in zip(ps, names):
        wide = wide.withColumnRenamed(str(p), name)
    medians = q.filter(F.col("p") == 0.5).select("column", F.col("q").alias("med"))
    deviations = counts.join(F.broadcast(medians), "column").select("column", F.abs(F.col("x") - F.col("med")).alias("x"), "freq")
    mad = _exact_quantiles(deviations, [0.5]).select("column", F.col("q").alias("mad"))
    return columns.join(wide, "column", "left").join(mad, "column", "left").select(
        "column", *[F.col(n).cast("double").alias(n) for n in names],
        (F.col("q75") - F.col("q25")).alias("iqr"), F.col("mad").cast("double"))


def quantiles_approx(df: DataFrame, cols: list[str], ps: list[float] = QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most `n / accuracy` (Greenwald-Khanna)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), ps, accuracy).alias(f"_q{i}")
                   for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_q{i}").alias("qs"))
                      for i, c in enumerate(cols)])
    probs = F.array(*[F.lit(p) for p in ps])
    return (row.select(F.inline(items)).filter(F.col("qs").isNotNull())
            .select("column", F.inline(F.arrays_zip(probs.alias("p"), F.col("qs").alias("value")))))


def distinct_approx(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation `rsd`)."""
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(cols)])))


# ---------------------------------------------------------------- histograms

def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))


def bin_stats(long: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Per column of a `(column, x)` table: min, max and the number of bins `k`, over finite values."""
    long = long.select("column", "x").filter(_finite(F.col("x")))
    stats = long.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                       F.approx_count_distinct("x").alias("about"))
    # The estimate is off by a few percent, so well above `max_bins` the count needn't be exact.
    few = stats.where(F.col("about") < 10 * max_bins).select("column")
    exact = (long.join(F.broadcast(few), "column").distinct().groupBy("column")
             .agg(F.count(F.lit(1)).alias("n_distinct")))
    bins = F.least(F.lit(max_bins), F.coalesce("n_distinct", F.lit(max_bins)))
    return stats.join(exact, "column", "left").select(
        "column", "lo", "hi", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(bins).cast("int").alias("k"),
        ((F.col("hi") - F.col("lo")) / bins).alias("w"))


def bin_of(x: Column, lo: Column, hi: Column, k: Column, w: Column) -> Column:
    """1-based equal-width bin; the last bin is closed; one bin when min equals max.

    Null stays null: `least` skips nulls, so an unguarded null would land in bin `k`.
    """
    return F.when(x.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / w).cast("int") + 1, k)).cast("int")


def histogram(long: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Equal-width histogram of each column of a `(column, x)` table, empty bins included.

    Rows count as often as a column `freq` says, if there is one. Infinite values and NaN have no bin.
    """
    long = (long if "freq" in long.columns else long.withColumn("freq", F.lit(1))).filter(_finite(F.col("x")))
    stats = bin_stats(long, max_bins)
    counts = (long.join(F.broadcast(stats), "column")
              .select("column", "freq", bin_of(F.col("x"), F.col("lo"), F.col("hi"), F.col("k"),
                                               F.col("w")).alias("bin"))
              .groupBy("column", "bin").agg(F.sum("freq").alias("count")))
    bins = stats.select("column", "lo", "hi", "w",
                        F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    single = F.col("hi") == F.col("lo")
    return bins.join(counts, ["column", "bin"], "left").select(
        "column", F.col("bin").cast("int"),
        F.when(single, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w"))
        .alias("lower"),
        F.when(single, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w"))
        .alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def numeric_histogram(df: DataFrame, cols: list[str], max_bins: int = MAX_BINS,
                      counts: DataFrame | None = None) -> DataFrame:
    return histogram(numeric_long(df, cols) if counts is None else _of(counts, cols), max_bins)


def frequency_histogram(counts: DataFrame, k: int = 50, max_bins: int = MAX_BINS) -> DataFrame:
    """Histogram of the counts of the `k` most common values per column.

    `counts` is a `(column, value, freq)` value-count table.
    """
    kept = top_k(counts, ["column"], [F.desc("freq"), F.asc("value")], k, key=F.hash("value"))
    return histogram(kept.select("column", F.col("freq").cast("double").alias("x")), max_bins)


def datetime_profile(df: DataFrame, cols: list[str], max_bins: int = MAX_BINS) -> DataFrame:
    """Range and histogram (in seconds since 1970 UTC) of time columns."""
    long = numeric_long(df, cols)
    ranges = df.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)])
    per_col = ranges.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_lo{i}").alias("min_ts"),
                 F.col(f"_hi{i}").alias("max_ts")) for i, c in enumerate(cols)])))
    return histogram(long, max_bins).join(per_col, "column").select(
        "column", "min_ts", "max_ts",
        (F.unix_seconds("max_ts") - F.unix_seconds("min_ts")).alias("range_seconds"),
        "bin", "lower", "upper", "count")


def boolean_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    row = df.agg(*[agg for i, c in enumerate(cols) for agg in (
        F.count_if(F.col(c)).alias(f"_t{i}"), F.count_if(~F.col(c)).alias(f"_f{i}"),
        F.count_if(F.col(c).isNull()).alias(f"_m{i}"))])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_t{i}").alias("n_true"),
                 F.col(f"_f{i}").alias("n_false"), F.col(f"_m{i}").alias("n_missing"))
        for i, c in enumerate(cols)])))


# ---------------------------------------------------------------- URLs

def url_parts(url: Column) -> Column:
    """Array of `(part, value)` for scheme, host and the parts present in the URL."""
    scheme = F.substring_index(url, "://", 1)
    rest = F.substring(url, F.length(scheme) + 4, F.length(url))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    after_host = F.substring(rest, F.length(host) + 1, 1 << 30)
    path = F.regexp_extract(after_host, r"^(/[^?#]*)", 1)
    query = F.regexp_extract(after_host, r"^[^?#]*\?([^#]*)", 1)
    fragment = F.regexp_extract(after_host, r"^[^#]*#(.*)$", 1)

    def item(name: str, value: Column, present: Column) -> Column:
        return F.when(present, F.struct(F.lit(name).alias("part"), value.alias("value")))

    return F.filter(F.array(
        item("scheme", scheme, F.lit(True)),
        item("host", host, F.lit(True)),
        item("path", path, after_host.startswith("/")),
        item("query", query, F.regexp_extract(after_host, r"^[^#]*(\?)", 1) == "?"),
        item("fragment", fragment, after_host.contains("#")),
    ), lambda x: x.isNotNull())


def url_top_parts(df: DataFrame, cols: list[str], k: int = 30, counts: DataFrame | None = None) -> DataFrame:
    """Most frequent values of each URL part, per column; non-URL values are skipped."""
    values = text_values(df, cols).withColumn("freq", F.lit(1)) if counts is None else _of(counts, cols)
    parts = values.filter(F.col("value").rlike(URL_RE)).select("column", "freq", F.inline(url_parts(F.col("value"))))
    counts = parts.groupBy("column", "part", "value").agg(F.sum("freq").alias("count"))
    return top_k(counts, ["column", "part"], [F.desc("count"), F.asc("value")], k,
                 key=F.hash("value")).select(
        "column", "part", F.col("rank").cast("int"), "value", "count")


# ---------------------------------------------------------------- uniformity

def chi2_survival(x: float, dof: float) -> float:
    """P(X >= x) for a chi-squared variable with `dof` degrees of freedom.

    The regularized upper incomplete gamma Q(dof/2, x/2): a power series below
    `a + 1`, a continued fraction (modified Lentz) above.
    """
    a, z = dof / 2.0, x / 2.0
    if z <= 0:
        return 1.0
    log_front = -z + a * math.log(z) - math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        while abs(term) > abs(total) * 1e-16:
            ap += 1
            term *= z / ap
            total += term
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(log_front) * h


@F.pandas_udf(T.DoubleType())
def _chi2_p(chi: pd.Series, k: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(c) else chi2_survival(float(c), float(n) - 1)
                      for c, n in zip(chi, k)], dtype="float64")


def uniformity(df: DataFrame, cols: list[str] | None = None, threshold: float = 0.999,
               max_bins: int = MAX_BINS, counts: DataFrame | None = None) -> DataFrame:
    """Chi-squared test of each column against equal cell frequencies.

    Text and boolean columns use their distinct values as cells; numbers and times use
    histogram bins (empty bins included). The p-value is computed per column on the
    one-row-per-column result.
    """
    cols = cols or df.columns
    categorical = [c for c in cols if isinstance(_dtype(df, c), (T.StringType, T.BooleanType))]
    numeric = [c for c in cols if c not in categorical]
    cells = []
    if categorical:
        values = value_counts(df, categorical) if counts is None else _of(counts, categorical)
        cells.append(values.select("column", F.col("freq").alias("f")))
    if numeric:
        cells.append(numeric_histogram(df, numeric, max_bins, counts).select(
            "column", F.col("count").alias("f")))
    return uniformity_of_cells(reduce(DataFrame.unionByName, cells), threshold)


def uniformity_of_cells(cells: DataFrame, threshold: float = 0.999) -> DataFrame:
    """`uniformity` of columns from their cells' frequencies, `(column, f)`."""
    sums = cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("k"), F.sum("f").alias("n"),
        F.sum(F.col("f").cast("double") * F.col("f")).alias("ff"))
    # sum (f - n/k)^2 / (n/k) = k * sum(f^2) / n - n
    chi = F.col("k") * F.col("ff") / F.col("n") - F.col("n")
    out = sums.filter((F.col("n") > 0) & (F.col("k") >= 2)).select(
        "column", F.col("k").cast("bigint"), F.greatest(chi, F.lit(0.0)).alias("chi_squared"))
    return out.withColumn("p_value", _chi2_p("chi_squared", "k")).withColumn(
        "uniform", F.col("p_value") > threshold)


# ---------------------------------------------------------------- correlations

def _co_moments(shifts: list[float]):
    """Batches of numeric columns to sums for every pair of them, over the rows that have both:
    `(a, b, n, sx, sxx, sxy, odd)`, with x of column `a` less its shift."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shifts)
        sums = np.zeros((5, k, k))
        for batch in batches:
            there = np.array([x.is_valid().to_numpy(zero_copy_only=False) for x in batch.columns], dtype=np.float64)
            x = np.array([x.to_numpy(zero_copy_only=False) for x in batch.columns]) - np.array(shifts)[:, None]
            odd = (~np.isfinite(x)) & (there > 0)
            x = np.where(np.isfinite(x), x, 0)
            sums += [there @ there.T, x @ there.T, (x * x) @ there.T, x @ x.T, odd @ there.T]
        a, b = np.divmod(np.arange(k * k), k)
        yield pa.RecordBatch.from_arrays([pa.array(y) for y in (a, b, *sums.reshape(5, -1))], ["a", "b", "n", "sx", "sxx", "sxy", "odd"])
    return run


#: Spread below this share of the squares counts as rounding: the column is constant on the pair's rows.
ROUNDING = 1e-13


def pearson(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every pair over rows where both are present.

    Each task adds up the products of its columns as matrices, with masks for missing values, and
    returns one row of sums per pair. Values are taken from a middle value of their column, so that large numbers that
    lie close together keep their digits. The result is NaN if a row of the pair has NaN or an infinite value, and null if a
    column is constant.
    """
    spark = df.sparkSession
    pairs = list(itertools.combinations(range(len(cols)), 2))
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, n bigint, pearson double")
    numbers = df.select(*[F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(cols)])
    middle = numbers.agg(*[F.percentile_approx(x, 0.5, 100).alias(x) for x in numbers.columns]).first()
    shifts = [x if x is not None and math.isfinite(x) else 0.0 for x in middle]
    sums = {(x["a"], x["b"]): x for x in numbers.mapInArrow(
        _co_moments(shifts), "a long, b long, n double, sx double, sxx double, sxy double, odd double").groupBy("a", "b").agg(
        *[F.sum(x).alias(x) for x in ("n", "sx", "sxx", "sxy", "odd")]).collect()}
    rows = []
    for a, b in pairs:
        x, y = sums.get((a, b)), sums.get((b, a))
        n, r = (int(x["n"]), None) if x else (0, None)
        if n >= 2:
            xx, yy = (z["sxx"] - z["sx"] ** 2 / n for z in (x, y))
            if x["odd"] or y["odd"]:
                r = math.nan
            elif xx > ROUNDING * x["sxx"] and yy > ROUNDING * y["sxx"]:
                r = (x["sxy"] - x["sx"] * y["sx"] / n) / math.sqrt(xx * yy)
        rows.append((cols[a], cols[b], n, r))
    return spark.createDataFrame(rows, "column_a string, column_b string, n bigint, pearson double")


def spearman(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spearman correlation per pair: Pearson of average ranks over complete rows.

    Rows are first combined to distinct value pairs with their count, so a value that many rows share joins its
    rank once per pair. All pairs are ranked and joined together. The mean of the ranks is known beforehand.
    """
    spark, pairs = df.sparkSession, list(itertools.combinations(cols, 2))
    if not pairs:
        return spark.createDataFrame([], "column_a string, column_b string, n bigint, spearman double")

    def value(c: str, other: str) -> Column:
        return F.when(F.col(other).isNotNull() & F.col(c).isNotNull(),
                      F.struct((_as_number(df, c) + 0.0).alias("x"), _whole(df, c).alias("whole")))

    both = F.array(*[F.struct(F.lit(k).alias("pair"), value(a, b).alias("a"), value(b, a).alias("b")) for k, (a, b) in enumerate(pairs)])
    with Scratch(spark, "spearman") as scratch:
        values = scratch.table(df.select(F.inline(both)).where("a IS NOT NULL").groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("freq")))
        sides = values.select("freq", F.inline(F.array(*[
            F.struct((F.col("pair") * 2 + k).alias("side"), F.col(f"{c}.x").alias("x"), F.col(f"{c}.whole").alias("whole"))
            for k, c in enumerate("ab")]))).groupBy("side", "x", "whole").agg(F.sum("freq").alias("freq"))
        ranks = cumulative_counts(sides, "side", "x", "freq", ties=["whole"]).select(
            "side", F.struct("x", "whole").alias("value"), (F.col("before") + (F.col("freq") + 1) / 2.0).alias("rank"))
        ranks = scratch.table(ranks)
        ranked = values.join(F.broadcast(values.groupBy("pair").agg(F.sum("freq").alias("n"))), "pair")
        for k, c in enumerate("ab"):
            mine = ranks.where(F.col("side") % 2 == k).select(F.floor(F.col("side") / 2).alias("pair"), F.col("value").alias(c), F.col("rank").alias(f"rank_{c}"))
            ranked = ranked.join(mine, ["pair", c])
        x, y = (F.col(f"rank_{c}") - (F.col("n") + 1) / 2 for c in "ab")
        sums = {r["pair"]: r for r in ranked.groupBy("pair").agg(F.first("n").alias("n"), *[
            F.sum(F.col("freq") * u * v).alias(name) for name, u, v in (("xy", x, y), ("xx", x, x), ("yy", y, y))]).collect()}
    rows = [(a, b, r["n"] if r else 0, r["xy"] / math.sqrt(r["xx"] * r["yy"]) if r and r["xx"] and r["yy"] else None)
            for k, (a, b) in enumerate(pairs) for r in [sums.get(k)]]
    return spark.createDataFrame(rows, "column_a string, column_b string, n bigint, spearman double")


def interactions(df: DataFrame, targets: list[str], cols: list[str],
                 max_bins: int = MAX_BINS, counts: DataFrame | None = None) -> DataFrame:
    """Joint bin counts of each target against each other column (non-empty cells).

    Bins follow the histogram rule per column, without infinite values and NaN; all pairs are binned in one pass and
    counted with one partial-then-final aggregate.
    """
    every = list(dict.fromkeys(targets + cols))
    # One row per column: its bin bounds, used as literals in the binning expression.
    bounds = {r["column"]: r for r in bin_stats(
        numeric_long(df, every) if counts is None else _of(counts, every), max_bins).collect()}
    bin_cols = []
    for c in every:
        b = bounds.get(c)
        x = F.when(_finite(_as_number(df, c)), _as_number(df, c))
        bin_cols.append((F.lit(None).cast("int") if b is None else bin_of(
            x, F.lit(b["lo"]), F.lit(b["hi"]), F.lit(b["k"]), F.lit(b["w"]))).alias(f"_b_{c}"))
    binned = df.select(*bin_cols)
    pairs = [(t, c) for t in targets for c in cols if c != t]
    cells = binned.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(c).alias("column"),
                 F.col(f"_b_{t}").alias("target_bin"), F.col(f"_b_{c}").alias("column_bin"))
        for t, c in pairs])))
    return (cells.filter(F.col("target_bin").isNotNull() & F.col("column_bin").isNotNull())
            .groupBy("target", "column", "target_bin", "column_bin")
            .agg(F.count(F.lit(1)).alias("count")))


# ---------------------------------------------------------------- rows

def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row that occurs more than once (nulls equal to nulls), with its `count`.

    Rows are told apart by two 64-bit hashes; only those whose hashes repeat are moved and compared in full.
    """
    values = [F.col(c) + 0.0 if isinstance(_dtype(df, c), (T.DoubleType, T.FloatType)) else F.col(c) for c in df.columns]
    gaps = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    marked = df.withColumns({"_mark": F.xxhash64(*values, gaps), "_sign": F.xxhash64(F.lit(1), gaps, *values)})
    again = marked.groupBy("_mark", "_sign").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return (marked.join(bounded_broadcast(again), ["_mark", "_sign"], "left_semi")
            .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1))


def duplicates(df: DataFrame, order: list[Column], k: int = 10, repeated: DataFrame | None = None) -> DataFrame:
    """The `k` most repeated rows (nulls equal to nulls) and the total extra copies."""
    cols = df.columns
    groups = repeated_rows(df) if repeated is None else repeated
    extra = groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]
    top = groups.orderBy(F.desc("count"), *order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("count"), *order)).cast("int"))
    return ranked.select("rank", *cols, "count",
                         F.lit(extra).cast("bigint").alias("extra_rows"))


def samples(df: DataFrame, order: list[str], k: int = 10) -> DataFrame:
    """First and last `k` rows in the given total order; `rank` 1 is the most extreme.

    `orderBy().limit()` plans a per-partition top-k, so no full sort is made.
    """
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    head = df.orderBy(*asc).limit(k).withColumn("end", F.lit("head")).withColumn(
        "rank", F.row_number().over(Window.orderBy(*asc)).cast("int"))
    tail = df.orderBy(*desc).limit(k).withColumn("end", F.lit("tail")).withColumn(
        "rank", F.row_number().over(Window.orderBy(*desc)).cast("int"))
    return head.unionByName(tail).select("end", "rank", *df.columns)


TRENDS = pa.schema({"_range": pa.int32(), "column": pa.string(), "n": pa.int64(), "inc": pa.bool_(), "dec": pa.bool_(), "tie": pa.bool_(),
                    "first": pa.float64(), "first_whole": pa.int64(), "last": pa.float64(), "last_whole": pa.int64()})


def _trends(cols: list[str]):
    """Sorted batches of a range's number and columns to one row per column with values: whether its values rise,
    fall or repeat from one to the next, and the first and last of them. NaN is above all numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for c, values in zip(cols, batch.columns[1:]):
                x = values.drop_null().to_numpy(zero_copy_only=False)
                if not len(x):
                    continue
                row = found.setdefault(c, {"_range": batch.column(0)[0].as_py(), "column": c, "n": 0, "inc": True, "dec": True,
                                           "tie": False, "first": x[0], "last": x[0]})
                b = x if row["n"] else x[1:]
                a = np.concatenate(([row["last"]], x[:-1])).astype(x.dtype) if row["n"] else x[:-1]
                row["inc"] &= bool(((b >= a) | np.isnan(b)).all())
                row["dec"] &= bool(((b <= a) | np.isnan(a)).all())
                row["tie"] |= bool(((b == a) | np.isnan(a) & np.isnan(b)).any())
                row["n"] += len(x)
                row["last"] = x[-1]
        for row in found.values():
            for end in ("first", "last"):
                row[f"{end}_whole"] = int(row[end]) if isinstance(row[end], np.integer) else 0
                row[end] = float(row[end])
        yield pa.RecordBatch.from_pylist(list(found.values()), TRENDS)
    return run


def monotonicity(df: DataFrame, cols: list[str], order: list[str],
                 ranges: int | None = None) -> DataFrame:
    """Whether each column rises or falls along a total row order.

    Rows are range-partitioned and sorted on the order key; each range gives local flags and the
    first and last values of every column in one pass; ranges are then checked against their
    neighbours on a table of one row per range and column.
    """
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"_key{k}" for k in range(len(order))]
    numbers = [(F.col(c) if isinstance(_dtype(df, c), T.LongType) else F.col(c).cast("double")).alias(f"_x{k}")
               for k, c in enumerate(cols)]
    ranged = (df.select(*[F.col(c).alias(k) for c, k in zip(order, keys)], *numbers)
              .repartitionByRange(n_ranges, *keys).sortWithinPartitions(*keys))
    local = ranged.select(F.spark_partition_id().alias("_range"), *[f"_x{k}" for k in range(len(cols))]).mapInArrow(
        _trends(cols), "_range int, column string, n long, inc boolean, dec boolean, tie boolean, "
                       "first double, first_whole long, last double, last_whole long")
    local = local.withColumns({x: F.struct(F.col(x).alias("x"), F.col(f"{x}_whole").alias("whole")) for x in ("first", "last")})
    across = Window.partitionBy("column").orderBy("_range")
    prev_last = F.lag("last").over(across)
    joined = local.withColumn("prev_last", prev_last)
    summary = joined.groupBy("column").agg(
        F.sum("n").alias("n"),
        F.bool_and(F.col("inc") & F.coalesce(F.col("first") >= F.col("prev_last"),
                                             F.lit(True))).alias("inc"),
        F.bool_and(F.col("dec") & F.coalesce(F.col("first") <= F.col("prev_last"),
                                             F.lit(True))).alias("dec"),
        F.bool_or(F.col("tie") | F.coalesce(F.col("first") == F.col("prev_last"),
                                            F.lit(False))).alias("tie"))
    result = _names(df, cols).join(summary, "column", "left")
    return result.select(
        "column",
        F.when(F.coalesce(F.col("n"), F.lit(0)) < 2, "constant")
        .when(F.col("inc") & F.col("dec"), "constant")
        .when(F.col("inc"), "increasing").when(F.col("dec"), "decreasing")
        .otherwise("none").alias("monotonic"),
        F.coalesce((F.col("inc") | F.col("dec")) & ~(F.col("inc") & F.col("dec"))
                   & ~F.col("tie") & (F.col("n") >= 2), F.lit(False)).alias("strict"))
