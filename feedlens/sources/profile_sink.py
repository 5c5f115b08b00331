"""Saving profiles: each statistic family as its own small table, with a title and column
descriptions, under `<dest>/<view>/<span_label>/`, for later display."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

PARALLEL_WRITES = 8


def save_profile(spark: SparkSession, families: dict[str, DataFrame], dest: str, view: str,
                 span_label: str, title: str, descriptions: dict[str, str],
                 replace: bool = False) -> DataFrame:
    """Write every family and a `_meta` record; return an index of what was saved.

    Each family is a few rows per column, so it is written as one file. A profile
    already saved under the same view and span is an error unless `replace` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    base = f"{dest.rstrip('/')}/{view}/{span_label}"
    index = [(view, span_label, family, f"{base}/{family}") for family in families]

    def write(item: tuple) -> None:
        _, _, family, path = item
        families[family].coalesce(1).write.mode(mode).parquet(path)

    # The families are independent small jobs; submitting them together lets the
    # scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(write, index))
    meta = {"title": title, "view": view, "span_label": span_label,
            "families": sorted(families), "columns": descriptions}
    (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string")
     .coalesce(1).write.mode(mode).text(f"{base}/_meta"))
    saved = spark.createDataFrame(index, "view string, span_label string, family string, "
                                         "path string")
    return saved.join(_row_counts(spark, index), ["family"], "left").select(
        "view", "span_label", "family", "path", "rows")


def _row_counts(spark: SparkSession, index: list[tuple]) -> DataFrame:
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        counts = list(pool.map(lambda saved: (saved[2], spark.read.parquet(saved[3]).count()), index))
    return spark.createDataFrame(counts, "family string, rows bigint")


def load_profile(spark: SparkSession, dest: str, view: str, span_label: str,
                 family: str) -> DataFrame:
    return spark.read.parquet(f"{dest.rstrip('/')}/{view}/{span_label}/{family}")


def load_meta(spark: SparkSession, dest: str, view: str, span_label: str) -> dict:
    text = spark.read.text(f"{dest.rstrip('/')}/{view}/{span_label}/_meta").first()[0]
    return json.loads(text)
