"""Full profiles: every statistic family for one view, with settings per view, and alerts.

A profile is a dict from family name to a small DataFrame. The view is written once
as a Parquet table under the shared checkpoint folder, so the families rescan that copy,
reading only the columns each needs, instead of re-running the cleaning. Its values are counted
once too: column kinds, distinct, frequent and extreme values, moments, quantiles, histograms, URL parts and
uniformity all come from the stored counts.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.descriptions import DESCRIPTIONS
from feedlens.operators import profile as P
from feedlens.session import cut_lineage, stage_table


@dataclass(frozen=True)
class ProfileSettings:
    """What a profile computes and the thresholds its alerts use."""
    max_bins: int = 40
    top_values: int = 30
    frequency_top: int = 50
    extremes: int = 10
    samples: int = 10
    duplicates: int = 10
    targets: tuple[str, ...] = ()
    spearman: bool = False
    uniformity: bool = True
    uniformity_categories: bool = True
    uniform_threshold: float = 0.999
    correlation_alerts: bool = True
    reject_constant: bool = False
    skew_alert: float = 20.0
    cardinality_alert: int = 3000
    correlation_alert: float = 0.9
    missing_alert: float = 0.01
    zeros_alert: float = 0.01
    infinite_alert: float = 0.01
    order: tuple[str, ...] = field(default_factory=tuple)


_BASE = ProfileSettings(targets=("V15Tone_Tone", "V21DATE"))

# Settings of each profiled view.
PRESETS = {
    "events": replace(_BASE, targets=("AvgTone", "DATEADDED"), frequency_top=40,
                      reject_constant=True),
    "mentions": replace(_BASE, targets=("MentionDocTone", "MentionTimeDate"),
                        spearman=True, reject_constant=True),
    "gkg_main": _BASE,
    "gkg_locations": replace(_BASE, uniformity=False, correlation_alerts=False),
    "gkg_counts": replace(_BASE, uniformity=False),
    "gkg_themes": replace(_BASE, uniformity_categories=False),
    "gkg_persons": replace(_BASE, uniformity=False),
    "gkg_organizations": replace(_BASE, uniformity=False),
}


def _words(name: str) -> str:
    spaced = re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|_", " ", name)
    return spaced.strip()


def describe_columns(columns: list[str]) -> dict[str, str]:
    """What each column means; for columns outside the feeds, their name in words."""
    return {c: DESCRIPTIONS.get(c, _words(c)) for c in columns}


def profile_view(df: DataFrame, settings: ProfileSettings, counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """All statistic families of one view. `settings.order` names a total row order
    (for samples and monotonicity); order columns are not profiled themselves. `counts` are the
    view's stored `column_counts`, if the caller has them."""
    order = list(settings.order)
    view = stage_table(df, "profile-view")
    cols = [c for c in view.columns if c not in order]
    data = view.select(*cols)
    if counts is None:
        counts = stage_table(P.column_counts(data, cols), "value-counts")
    kinds = P.column_kinds(data, counts=counts)
    kind_of = {r["column"]: r["kind"] for r in kinds.collect()}
    numeric = [c for c in cols if kind_of[c] == "numeric"]
    times = [c for c in cols if kind_of[c] == "datetime"]
    bools = [c for c in cols if kind_of[c] == "boolean"]
    texts = [c for c in cols if kind_of[c] in ("categorical", "url")]
    urls = [c for c in cols if kind_of[c] == "url"]
    repeated = stage_table(P.repeated_rows(data), "repeated-rows")

    out: dict[str, DataFrame] = {
        "overview": P.overview(data, kinds, repeated),
        "column_kinds": kinds,
        "frame_info": P.frame_info(data),
        "missing": P.missing(data),
        "distinct": P.distinct_stats(data, counts=counts),
    }
    if numeric:
        out["numeric"] = P.numeric_summary(data, numeric, counts)
        out["quantiles"] = P.quantiles(data, numeric, counts=counts)
        out["histogram"] = P.numeric_histogram(data, numeric, settings.max_bins, counts)
        out["extreme_values"] = P.extreme_values(data, numeric, settings.extremes, counts)
    if len(numeric) >= 2:
        out["pearson"] = P.pearson(data, numeric)
        if settings.spearman:
            out["spearman"] = P.spearman(data, numeric)
    if times:
        out["datetime"] = P.datetime_profile(data, times, settings.max_bins)
    if bools:
        out["boolean"] = P.boolean_counts(data, bools)
    if texts:
        out["top_values"] = P.top_values(data, texts, settings.top_values, counts)
        out["frequency_histogram"] = P.frequency_histogram(
            counts.filter(F.col("column").isin(texts)), settings.frequency_top, settings.max_bins)
    if urls:
        out["url"] = P.url_top_parts(data, urls, settings.top_values, counts)
    targets = [t for t in settings.targets if t in numeric + times]
    if targets:
        out["interactions"] = P.interactions(data, targets, numeric + times, settings.max_bins, counts)
    if settings.uniformity:
        tested = cols if settings.uniformity_categories else numeric + times
        if tested:
            out["uniformity"] = P.uniformity(data, tested, settings.uniform_threshold,
                                             settings.max_bins, counts)
    first = [F.col(c).asc_nulls_first() for c in cols]
    out["duplicates"] = P.duplicates(data, first, settings.duplicates, repeated)
    if order:
        out["samples"] = P.samples(view, order, settings.samples)
        if numeric:
            out["monotonicity"] = P.monotonicity(view, numeric, order)
    return _with_alerts(out, settings)


def view_alerts(df: DataFrame, settings: ProfileSettings) -> DataFrame:
    """The alerts of one view, without the statistics that no alert needs."""
    view = stage_table(df, "profile-view")
    numeric = P.numeric_columns(view)
    counts = stage_table(P.column_counts(view, view.columns), "value-counts")
    kinds = P.column_kinds(view, counts=counts)
    out = {"overview": P.overview(view, kinds), "column_kinds": kinds, "missing": P.missing(view),
           "distinct": P.distinct_stats(view, counts=counts), "numeric": P.numeric_summary(view, numeric, counts),
           "pearson": P.pearson(view, numeric)}
    tested = [c for c in view.columns if settings.uniformity_categories or not isinstance(
        view.schema[c].dataType, (T.StringType, T.BooleanType))]
    if settings.uniformity:
        out["uniformity"] = P.uniformity(view, tested, settings.uniform_threshold, settings.max_bins, counts)
    return _with_alerts(out, settings)["alerts"]


def _with_alerts(out: dict[str, DataFrame], settings: ProfileSettings) -> dict[str, DataFrame]:
    # Alerts read these small tables again; compute each once, side by side.
    names = [name for name in ALERT_INPUTS if name in out]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for name, saved in zip(names, pool.map(lambda n: cut_lineage(out[n]), names)):
            out[name] = saved
    out["alerts"] = alerts(out, settings)
    return out


ALERT_INPUTS = ["overview", "column_kinds", "missing", "distinct", "numeric", "pearson",
                "uniformity"]


def alerts(families: dict[str, DataFrame], settings: ProfileSettings) -> DataFrame:
    """Data-quality alerts from the computed families: one row per column and alert."""
    n_rows = families["overview"].first()["n_rows"]
    parts = []

    def alert(df: DataFrame, name: str, value, detail=None) -> DataFrame:
        return df.select("column", F.lit(name).alias("alert"),
                         F.col(value).cast("double").alias("value") if isinstance(value, str)
                         else value.cast("double").alias("value"),
                         (F.lit(detail) if detail is None or isinstance(detail, str)
                          else detail).cast("string").alias("detail"))

    distinct = families["distinct"].join(families["column_kinds"], "column")
    constant_detail = "rejected" if settings.reject_constant else None
    parts.append(alert(distinct.filter(F.col("n_distinct") == 1), "constant", "n_distinct",
                       constant_detail))
    parts.append(alert(distinct.filter((F.col("n") > 0) & (F.col("n_unique") == F.col("n"))
                                       & (F.col("n") > 1)), "unique", "n_unique"))
    parts.append(alert(distinct.filter((F.col("kind") == "categorical")
                                       & (F.col("n_distinct") > settings.cardinality_alert)),
                       "high_cardinality", "n_distinct"))
    parts.append(alert(families["missing"].filter(F.col("p_missing") > settings.missing_alert),
                       "missing", "p_missing"))
    if "numeric" in families:
        num = families["numeric"].withColumn("n_rows", F.lit(n_rows).cast("bigint"))
        parts.append(alert(num.filter(F.abs("skewness") > settings.skew_alert), "skewed",
                           "skewness"))
        share_zero = F.try_divide("n_zeros", "n_rows")
        parts.append(alert(num.filter(share_zero > settings.zeros_alert), "zeros", share_zero))
        share_inf = F.try_divide("n_infinite", "n_rows")
        parts.append(alert(num.filter(share_inf > settings.infinite_alert), "infinite",
                           share_inf))
    if "pearson" in families and settings.correlation_alerts:
        corr = families["pearson"].filter(F.abs("pearson") >= settings.correlation_alert)
        parts.append(alert(corr.withColumnRenamed("column_a", "column"), "high_correlation",
                           "pearson", F.col("column_b")))
    if "uniformity" in families:
        parts.append(alert(families["uniformity"].filter("uniform"), "uniform", "p_value"))
    dup = families["overview"].filter(F.col("n_duplicate_rows") > 0).select(
        F.lit(None).cast("string").alias("column"), "n_duplicate_rows")
    parts.append(alert(dup, "duplicates", "n_duplicate_rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)
