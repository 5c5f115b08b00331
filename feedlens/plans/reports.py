"""Full profile reports of the cleaned feed views, saved under view name and time span.

`profile_events` and `profile_mentions` profile one view each; `profile_gkg` profiles
the annotation main view and its five exploded views. Each returns the index of the
saved statistic tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas as S
from feedlens.operators import profile as P
from feedlens.operators import report as R
from feedlens.operators import views as V
from feedlens.plans import feed
from feedlens.session import cut_lineage, stage_table, work_dir
from feedlens.sources.profile_sink import load_meta, load_profile, save_profile

STORED_ORDER = ("slot_ts", "source_file", "line_no")
VIEWS_AT_ONCE = 6
TITLES = {
    "events": "Events", "mentions": "Mentions", "gkg_main": "Annotations",
    "gkg_locations": "Annotation locations", "gkg_counts": "Annotation counts",
    "gkg_themes": "Annotation themes", "gkg_persons": "Annotation persons",
    "gkg_organizations": "Annotation organizations",
}
TIME_COLUMN = {"events": "DATEADDED", "mentions": "MentionTimeDate"}


def _span_label(df: DataFrame, time_col: str) -> str:
    row = P.time_span(df, time_col).first()
    return row["span_label"] or "empty"


def profile_and_save(spark: SparkSession, df: DataFrame, view: str, time_col: str,
                     dest: str, order: tuple[str, ...] = (), counts: DataFrame | None = None) -> DataFrame:
    settings = replace(R.PRESETS[view], order=order)
    families = R.profile_view(df, settings, counts)
    label = _span_label(df, time_col)
    profiled = [c for c in df.columns if c not in order]
    return save_profile(spark, families, dest, view, label,
                        f"{TITLES[view]} profile, {label}", R.describe_columns(profiled))


def _with_order(df: DataFrame, view_cols: list[str]) -> DataFrame:
    return df.select(*view_cols, *STORED_ORDER)


def profile_events(spark: SparkSession, root: str) -> DataFrame:
    df = _with_order(feed.ingest_events(spark, root), S.EVENT_VIEW_COLUMNS)
    return profile_and_save(spark, df, "events", "DATEADDED",
                            f"{work_dir(spark, 'profiles')}", STORED_ORDER)


def profile_mentions(spark: SparkSession, root: str) -> DataFrame:
    df = _with_order(feed.ingest_mentions(spark, root), S.MENTION_VIEW_COLUMNS)
    return profile_and_save(spark, df, "mentions", "MentionTimeDate",
                            f"{work_dir(spark, 'profiles')}", STORED_ORDER)


def annotation_views(gkg: DataFrame) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The main view and the five exploded views, each with the columns of its stored order."""
    exploded = {f"gkg_{name}": (V.explode_view(gkg, name, STORED_ORDER, numbered=True), (*STORED_ORDER, "item_no"))
                for name in V.EXPLODED}
    return {"gkg_main": (V.gkg_main_view(gkg, STORED_ORDER), STORED_ORDER)} | exploded


def annotation_counts(gkg: DataFrame) -> dict[str, DataFrame]:
    """Stored value counts of each annotation view.

    An exploded view repeats a record's main columns for each item. Their values are counted once for all views, as
    often as the record has rows in each, so that only the items themselves are exploded.
    """
    sizes = V.annotation_sizes()
    main = V.gkg_main_view(gkg.withColumns(sizes), tuple(sizes))
    cols = [c for c in main.columns if c not in sizes]
    shared = stage_table(P.column_counts(main, cols, weights=tuple(sizes)), "value-counts")
    counts = {view: shared.select("column", "value", "x", "whole", F.col(view).alias("freq")) for view in sizes}
    for name in V.EXPLODED:
        items = V.explode_view(gkg, name).drop(*cols)
        counts[f"gkg_{name}"] = counts[f"gkg_{name}"].unionByName(stage_table(P.column_counts(items, items.columns), "value-counts"))
    return counts


def all_views(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
    """The eight profiled views with their stored order; annotations are cleaned once."""
    return {
        "events": (_with_order(feed.ingest_events(spark, root), S.EVENT_VIEW_COLUMNS), STORED_ORDER),
        "mentions": (_with_order(feed.ingest_mentions(spark, root), S.MENTION_VIEW_COLUMNS), STORED_ORDER),
    } | annotation_views(stage_table(feed.ingest_gkg(spark, root), "gkg-records"))


def _each_view(views: dict, job) -> DataFrame:
    """The union of `job(view, rows, order)` over the views, a few of them side by side."""
    with ThreadPoolExecutor(max_workers=VIEWS_AT_ONCE) as pool:
        done = list(pool.map(lambda item: job(item[0], *item[1]), views.items()))
    return reduce(DataFrame.unionByName, done)


def profile_gkg(spark: SparkSession, root: str) -> DataFrame:
    """Main view and the five exploded views; the cleaned records are written once."""
    dest = work_dir(spark, "profiles")
    gkg = stage_table(feed.ingest_gkg(spark, root), "gkg-records")
    counts = annotation_counts(gkg)
    return _each_view(annotation_views(gkg), lambda view, df, order: profile_and_save(
        spark, df, view, "V21DATE", dest, order, counts[view]))


def profile_sink(spark: SparkSession, root: str) -> DataFrame:
    """Save the mentions profile, then read back its title and every table's columns and rows."""
    dest = work_dir(spark, "profiles")
    df = _with_order(feed.ingest_mentions(spark, root), S.MENTION_VIEW_COLUMNS)
    rows = []
    for saved in profile_and_save(spark, df, "mentions", "MentionTimeDate", dest, STORED_ORDER).collect():
        place = (dest, saved["view"], saved["span_label"])
        table = load_profile(spark, *place, saved["family"])
        rows.append((*place[1:], load_meta(spark, *place)["title"], saved["family"], table.columns, table.count()))
    return spark.createDataFrame(rows, "view string, span_label string, title string, family string, "
                                       "columns array<string>, rows bigint")


def profile_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality alerts of the eight views."""
    return _each_view(all_views(spark, root), lambda view, df, order: R.view_alerts(
        df.drop(*order), R.PRESETS[view]).select(F.lit(view).alias("view"), "*"))


def describe_view(view: str, df: DataFrame, order: tuple[str, ...], dest: str) -> DataFrame:
    """One row per column of a view: meaning, type, fill and direction along the stored order.

    Descriptions and the first and last rows are saved under `dest` with the view's span.
    """
    spark = df.sparkSession
    rows = stage_table(df, "described-view")
    data = rows.drop(*order)
    numbers = P.numeric_columns(data)
    meanings = R.describe_columns(data.columns)
    described = P.frame_info(data).join(P.monotonicity(rows, numbers, list(order)), "column", "left").join(
        F.broadcast(spark.createDataFrame(list(meanings.items()), "column string, description string")), "column")
    described = cut_lineage(described.select(
        F.lit(view).alias("view"), "column", "position", "data_type", "description", "n_rows", "non_null",
        "monotonic", "strict"))
    label = _span_label(data, TIME_COLUMN.get(view, "V21DATE"))
    save_profile(spark, {"dictionary": described, "samples": P.samples(rows, list(order))}, dest, view, label,
                 f"{TITLES[view]} dictionary, {label}", meanings)
    return described


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The data dictionary of the eight profiled views, saved with sample rows."""
    dest = work_dir(spark, "dictionary")
    return _each_view(all_views(spark, root), lambda view, df, order: describe_view(view, df, order, dest))
