"""Profile jobs over the cleaned views of a folder of raw feed tables.

Views: `events` (33 columns), `mentions` (9), `gkg_main` (11), and the five exploded
annotation views. Each job returns one statistic family as a small long table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas as S
from feedlens.operators import profile as P
from feedlens.operators import views as V
from feedlens.plans import feed
from feedlens.session import stage_table

MENTION_NUMERIC = ["GLOBALEVENTID", "Confidence", "MentionDocTone"]
MENTION_TEXT = ["MentionType", "MentionSourceName", "MentionIdentifier"]
STORED_ORDER = ["slot_ts", "source_file", "line_no"]
TONE_COLUMNS = [c for c in S.GKG_MAIN_COLUMNS if c.startswith("V15Tone_")]
# Time column of each main view.
VIEW_TIME = {"events": "DATEADDED", "mentions": "MentionTimeDate", "gkg_main": "V21DATE"}


def staged(df: DataFrame) -> DataFrame:
    """Write the cleaned view once as a Parquet table under the checkpoint root, so
    statistics that scan it several times read only their columns of the written copy
    instead of re-running the cleaning."""
    return stage_table(df, "profile-view")


def cleaned_events(spark: SparkSession, root: str) -> DataFrame:
    return V.events_view(feed.ingest_events(spark, root))


def cleaned_mentions(spark: SparkSession, root: str) -> DataFrame:
    return V.mentions_view(feed.ingest_mentions(spark, root))


# The main views as they are cleaned, for statistics that read a few columns once.
CLEANED_VIEWS = {"events": cleaned_events, "mentions": cleaned_mentions, "gkg_main": feed.gkg_main_view}


def events_view(spark: SparkSession, root: str) -> DataFrame:
    return staged(cleaned_events(spark, root))


def mentions_view(spark: SparkSession, root: str) -> DataFrame:
    return staged(cleaned_mentions(spark, root))


def gkg_main(spark: SparkSession, root: str) -> DataFrame:
    return staged(feed.gkg_main_view(spark, root))


def mentions_rows(spark: SparkSession, root: str) -> DataFrame:
    return staged(feed.ingest_mentions(spark, root))


MAIN_VIEWS = {"events": events_view, "mentions": mentions_view, "gkg_main": gkg_main}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def time_span(spark: SparkSession, root: str) -> DataFrame:
    return _union([
        P.time_span(CLEANED_VIEWS[view](spark, root), col).select(F.lit(view).alias("view"), "*")
        for view, col in VIEW_TIME.items()])


def frame_info(spark: SparkSession, root: str) -> DataFrame:
    return P.frame_info(cleaned_mentions(spark, root))


def profile_column_kinds(spark: SparkSession, root: str) -> DataFrame:
    return _union([P.column_kinds(make(spark, root)).select(F.lit(view).alias("view"), "*")
                   for view, make in MAIN_VIEWS.items()])


def profile_overview(spark: SparkSession, root: str) -> DataFrame:
    out = []
    for view, make in MAIN_VIEWS.items():
        df = make(spark, root)
        out.append(P.overview(df, P.column_kinds(df)).select(F.lit(view).alias("view"), "*"))
    return _union(out)


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    return P.missing(cleaned_events(spark, root))


def profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_stats(mentions_view(spark, root))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    df = events_view(spark, root)
    return P.numeric_summary(df, P.numeric_columns(df))


def profile_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.quantiles(mentions_view(spark, root), MENTION_NUMERIC)


def profile_histogram(spark: SparkSession, root: str) -> DataFrame:
    return P.numeric_histogram(gkg_main(spark, root), TONE_COLUMNS)


def profile_frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    gkg = staged(feed.ingest_gkg(spark, root))
    counts = P.value_counts(V.explode_themes(gkg), ["V1Themes"]).unionByName(
        P.value_counts(V.gkg_main_view(gkg), ["V2SourceCommonName"]))
    return P.frequency_histogram(counts, k=50)


def profile_datetime(spark: SparkSession, root: str) -> DataFrame:
    return P.datetime_profile(mentions_view(spark, root), ["EventTimeDate", "MentionTimeDate"])


def profile_boolean(spark: SparkSession, root: str) -> DataFrame:
    events = P.boolean_counts(cleaned_events(spark, root), ["IsRootEvent"])
    mentions = P.boolean_counts(cleaned_mentions(spark, root), ["InRawText"])
    return (events.select(F.lit("events").alias("view"), "*")
            .unionByName(mentions.select(F.lit("mentions").alias("view"), "*")))


def profile_url(spark: SparkSession, root: str) -> DataFrame:
    return P.url_top_parts(events_view(spark, root), ["SOURCEURL"]).unionByName(
        P.url_top_parts(mentions_view(spark, root), ["MentionIdentifier"]))


def profile_uniformity(spark: SparkSession, root: str) -> DataFrame:
    return P.uniformity(mentions_view(spark, root))


def profile_pearson(spark: SparkSession, root: str) -> DataFrame:
    df = events_view(spark, root)
    return P.pearson(df, P.numeric_columns(df))


def profile_spearman(spark: SparkSession, root: str) -> DataFrame:
    return P.spearman(mentions_view(spark, root), MENTION_NUMERIC)


def profile_interactions(spark: SparkSession, root: str) -> DataFrame:
    others = TONE_COLUMNS + ["V21DATE"]
    return P.interactions(gkg_main(spark, root), ["V15Tone_Tone", "V21DATE"], others)


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    df = mentions_view(spark, root)
    first = ["GLOBALEVENTID", "MentionTimeDate", "MentionIdentifier"]
    order = [F.col(c).asc_nulls_first() for c in first + [c for c in df.columns
                                                          if c not in first]]
    return P.duplicates(df, order)


def profile_monotonicity(spark: SparkSession, root: str) -> DataFrame:
    return P.monotonicity(mentions_rows(spark, root), MENTION_NUMERIC, STORED_ORDER)


def profile_top_values(spark: SparkSession, root: str) -> DataFrame:
    return P.top_values(mentions_view(spark, root), MENTION_TEXT, k=30)


def profile_extreme_values(spark: SparkSession, root: str) -> DataFrame:
    df = events_view(spark, root)
    return P.extreme_values(df, P.numeric_columns(df), k=10)


def profile_samples(spark: SparkSession, root: str) -> DataFrame:
    rows = mentions_rows(spark, root)
    return P.samples(rows, STORED_ORDER).select(
        "end", "rank", "source_file", "line_no", *S.MENTION_VIEW_COLUMNS)


def profile_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return P.quantiles_approx(feed.explode_locations(spark, root),
                              ["V1Locations_Latitude", "V1Locations_Longitude"])


def profile_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    gkg = staged(feed.ingest_gkg(spark, root))
    parts = [
        ("mentions", P.distinct_approx(mentions_view(spark, root),
                                       ["MentionSourceName", "MentionIdentifier"])),
        ("gkg_main", P.distinct_approx(V.gkg_main_view(gkg), ["V2DocumentIdentifier"])),
        ("themes", P.distinct_approx(V.explode_themes(gkg), ["V1Themes"])),
    ]
    return _union([df.select(F.lit(view).alias("view"), "*") for view, df in parts])
