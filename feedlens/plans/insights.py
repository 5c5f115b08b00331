"""Reports that draw on several feeds at once: coverage of events, relations between
countries, spread of stories, central entities, rising topics, the toll of crises, emotions, drift between two
weeks, and the way of each feed file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.parse import utc_date
from feedlens.operators import audit, coverage, drift, network, topics
from feedlens.operators import views as V
from feedlens.operators.ingest import ingest_gkg
from feedlens.plans import feed, files
from feedlens.plans.codes import codebook_dimension
from feedlens.schemas import LINE_TABLE
from feedlens.sources.tables import read_table


def story_spread(spark: SparkSession, root: str) -> DataFrame:
    """Which sources break events, which pick them up, and after how long."""
    return coverage.story_spread(feed.ingest_mentions(spark, root))


def country_relations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Cooperation and conflict between countries per day, with tone and coverage."""
    return coverage.country_relations_daily(
        feed.ingest_events(spark, root), feed.ingest_mentions(spark, root), codebook_dimension(spark, root))


def event_briefs(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its label, coverage, and the tone, themes and persons of that coverage."""
    return coverage.event_briefs(
        feed.ingest_events(spark, root), feed.ingest_mentions(spark, root), feed.ingest_gkg(spark, root),
        codebook_dimension(spark, root))


def entity_influence(spark: SparkSession, root: str) -> DataFrame:
    """Persons and organizations by their rank in the network of documents naming both."""
    return network.entity_influence(feed.ingest_gkg(spark, root))


def _in_second_week(first_day: str) -> Column:
    """False in the week from `first_day`, true in the week after it, null outside both."""
    day = F.date_diff(utc_date("slot_ts"), F.lit(first_day).cast("date"))
    return F.when(day.between(0, 13), day >= 7)


def drift_between_weeks(spark: SparkSession, root: str, first_day: str) -> DataFrame:
    """Drift of every column of the main views from the week of `first_day` to the next one."""
    views = {
        "events": V.events_view(feed.ingest_events(spark, root), ("slot_ts",)),
        "mentions": V.mentions_view(feed.ingest_mentions(spark, root), ("slot_ts",)),
        "gkg_main": V.gkg_main_view(feed.ingest_gkg(spark, root), ("slot_ts",)),
    }
    parts = [drift.column_drift(df, _in_second_week(first_day)).select(F.lit(view).alias("view"), "*")
             for view, df in views.items()]
    return reduce(DataFrame.unionByName, parts)


def weekly_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift between the weeks from 4 and from 11 March 2024."""
    return drift_between_weeks(spark, root, "2024-03-04")


def emerging_topics(spark: SparkSession, root: str) -> DataFrame:
    """Themes, persons and organizations whose coverage in an hour rises above their own past week."""
    return topics.emerging_topics(feed.ingest_gkg(spark, root))


def crisis_map(spark: SparkSession, root: str) -> DataFrame:
    """How many people were reported hurt, detained or displaced at each place."""
    return topics.crisis_map(feed.explode_counts(spark, root))


def event_emotions(spark: SparkSession, root: str) -> DataFrame:
    """The emotions that the coverage of each kind of event carries."""
    return topics.event_emotions(feed.ingest_events(spark, root), feed.ingest_mentions(spark, root),
                                 ingest_gkg(read_table(spark, root, LINE_TABLE["gkg"]), ("V2GCAM",)))


def feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where each expected feed file was lost, if it was, and how late it came."""
    lines = {table: read_table(spark, root, name) for table, name in LINE_TABLE.items()}
    notices, arrivals, listing = (read_table(spark, root, x) for x in ("update_notices", "file_arrivals", "file_listing"))
    return audit.feed_audit(files.slot_manifest(spark, root), lines, notices, arrivals, listing, files.STORE_ROOT)
