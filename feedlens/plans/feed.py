"""Cleaning jobs and relational reports over a folder of raw feed tables.

Every function takes a Spark session and the folder holding the raw tables
(`event_lines`, `mention_lines`, `gkg_lines`, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import ingest as I
from feedlens.operators import relations as R
from feedlens.operators import repair, views as V
from feedlens.sources.tables import read_table


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_lines")


def mention_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mention_lines")


def gkg_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gkg_lines")


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed event records with lineage; malformed lines are left out."""
    return I.ingest_events(event_lines(spark, root))


def ingest_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Typed mention records with lineage; malformed lines are left out."""
    return I.ingest_mentions(mention_lines(spark, root))


def ingest_gkg(spark: SparkSession, root: str) -> DataFrame:
    """Typed annotation records with parsed lists and tone."""
    return I.ingest_gkg(gkg_lines(spark, root))


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return I.event_rejects(event_lines(spark, root))


def mention_rejects(spark: SparkSession, root: str) -> DataFrame:
    return I.mention_rejects(mention_lines(spark, root))


def gkg_rejects(spark: SparkSession, root: str) -> DataFrame:
    return I.gkg_rejects(gkg_lines(spark, root))


def repair_split_records(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_split_records(gkg_lines(spark, root))


def gkg_main_view(spark: SparkSession, root: str) -> DataFrame:
    return V.gkg_main_view(ingest_gkg(spark, root))


def explode_locations(spark: SparkSession, root: str) -> DataFrame:
    return V.explode_locations(ingest_gkg(spark, root))


def explode_counts(spark: SparkSession, root: str) -> DataFrame:
    return V.explode_counts(ingest_gkg(spark, root))


def explode_themes(spark: SparkSession, root: str) -> DataFrame:
    return V.explode_themes(ingest_gkg(spark, root))


def explode_persons(spark: SparkSession, root: str) -> DataFrame:
    return V.explode_persons(ingest_gkg(spark, root))


def explode_organizations(spark: SparkSession, root: str) -> DataFrame:
    return V.explode_organizations(ingest_gkg(spark, root))


def theme_tone_top30(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most covered themes and their mean document tone."""
    return R.theme_tone_top(explode_themes(spark, root))


def events_with_mentions(spark: SparkSession, root: str) -> DataFrame:
    return R.events_with_mentions(ingest_events(spark, root), ingest_mentions(spark, root))


def mentions_with_documents(spark: SparkSession, root: str) -> DataFrame:
    return R.mentions_with_documents(ingest_mentions(spark, root), ingest_gkg(spark, root))


def mention_age(spark: SparkSession, root: str) -> DataFrame:
    return R.mention_age(ingest_mentions(spark, root))


def most_confident_mention(spark: SparkSession, root: str) -> DataFrame:
    return R.most_confident_mention(ingest_mentions(spark, root))
