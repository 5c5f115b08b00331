"""Reports that relate the three feeds: themes by tone, events with their mentions,
mentions with the documents they cite, mention age and the best mention per event.

All are equi-joins and grouped aggregates; Spark aggregates each side partially before
any shuffle, so a hot key (an event with hundreds of mentions, a wire service with a
tenth of all documents) is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_THEMES = 30


def theme_tone_top(themes: DataFrame, k: int = TOP_THEMES) -> DataFrame:
    """The `k` most frequent themes with their mean document tone.

    Counts rows of the themes view (repeats count each time); ties go to the theme
    first in code-point order. `orderBy` + `limit` plans a per-partition top-k, so only
    `k` rows per partition reach the final merge.
    """
    return (
        themes.filter(F.col("V1Themes").isNotNull())
        .groupBy(F.col("V1Themes").alias("theme"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("V15Tone_Tone").alias("mean_tone"))
        .orderBy(F.desc("n_rows"), F.asc("theme"))
        .limit(k)
    )


def events_with_mentions(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each distinct event with its mention count, distinct sources and mean confidence.

    Mentions are reduced to one row per event before the join. Distinct sources are
    counted by first reducing to distinct (event, source) pairs, which Spark combines
    map-side, instead of a per-event set held in one task.
    """
    per_source = (
        mentions.groupBy("GLOBALEVENTID", "MentionSourceName")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Confidence").alias("conf_sum"),
             F.count("Confidence").alias("conf_n"))
    )
    per_event = per_source.groupBy("GLOBALEVENTID").agg(
        F.sum("n").alias("n_mentions"),
        F.count("MentionSourceName").alias("n_sources"),
        F.sum("conf_sum").alias("conf_sum"), F.sum("conf_n").alias("conf_n"),
    )
    ids = events.select("GLOBALEVENTID").distinct()
    return ids.join(per_event, "GLOBALEVENTID", "left").select(
        "GLOBALEVENTID",
        F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"),
        F.coalesce("n_sources", F.lit(0)).cast("bigint").alias("n_sources"),
        (F.col("conf_sum") / F.col("conf_n")).cast("double").alias("mean_confidence"),
    )


def mentions_with_documents(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Web mentions paired with the annotated documents whose identifier they cite."""
    web = mentions.filter(F.col("MentionType") == "1").select(
        "source_file", "line_no", "GLOBALEVENTID", "MentionDocTone",
        F.col("MentionIdentifier").alias("doc_id"))
    docs = gkg.select("GKGRECORDID", F.col("V15Tone")["Tone"].alias("doc_tone"),
                      F.col("V2DocumentIdentifier").alias("doc_id"))
    return web.join(docs, "doc_id").select(
        "source_file", "line_no", "GLOBALEVENTID", "MentionDocTone", "GKGRECORDID", "doc_tone")


def mention_age(mentions: DataFrame) -> DataFrame:
    """Seconds from the event's first recording to the mention; first mentions have 0."""
    age = F.unix_seconds("MentionTimeDate") - F.unix_seconds("EventTimeDate")
    return mentions.select(
        "source_file", "line_no", "GLOBALEVENTID", age.alias("age_seconds"),
        (age == 0).alias("is_first"),
        F.floor(age / F.lit(86400)).cast("bigint").alias("age_days"),
    )


def most_confident_mention(mentions: DataFrame) -> DataFrame:
    """The single highest-confidence mention of each event.

    Reduced with `min_by` over one ordered struct key: a plain aggregate that Spark
    combines partially before the shuffle, so an event with very many mentions costs
    one row per map partition rather than a sorted window over all its mentions.
    Order: confidence descending with nulls below every number, earliest mention
    time, identifier ascending with nulls last, then file and line.
    """
    kept = ["Confidence", "MentionTimeDate", "MentionSourceName", "MentionIdentifier",
            "source_file", "line_no"]
    order = F.struct(
        F.col("Confidence").isNull().alias("no_conf"), (-F.col("Confidence").cast("bigint")).alias("neg_conf"),
        F.col("MentionTimeDate").alias("time"),
        F.col("MentionIdentifier").isNull().alias("no_ident"),
        F.col("MentionIdentifier").alias("ident"),
        F.col("source_file").alias("file"), F.col("line_no").alias("line"),
    )
    best = mentions.groupBy("GLOBALEVENTID").agg(
        F.min_by(F.struct(*kept), order).alias("best"))
    return best.select("GLOBALEVENTID", *[F.col("best")[c].alias(c) for c in kept])
