"""What the annotated documents report: topics on the rise, the human toll at places, and emotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK_HOURS = 168
TOPICS = {"theme": "V1Themes", "person": "V1Persons", "organization": "V1Organizations"}
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def emerging_topics(gkg: DataFrame) -> DataFrame:
    """Each topic's documents per hour beside what its share in the 168 hours before leads to expect.

    The share counts hours without documents too, so gaps in the feed don't shift the week. `surge` is the
    excess in units of the expected number's root; it is null without expectation.
    """
    hour = F.floor(F.unix_seconds("slot_ts") / F.lit(3600))
    rows = gkg.where("slot_ts IS NOT NULL").withColumn("hour", hour)

    def topics(kind: str) -> Column:
        return F.transform(F.array_distinct(TOPICS[kind]), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("topic")))

    named = rows.select("hour", F.explode(F.flatten(F.array(*map(topics, TOPICS)))).alias("named"))
    counts = named.groupBy("named.kind", "named.topic", "hour").agg(F.count(F.lit(1)).alias("n_documents"))
    topic = Window.partitionBy("kind", "topic").orderBy("hour")
    counts = counts.withColumns({
        "before": F.coalesce(F.sum("n_documents").over(topic.rangeBetween(-WEEK_HOURS, -1)), F.lit(0)),
        "is_new": F.lag("hour").over(topic).isNull()})

    # All documents of an hour and of the week before it: each hour adds to the next 168.
    hours = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"))
    week = (hours.select("rows", F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + WEEK_HOURS)).alias("hour"))
            .groupBy("hour").agg(F.sum("rows").alias("rows_before")))
    expected = F.col("rows") * F.col("before") / F.col("rows_before")
    return (counts.join(hours.join(week, "hour", "left"), "hour").withColumn("expected", expected).select(
        "kind", "topic", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "n_documents", "expected",
        ((F.col("n_documents") - F.col("expected")) / F.sqrt(F.nullif("expected", F.lit(0.0)))).alias("surge"), "is_new"))


def _most_frequent(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The most frequent values of some columns for each key, the smallest of equally frequent ones."""
    counts = rows.dropna(subset=list(columns)).groupBy(key, *columns).agg((-F.count(F.lit(1))).alias("less"))
    best = counts.groupBy(key).agg(F.min(F.struct("less", *columns)).alias("best"))
    return best.select(key, *[F.col(f"best.{c}").alias(c) for c in columns])


def crisis_map(counts: DataFrame) -> DataFrame:
    """How many people were said to be affected, per kind of count and place.

    `counts` are the exploded counts of annotation records. A report is a number of one kind that a document gives for a
    place; repeated records don't repeat it. The place is known by its feature id, and shown under its most
    frequent name and coordinates.
    """
    rows = counts.select(
        F.col("V1Counts_CountType").alias("count_type"), F.col("V1Counts_LocationFeatureID").alias("feature_id"),
        F.col("V1Counts_Count").alias("number"), F.col("V2DocumentIdentifier").alias("document"), "V21DATE",
        F.col("V1Counts_LocationFullName").alias("place_name"), F.col("V1Counts_LocationLatitude").alias("latitude"),
        F.col("V1Counts_LocationLongitude").alias("longitude")).dropna(subset=["count_type", "feature_id", "number", "document"])
    reports = rows.groupBy("count_type", "feature_id", "number", "document").agg(
        F.min("V21DATE").alias("first_date"), F.max("V21DATE").alias("last_date"))
    toll = reports.groupBy("count_type", "feature_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_distinct("document").alias("n_documents"),
        F.min("number").alias("lowest"), F.percentile("number", F.lit(0.5)).alias("median"), F.max("number").alias("highest"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    return (toll.join(_most_frequent(rows, "feature_id", "place_name"), "feature_id", "left")
            .join(_most_frequent(rows, "feature_id", "latitude", "longitude"), "feature_id", "left")
            .select("count_type", "feature_id", "place_name", "latitude", "longitude", "n_reports", "n_documents",
                    "lowest", "median", "highest", "first_date", "last_date"))


def emotion_scores(text: Column) -> Column:
    """The `key:number` items of an emotion score list as (key, number); malformed items are left out."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ",", -1), lambda x: F.split(x, ":", -1))
    good = F.filter(items, lambda x: (F.size(x) == 2) & F.coalesce(F.get(x, F.lit(1)).rlike(NUMBER), F.lit(False)))
    return F.transform(good, lambda x: F.struct(x[0].alias("key"), x[1].cast("double").alias("number")))


def event_emotions(events: DataFrame, mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Mean density of each emotion in the documents that cover a kind of event, beside its density in all documents.

    `gkg` has `V2GCAM`: the word count `wc` and the matching words per emotion (keys starting with `c`). A density is
    their ratio, 0 for an emotion that a document doesn't list. Documents without a word count are left out.
    """
    codes = events.where("EventRootCode IS NOT NULL").select("GLOBALEVENTID", "EventRootCode").distinct()
    covered = (mentions.where("MentionType = '1'").select("GLOBALEVENTID", F.col("MentionIdentifier").alias("V2DocumentIdentifier"))
               .join(codes, "GLOBALEVENTID"))
    # Each document also counts once without a code, which gives the means over all documents.
    kinds = covered.select("V2DocumentIdentifier", F.explode(F.array("EventRootCode", F.lit(None))).alias("event_root_code")).distinct()
    scored = gkg.select("V2DocumentIdentifier", emotion_scores(F.col("V2GCAM")).alias("scores"))
    words = F.aggregate(F.filter("scores", lambda x: x["key"] == "wc"), F.lit(0.0), lambda n, x: n + x["number"])
    emotions = F.filter("scores", lambda x: x["key"].startswith("c"))
    documents = scored.select("V2DocumentIdentifier", words.alias("words"), emotions.alias("emotions"))
    # The item without a key stands for the document itself.
    items = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(0.0).alias("number"))), "emotions")
    sums = (documents.join(kinds, "V2DocumentIdentifier", "left")
            .select("event_root_code", "words", F.explode(F.when(F.col("words") > 0, items)).alias("x"))
            .groupBy("event_root_code", F.col("x.key").alias("dimension"))
            .agg(F.sum(F.col("x.number") / F.col("words")).alias("density"), F.count(F.lit(1)).alias("n")))
    n_documents = F.max(F.when(F.col("dimension").isNull(), F.col("n"))).over(Window.partitionBy("event_root_code"))
    means = sums.withColumn("n_documents", n_documents).withColumn("mean_density", F.col("density") / F.col("n_documents"))
    overall = F.max(F.when(F.col("event_root_code").isNull(), F.col("mean_density"))).over(Window.partitionBy("dimension"))
    return (means.withColumn("lift", F.col("mean_density") / F.nullif(overall, F.lit(0.0)))
            .where("event_root_code IS NOT NULL AND dimension IS NOT NULL")
            .select("event_root_code", "dimension", "n_documents", "mean_density", "lift"))
