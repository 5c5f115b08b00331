"""The network of persons and organizations that documents name together, and who is central in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import Scratch, stage_table

DAMPING = 0.85
TOLERANCE = 5e-4
STEPS = 5


def named_entities(gkg: DataFrame) -> DataFrame:
    """Distinct `(record, entity)`; an entity is a struct of its kind and name."""
    def entities(kind: str, column: str):
        return F.transform(column, lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("name")))

    both = F.concat(entities("person", "V1Persons"), entities("organization", "V1Organizations"))
    return (gkg.where("GKGRECORDID IS NOT NULL")
            .select(F.col("GKGRECORDID").alias("record"), F.explode(F.array_distinct(both)).alias("entity"))
            .distinct())


def entity_network(named: DataFrame) -> DataFrame:
    """One row per linked pair `(a, b)`, a before b, with the number of records naming both."""
    left, right = named.withColumnRenamed("entity", "a"), named.withColumnRenamed("entity", "b")
    return left.join(right, "record").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def entity_influence(gkg: DataFrame) -> DataFrame:
    """Records, links and PageRank of each entity; the network stays as a table of its own.

    Scores are iterated as score / weight of the entity's links. In that form each step of an
    undirected network shrinks the largest error by the damping factor, so the change over the
    last steps bounds the error that is left; iteration ends once it is below `TOLERANCE` of the
    smallest value. Entities without links all have the same score, which is known beforehand.
    """
    spark = gkg.sparkSession
    with Scratch(spark, "entity-influence") as scratch:
        named = scratch.table(named_entities(gkg))
        network = stage_table(entity_network(named), "entity-network")
        links = scratch.table(network.unionByName(
            network.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")))
        entities = scratch.table(
            named.groupBy("entity").agg(F.count(F.lit(1)).alias("n_records"))
            .join(links.groupBy(F.col("a").alias("entity")).agg(
                F.count(F.lit(1)).alias("n_links"), F.sum("weight").alias("total")), "entity", "left"))
        n, linked, weights = entities.agg(F.count(F.lit(1)), F.count("total"), F.sum("total")).first()
        base = (1 - DAMPING) / (n - DAMPING * (n - linked)) if n else 0.0
        scores = scratch.table(entities.where("total IS NOT NULL").select(
            F.col("entity").alias("a"), F.lit((1 - base * (n - linked)) / (weights or 1)).alias("y")))
        left = DAMPING ** STEPS / (1 - DAMPING ** STEPS)
        while linked:
            new = scores
            for _ in range(STEPS):
                new = links.join(new, "a").groupBy(F.col("b").alias("a")).agg(
                    ((base + DAMPING * F.sum(F.col("weight") * F.col("y"))) / F.sum("weight")).alias("y"))
            new = scratch.table(new)
            change, least = new.join(scores.withColumnRenamed("y", "old"), "a").agg(
                F.max(F.abs(F.col("y") - F.col("old"))), F.min("y")).first()
            scores = new
            if change * left <= TOLERANCE * least:
                break
        return scratch.result(
            entities.join(scores.withColumnRenamed("a", "entity"), "entity", "left").select(
                "entity.kind", "entity.name", "n_records", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce(F.col("y") * F.col("total"), F.lit(base)).alias("score")))
