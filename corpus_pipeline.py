"""Raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage is a function of (spark, docs, sf_dir) that gets the documents its predecessor
kept. All stages but the last return them with the columns of the documents table; the last
returns the token ids of each document and the text they decode to. `run` writes each stage's result as Parquet under the
session's checkpoint folder and reads it again, so a lost executor costs one stage at most.

Stages decide about rows, not ids: a doc_id may repeat, with the same text or another, or be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import exact_duplicates, mixture, near_duplicates, pieces, quality
from feedlens.llm.queries import tokenizer_file
from feedlens.session import stage_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as rows (row_key, doc): a unique key that stays the same whenever they are read, and all their
    columns in one, so that no name can clash with those that a stage needs."""
    return stage_table(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")), "documents")


def _texts(rows: DataFrame) -> DataFrame:
    """Texts under their row's key, for operators that tell documents apart by doc_id."""
    return rows.select(F.col("row_key").alias("doc_id"), "doc.text")


def _one_of_each(rows: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """The chosen row of each group. `groups` has row_key and group; `chosen` aggregates the
    doc_id and row_key of a group's rows to a struct with the row_key that stays."""
    kept = (groups.join(rows.select("row_key", "doc.doc_id"), "row_key").groupBy("group").agg(chosen.alias("chosen"))
            .select("chosen.row_key"))
    return rows.join(kept, "row_key", "left_semi").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifier doesn't reject. A null or empty text is judged by what is
    known of the document besides."""
    return quality.keep_good(docs, quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = _keyed(docs)
    groups = exact_duplicates.exact_duplicates(_texts(rows)).select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", "row_key")))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (0.8 of all five-word shingles): the one
    with the smallest id."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    return _one_of_each(rows, groups, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the 5:2:1 mixture of their sources takes them. Those without words are never taken."""
    rows = _keyed(docs)
    copies = mixture.mix_sources(rows.select("row_key", "doc.doc_id", "doc.source", "doc.text"), row_key="row_key")
    taken = copies.where("copies > 0").select("row_key", F.explode(F.sequence(F.lit(1), "copies")))
    return rows.join(taken, "row_key").select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with an end id, and the text that they decode to. A null or empty text has
    the end id alone."""
    return pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("MinHash near-dedup", distinct_contents),
    ("mixing sources to target weights", mixed_sources),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order on the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
