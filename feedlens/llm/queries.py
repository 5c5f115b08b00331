"""Corpus jobs over a folder of tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (embeddings, exact_duplicates, language, mixture, near_duplicates, pieces, quality,
                          secrets, token_store, toxicity)
from feedlens.session import work_dir

BASE_SECRETS = ("assign", "access", "hex")
TOXIC = 0.7
END_ID = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in `folder`, or else in TOKENIZER_DIR. It travels to the
    executors with the job, which need no copy of the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates.near_duplicates(_table(spark, root, "documents"), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise the corpus into compressed files, then read them back: the position, token
    count and checksum of each document's ids."""
    path = work_dir(spark, "tokens")
    definition = tokenizer_file("word_bpe_49k.json").decode()
    token_store.write_tokens(_table(spark, root, "documents"), path, definition, END_ID)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into pieces and decode it again: token count and digests of both."""
    model = tokenizer_file("piece_bpe_32k.model")
    tokens = pieces.encode_documents(_table(spark, root, "documents"), model)
    return pieces.decode_documents(tokens, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_duplicates.exact_duplicates(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs, held_out = _table(spark, root, "documents"), language.fold("doc_id", 4) == 2
    filters = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_SECRETS))
    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in BASE_SECRETS]
    return secrets.find_secrets(_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 5:2:1 mixture of the sources takes."""
    return mixture.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from two of three folds."""
    docs, held_out = _table(spark, root, "documents"), language.fold("doc_id", 3) == 1
    model = toxicity.learn_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_embeddings(_table(spark, root, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = _table(spark, root, "documents")
    model = quality.learn_quality(docs, _table(spark, root, "labels"))
    return quality.score_quality(docs, model).withColumn("good", F.col("score") >= 0.5)
