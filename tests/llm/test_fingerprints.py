"""Fingerprints against full shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from feedlens.llm import fingerprints as P

WORD = re.compile("[^\x20\x09-\x0D]+")
SMALL = 40


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    """Made-up texts that share a known part."""
    def words(a, b):
        return " ".join(f"W{k}" for k in range(a, b))

    rows = [(1, words(0, 3000), words(1000, 4000)), (2, words(0, 30), words(10, 34)), (3, words(0, 2000), words(0, 100)),
            (4, "one two", "ONE\ttwo"), (5, None, " \n"), (6, "", "word"), (7, "x" * 300_000, "x" * 300_000), (8, words(0, 900), words(5000, 6000))]
    return spark.createDataFrame(rows, "doc_id long, a string, b string").select(
        "*", P.fingerprint("a").alias("print_a"), P.fingerprint("b").alias("print_b"))


def test_estimates_are_near_the_truth(pairs):
    found = pairs.select("*", P.resemblance("print_a", "print_b").alias("alike"), P.containment("print_a", "print_b").alias("inside"),
                         P.distinct_shingles("print_a").alias("n")).collect()
    for x in found:
        a, b = _shingles(x.a), _shingles(x.b)
        exact = len(a | b) <= P.SIZE
        assert x.alike == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=1e-9 if exact else 0.15)
        assert x.inside is None if not a else x.inside == pytest.approx(len(a & b) / len(a), abs=1e-9 if exact else 0.25)
        assert x.n == pytest.approx(len(a), rel=1e-9 if len(a) < P.SIZE else 0.3)


def test_merged_parts_equal_the_whole(spark):
    texts = [" ".join(f"w{k * j % 997}" for k in range(j, j + 200)) for j in range(1, 9)]
    rows = [(j % 2, x) for j, x in enumerate(texts)] + [(0, None), (2, "")]
    docs = spark.createDataFrame(rows, "source int, text string").withColumn("print", P.fingerprint("text", size=SMALL))
    groups = {x.source: x.print for x in P.merge_groups(docs, ["source"], "print", SMALL).collect()}
    assert set(groups) == {0, 1}
    for source, merged in groups.items():
        prints = [x.print for x in docs.where(F.col("source") == source).collect()]
        assert merged == sorted(set(sum(prints, [])))[:SMALL]
    two = docs.limit(1).select("print").crossJoin(docs.where("source = 1").limit(1).select(F.col("print").alias("other")))
    both = two.select("print", "other", P.merge("print", "other", SMALL).alias("merged")).first()
    assert both.merged == sorted({*both.print, *both.other})[:SMALL]


def test_equal_texts_have_equal_fingerprints(pairs):
    found = {x.doc_id: x for x in pairs.select("doc_id", P.as_text("print_a").alias("a"), P.as_text("print_b").alias("b")).collect()}
    assert all(found[k].a == found[k].b for k in (4, 5, 7)) and found[5].a == "" and len(found[7].a) == 16
    assert found[1].a != found[1].b and len(found[1].a) == 16 * P.SIZE
