"""Hard negatives against a ranking of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, id string"


def _expected(rows, anchors, positives=5, negatives=5):
    found = set()
    for a, x, label in rows:
        if a not in anchors:
            continue
        ranked = sorted((-int(np.dot(x, y)), b, other == label) for b, y, other in rows if b != a and len(x) == len(y))
        for score, b, _ in [r for r in ranked if r[2]][:positives]:
            fit = [r for r in ranked if not r[2] and -80 * score <= -100 * r[0] <= -100 * score][:negatives]
            found |= {(a, b, k + 1, c, -score, -s) for k, (s, c, _) in enumerate(fit)}
    return found


@pytest.mark.parametrize("clustered", [False, True])
def test_negatives_match_a_full_ranking(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 3)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 8)) * rng.uniform(0.1, 2, (400, 1))
    if clustered:
        vectors = vectors[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * 0.05
    # Ties, a zero vector, vectors of another length, and a label with most rows.
    vectors[50:60], vectors[60] = vectors[40], 0
    labels = np.minimum(rng.integers(0, 8, 400), 3)
    rows = [(k, x.tolist() if k < 380 else x[:5].tolist(), int(y)) for k, (x, y) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1), (1001, [1.0] * 7 + [None], 1), (1002, [1.0] * 7 + [float("inf")], 2), (1003, [], 2), (1004, [9.0] * 8, None),
           (None, [9.0] * 8, 1), rows[20], rows[21]]
    table = spark.createDataFrame([(*x, 1, "x") for x in rows + odd], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    whole = [(k, np.floor(256 * np.array(x)).astype(int).tolist(), y) for k, x, y in rows]
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _expected(whole, range(0, 400, 10))


def test_feasible_ranges_keep_every_row_that_can_score():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 6))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # A length bucket: all rows are about as long.
    vectors = units * rng.uniform(0.95, 1, (200, 1))
    bucket = hard_negatives.Bucket("", np.arange(200), vectors, np.argsort(units, axis=0).T)
    fewest = 200
    for anchor in rng.normal(size=(50, 6)):
        scores, length = vectors @ anchor, np.linalg.norm(anchor)
        for needed in (-1.0, 0.0, *np.quantile(scores, [0.5, 0.9, 1])):
            rows = bucket.candidates(anchor, length, needed)
            assert set(np.flatnonzero(scores >= needed)) <= set(rows)
            fewest = min(fewest, len(rows))
    assert fewest < 20


def test_tasks_get_rows_one_by_one(spark, monkeypatch):
    """No task gets anchors and buckets paired up: what goes into it grows with the rows, not with their pairs."""
    _searched, seen, given = hard_negatives._searched, spark.sparkContext.accumulator(0), []

    def searched(*settings):
        run = _searched(*settings)

        def bytes_added(batch):
            seen.add(batch.nbytes)
            return batch

        return lambda batches: run(map(bytes_added, batches))

    monkeypatch.setattr(hard_negatives, "_searched", searched)
    rng = np.random.default_rng(4)
    for n in (500, 1000):
        table = spark.createDataFrame([(k, x.tolist(), k % 3) for k, x in enumerate(rng.normal(size=(n, 8)))],
                                      "vec_id long, embedding array<double>, label int")
        before = seen.value
        hard_negatives.hard_negatives(table, F.col("vec_id") % 2 == 0)
        given.append(seen.value - before)
    assert 0 < given[1] <= 2.2 * given[0]


def test_anchors_in_several_groups(spark, monkeypatch):
    """Groups of anchors and parts of the rows together find what one task finds."""
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(k, x.tolist(), k % 3) for k, x in enumerate(rng.normal(size=(300, 8)))],
                                  "vec_id long, embedding array<double>, label int")
    whole = set(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()))
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)
    assert whole and set(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == whole


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
