"""Reports across the feeds: against reference SQL, and the network's scores against an exact solution."""

import numpy as np
import pytest

from feedlens.operators import network, topics
from feedlens.plans import insights, insights_sql
from tests.compare import compare, duck

PAIRS = [
    (insights.story_spread, insights_sql.SOURCE_PAIRS),
    (insights.country_relations_daily, insights_sql.COUNTRY_RELATIONS),
    (insights.event_briefs, insights_sql.EVENT_BRIEFS),
    (insights.weekly_drift, insights_sql.WEEKLY_DRIFT),
    (insights.emerging_topics, insights_sql.EMERGING_TOPICS),
    (insights.crisis_map, insights_sql.CRISIS_MAP),
    (insights.event_emotions, insights_sql.EVENT_EMOTIONS),
    (insights.feed_audit, insights_sql.FEED_AUDIT),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
@pytest.mark.parametrize("which", ["root01", "root_odd"])
def test_matches_reference(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    n_spark, n_ref, diffs = compare(job(spark, root), duck(root), sql)
    assert not diffs, diffs
    assert n_spark == n_ref


def exact_scores(records: dict[str, set]) -> dict:
    """PageRank from the linear equations of a small network."""
    names = sorted(set().union(*records.values()))
    w = np.array([[sum(a != b and {a, b} <= r for r in records.values()) for b in names] for a in names], float)
    total, n = w.sum(axis=0), len(names)
    spread = np.where(total > 0, w / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))))


def test_entity_scores(spark):
    rows = [("r1", ["A", "B", "A"], ["A"]), ("r1", ["C"], []), ("r2", ["A", "B"], []), ("r3", ["D"], []),
            ("r4", ["E", "F"], []), ("r5", ["A"], ["X", "Y"]), (None, ["A", "Z"], []), ("r6", [], [])]
    gkg = spark.createDataFrame(rows, "GKGRECORDID string, V1Persons array<string>, V1Organizations array<string>")
    records = {}
    for record, persons, organizations in rows:
        if record:
            records.setdefault(record, set()).update(
                [("person", p) for p in persons] + [("organization", o) for o in organizations])
    want = exact_scores(records)
    got = {(r.kind, r.name): r for r in network.entity_influence(gkg).collect()}
    assert got.keys() == want.keys()
    for entity, score in want.items():
        assert got[entity].score == pytest.approx(score, rel=1e-3)
        assert got[entity].n_records == sum(entity in r for r in records.values())
        assert got[entity].n_links == len(set().union(*[r for r in records.values() if entity in r]) - {entity})
    assert network.entity_influence(gkg.limit(0)).count() == 0


def test_entity_scores_sum_to_one(spark, root01):
    scores = [r.score for r in insights.entity_influence(spark, root01).collect()]
    assert sum(scores) == pytest.approx(1, abs=1e-3)


def test_emotions_of_odd_documents(spark):
    """Repeated records count again, repeated mentions don't; documents without address or mention count in all."""
    events = spark.createDataFrame([(1, "01"), (1, "01"), (1, "02"), (2, "01"), (3, None), (None, "03")],
                                   "GLOBALEVENTID long, EventRootCode string")
    mentions = spark.createDataFrame(
        [(1, "1", "a"), (1, "1", "a"), (2, "1", "a"), (2, "1", "b"), (3, "1", "c"), (None, "1", "c"), (1, "2", "c"), (1, "1", None),
         (2, "1", "d")], "GLOBALEVENTID long, MentionType string, MentionIdentifier string")
    gkg = spark.createDataFrame(
        [("a", "wc:10,c1:5,c1:1"), ("a", "wc:10,c1:2,x2:4"), ("b", "wc:4,c2:1,c3:0"), ("c", "wc:10,c1:10"), (None, "wc:5,c2:5"),
         ("d", "wc:8"), ("a", "wc:0,c1:3"), ("b", "c1:3"), ("b", None), (None, None)], "V2DocumentIdentifier string, V2GCAM string")
    want = {("01", "c1"): (4, 0.8 / 4, (0.8 / 4) / (1.8 / 6)), ("01", "c2"): (4, 0.25 / 4, (0.25 / 4) / (1.25 / 6)),
            ("01", "c3"): (4, 0.0, None), ("02", "c1"): (2, 0.8 / 2, (0.8 / 2) / (1.8 / 6))}
    got = {(r[0], r[1]): tuple(r[2:]) for r in topics.event_emotions(events, mentions, gkg).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
    assert topics.event_emotions(events, mentions, gkg.limit(0)).count() == 0


def test_emotions_read_annotations_once(spark, root01):
    """One read finds the records, one the lines that continue them."""
    text = insights.event_emotions(spark, root01)._jdf.queryExecution().executedPlan().toString()
    assert text.count("gkg_lines.parquet") == 2
