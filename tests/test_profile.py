"""Profile statistics on small literal columns, including constant, empty and odd inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.operators import profile as P

X = [1, 2, 2, 3, 10, None]
Y = [2, 1, 4, 3, 5, 7]


@pytest.fixture(scope="module")
def xy(spark):
    rows = [(float(x) if x is not None else None, float(y)) for x, y in zip(X, Y)]
    return spark.createDataFrame(rows, "x double, y double")


def by_column(df, col="column"):
    return {r[col]: r for r in df.collect()}


def test_counts_and_moments(xy):
    d = by_column(P.distinct_stats(xy, ["x"]))["x"]
    assert (d.n, d.n_distinct, d.n_unique) == (5, 4, 3)
    m = by_column(P.missing(xy, ["x"]))["x"]
    assert m.n_missing == 1
    s = by_column(P.numeric_summary(xy, ["x"]))["x"]
    assert math.isclose(s.mean, 3.6) and math.isclose(s.variance, 13.3)
    assert math.isclose(s.skewness, 2.028699, rel_tol=1e-6)
    assert math.isclose(s.kurtosis, 4.272147, rel_tol=1e-6)


def test_quantiles_both_paths(xy):
    q = by_column(P.quantiles(xy, ["x"]))["x"]
    assert [q.q05, q.q25, q.q50, q.q75, q.q95] == pytest.approx([1.2, 2, 2, 3, 8.6])
    assert q.mad == pytest.approx(1.0)
    counts = P.numeric_value_counts(xy, ["x"])
    bucketed = {r.p: r.q for r in P._exact_quantiles(counts, P.QUANTILES).collect()}
    assert [bucketed[p] for p in P.QUANTILES] == pytest.approx([1.2, 2, 2, 3, 8.6])


def test_correlations_with_gaps_and_large_numbers(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3))
    table = pd.DataFrame({"a": x[:, 0] + 1e9, "b": x[:, 1], "c": x[:, 2], "same": 7.1, "once": [1.5] + [None] * 399})
    table.loc[rng.random(400) < 0.2, "b"] = None
    df = spark.createDataFrame(table).replace(float("nan"), None)
    found = {(r.column_a, r.column_b): r for r in P.pearson(df, df.columns).collect()}
    for (a, b), r in found.items():
        both = table[[a, b]].dropna()
        assert r.n == len(both)
        expected = both[a].corr(both[b]) if len(both) > 1 and both.nunique().min() > 1 else None
        assert r.pearson == (pytest.approx(expected, abs=1e-9) if expected is not None else None)


def test_infinite_values_have_no_bin(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 2.0, 3.0, math.inf, -math.inf, math.nan)], "x double")
    bins = P.numeric_histogram(df, ["x"]).collect()
    assert sorted(r.lower for r in bins) == pytest.approx([1, 1 + 2 / 3, 1 + 4 / 3]) and {r["count"] for r in bins} == {1}
    assert P.numeric_summary(df, ["x"]).first().n_infinite == 2


def test_values_at_positions_of_repeated_values(spark):
    """Groups that span several sorted parts, and parts with several batches; equal values needn't be combined first."""
    rng = np.random.default_rng(3)
    rows = [(g, float(x), int(f)) for g, n in (("a", 900), ("b", 1), ("c", 300)) for x, f in zip(rng.integers(0, 50, n), rng.integers(1, 4, n))]
    counts = spark.createDataFrame(rows, "column string, x double, freq long")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = {(r.column, r.p): r.q for r in P._exact_quantiles(counts, P.QUANTILES).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    for g in "abc":
        values = np.repeat(*np.array([(x, f) for c, x, f in rows if c == g], dtype=int).T)
        assert [found[g, p] for p in P.QUANTILES] == pytest.approx(np.quantile(values, P.QUANTILES))


def test_correlations(xy):
    assert by_column(P.pearson(xy, ["x", "y"]), "column_a")["x"].pearson == pytest.approx(
        0.737043, rel=1e-5)
    assert by_column(P.spearman(xy, ["x", "y"]), "column_a")["x"].spearman == pytest.approx(
        0.666886, rel=1e-5)


def test_histogram_rule(xy):
    bins = sorted((r.bin, r["count"]) for r in P.numeric_histogram(xy, ["x"], max_bins=4).collect())
    assert bins == [(1, 4), (2, 0), (3, 0), (4, 1)]


def test_constant_all_null_empty_and_single(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None)], "c double, n double")
    s = by_column(P.numeric_summary(df, ["c", "n"]))
    assert s["c"].variance == 0 and s["c"].skewness is None and s["c"].cv == 0
    assert s["n"].n == 0 and s["n"].mean is None
    h = P.numeric_histogram(df, ["c", "n"]).collect()
    assert [(r.column, r.bin, r["count"]) for r in h] == [("c", 1, 2)]
    assert by_column(P.pearson(df, ["c", "n"]), "column_a")["c"].pearson is None
    empty = spark.createDataFrame([], "c double")
    assert by_column(P.missing(empty))["c"].p_missing is None
    assert by_column(P.quantiles(empty, ["c"]))["c"].q50 is None
    one = spark.createDataFrame([(4.0,)], "c double")
    assert by_column(P.quantiles(one, ["c"]))["c"].q95 == 4.0
    assert by_column(P.monotonicity(one.withColumn("k", F.lit(1)), ["c"], ["k"]))["c"].monotonic \
        == "constant"


def test_nan_and_infinity(spark):
    df = spark.createDataFrame([(float("inf"),), (1.0,), (0.0,), (-2.0,)], "v double")
    s = by_column(P.numeric_summary(df, ["v"]))["v"]
    assert (s.n_infinite, s.n_zeros, s.n_negative) == (1, 1, 1)


def test_top_values_tie_at_cut_and_totals(spark):
    rows = [("b",), ("a",), ("c",), ("c",), (None,), ("d",)]
    df = spark.createDataFrame(rows, "t string")
    got = P.top_values(df, ["t"], k=2).collect()
    values = [(r.kind, r.rank, r.value, r["count"]) for r in got]
    assert ("value", 1, "c", 2) in values and ("value", 2, "a", 1) in values
    assert ("other", None, None, 2) in values and ("missing", None, None, 1) in values
    assert sum(v[3] for v in values) == len(rows)


def test_urls_mixed_with_citations(spark):
    rows = [("https://a.example/x/y?q=1#f",), ("Print edition, page 4",),
            ("http://b.example",), ("http://a.example/path with space",)]
    df = spark.createDataFrame(rows, "u string")
    parts = {(r.part, r.value): r["count"] for r in P.url_top_parts(df, ["u"]).collect()}
    assert parts[("host", "a.example")] == 1 and parts[("host", "b.example")] == 1
    assert parts[("path", "/x/y")] == 1 and parts[("query", "q=1")] == 1
    assert parts[("fragment", "f")] == 1 and parts[("scheme", "http")] == 1
    kinds = by_column(P.column_kinds(df))
    assert kinds["u"].kind == "categorical"
    only_urls = df.filter(F.col("u").startswith("http") & ~F.col("u").contains(" "))
    assert by_column(P.column_kinds(only_urls))["u"].kind == "url"


def test_monotonicity_across_ranges(spark):
    rows = [(i, float(i // 2), float(-i), float(i % 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, up double, down double, wave double")
    got = by_column(P.monotonicity(df, ["up", "down", "wave"], ["k"], ranges=5))
    assert (got["up"].monotonic, got["up"].strict) == ("increasing", False)
    assert (got["down"].monotonic, got["down"].strict) == ("decreasing", True)
    assert got["wave"].monotonic == "none"


def test_duplicates_and_samples(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")]
    df = spark.createDataFrame(rows, "k long, v string")
    dup = P.duplicates(df, [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]).collect()
    assert [(r["rank"], r.k, r.v, r["count"], r.extra_rows) for r in dup] == [
        (1, 1, "a", 3, 3), (2, 2, None, 2, 3)]
    ordered = spark.createDataFrame([(i, i * 10) for i in range(25)], "k long, v long")
    sample = P.samples(ordered, ["k"], k=3).collect()
    assert [(r.end, r["rank"], r.k) for r in sample] == [
        ("head", 1, 0), ("head", 2, 1), ("head", 3, 2),
        ("tail", 1, 24), ("tail", 2, 23), ("tail", 3, 22)]


def test_uniformity_and_chi2(spark):
    assert P.chi2_survival(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-6)
    assert P.chi2_survival(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-6)
    assert P.chi2_survival(0.0, 3) == 1.0
    even = spark.createDataFrame([(c,) for c in "abcd" * 25], "t string")
    u = by_column(P.uniformity(even, ["t"]))["t"]
    assert u.k == 4 and u.chi_squared == 0 and u.uniform
    skewed = spark.createDataFrame([("a",)] * 90 + [("b",)] * 10, "t string")
    assert not by_column(P.uniformity(skewed, ["t"]))["t"].uniform


def test_approximate_statistics_within_bounds(spark):
    values = [float(v) for v in range(1000)]
    df = spark.createDataFrame([(v, str(v)) for v in values], "x double, s string")
    n = len(values)
    for r in P.quantiles_approx(df, ["x"]).collect():
        rank = values.index(r.value) + 1
        assert abs(rank - r.p * n) <= 0.001 * n + 1
    d = by_column(P.distinct_approx(df, ["s"]))["s"].approx_distinct
    assert abs(d - 1000) <= 50


def test_repeated_rows_with_nulls_and_zeros(spark):
    """Rows that differ only in where a null stands are different; both zeros are equal."""
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("b", None, None), ("b", None, None), ("b", None, None), (None, "a", 1.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    top = P.duplicates(df, [F.col(c).asc_nulls_first() for c in df.columns]).collect()
    assert [(r["rank"], r.x, r["count"], r.extra_rows) for r in top] == [(1, "b", 3, 3), (2, "a", 2, 3)]
    o = P.overview(df, P.column_kinds(df)).first()
    assert (o.n_rows, o.n_duplicate_rows, o.missing_cells) == (7, 3, 10)


def test_spearman_ranks_each_pair_on_its_complete_rows(spark):
    rng = np.random.default_rng(6)
    table = pd.DataFrame(rng.integers(0, 9, (200, 4)), columns=list("abcd")).astype(float)
    table["b"] = (table["a"] + table["b"]).where(rng.random(200) < 0.7)
    table["c"] = table["c"].where(rng.random(200) < 0.5)
    table["d"] = 1.0
    df = spark.createDataFrame(table).replace(float("nan"), None).withColumn("a", F.col("a").cast("long") + (1 << 60))
    for r in P.spearman(df, df.columns).collect():
        both = table[[r.column_a, r.column_b]].dropna().rank()
        assert r.n == len(both)
        assert r.spearman is None if "d" in (r.column_a, r.column_b) else r.spearman == pytest.approx(both.corr().iloc[0, 1])


def test_statistics_from_value_counts(spark):
    """The same as from the rows. A constant has no spread, though its sum divided by its number is rounded."""
    rows = [(0.1, k % 4 / 3, k, "http://a.example/", None) for k in range(1, 4)] + [(0.1, None, 2 ** 60, None, None)] * 3
    df = spark.createDataFrame(rows, "same double, x double, id long, url string, none string")
    counts, numbers = P.column_counts(df, df.columns), ["same", "x", "id"]
    for found in (P.numeric_summary, P.quantiles):
        expected, got = by_column(found(df, numbers)), by_column(found(df, numbers, counts=counts))
        for c in numbers:
            assert all(a == b or a == pytest.approx(b, rel=1e-9) for a, b in zip(got[c], expected[c])), (got[c], expected[c])
    assert by_column(P.column_kinds(df)) == by_column(P.column_kinds(df, counts=counts))
    cells = [sorted(P.interactions(df, ["x"], numbers, counts=c).collect()) for c in (None, counts)]
    assert cells[0] and cells[0] == cells[1]


def test_monotonicity_with_nan_and_gaps(spark):
    """NaN is above all numbers and equal to itself, also where ranges meet."""
    nan = math.nan
    rows = [(k, *x) for k, x in enumerate([(1.0, nan, nan), (None, nan, 3.0), (2.0, 5.0, None), (nan, None, nan), (nan, 4.0, 1.0)])]
    df = spark.createDataFrame(rows, "k long, up double, down double, wave double")
    for ranges in (1, 3, 5):
        got = by_column(P.monotonicity(df, ["up", "down", "wave"], ["k"], ranges=ranges))
        assert [(got[c].monotonic, got[c].strict) for c in ("up", "down", "wave")] == [
            ("increasing", False), ("decreasing", False), ("none", False)]
