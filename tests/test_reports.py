"""Full profiles: families, alerts and the saved layout, on a small made-up view."""

from dataclasses import replace

from feedlens.operators import ingest as I
from feedlens.operators import profile as P
from feedlens.operators import report as R
from feedlens.plans import reports
from feedlens.sources.profile_sink import load_meta, load_profile, save_profile


def test_profile_families_alerts_and_sink(spark, tmp_path):
    rows = [(i, float(i % 7), "same", None if i % 3 else "x", f"http://h{i % 4}.example/p")
            for i in range(60)] + [(1, 1.0, "same", None, "http://h1.example/p")]
    df = spark.createDataFrame(rows, "k long, v double, c string, m string, u string")
    settings = replace(R.PRESETS["mentions"], targets=("v",), order=())
    families = R.profile_view(df, settings)
    for name in ("overview", "column_kinds", "missing", "distinct", "numeric", "quantiles",
                 "histogram", "pearson", "spearman", "top_values", "url", "interactions",
                 "uniformity", "duplicates", "alerts"):
        assert name in families, name
    alerts = {(r.column, r.alert) for r in families["alerts"].collect()}
    assert ("c", "constant") in alerts and ("m", "missing") in alerts
    assert (None, "duplicates") in alerts
    kinds = {r.column: r.kind for r in families["column_kinds"].collect()}
    assert kinds == {"k": "numeric", "v": "numeric", "c": "categorical", "m": "categorical",
                     "u": "url"}
    index = save_profile(spark, families, str(tmp_path), "demo", "2024-03-04h00m00_to_x",
                         "Demo profile", R.describe_columns(df.columns)).collect()
    assert {r.family for r in index} == set(families)
    assert all(r.rows is not None for r in index)
    meta = load_meta(spark, str(tmp_path), "demo", "2024-03-04h00m00_to_x")
    assert meta["title"] == "Demo profile" and meta["columns"]["k"] == "k"
    assert load_profile(spark, str(tmp_path), "demo", "2024-03-04h00m00_to_x",
                        "overview").first().n_rows == 61


def direction(values):
    """Monotonicity of a list of numbers, by definition."""
    steps = list(zip(values, values[1:]))
    if all(a == b for a, b in steps):
        return "constant", False
    for name, holds in (("increasing", lambda a, b: a <= b), ("decreasing", lambda a, b: a >= b)):
        if all(holds(a, b) for a, b in steps):
            return name, all(a != b for a, b in steps)
    return "none", False


def test_data_dictionary(spark, root_odd):
    got = {(r.view, r.column): r for r in reports.data_dictionary(spark, root_odd).collect()}
    views = reports.all_views(spark, root_odd)
    assert {view for view, _ in got} == set(views)
    for view, (df, order) in views.items():
        rows = sorted(df.collect(), key=lambda r: tuple((r[c] is not None, r[c]) for c in order))
        columns = [c for c in df.columns if c not in order]
        assert sorted((r.position, c) for (v, c), r in got.items() if v == view) == list(enumerate(columns, 1))
        for c in columns:
            r, values = got[view, c], [row[c] for row in rows if row[c] is not None]
            assert (r.n_rows, r.non_null) == (len(rows), len(values))
            assert r.description and r.description != c
            numeric = r.data_type in ("int", "bigint", "double")
            assert (r.monotonic, r.strict) == (direction(values) if numeric else (None, None)), (view, c)


def test_alerts_of_all_views(spark, root_odd):
    alerts = reports.profile_alerts(spark, root_odd).collect()
    assert {"events", "mentions", "gkg_main", "gkg_locations"} <= {r.view for r in alerts}


def test_large_ids_stay_apart(spark):
    """Ids above 2^53 that are equal as double."""
    base = 2 ** 60
    df = spark.createDataFrame([(i, base + i, i) for i in range(5)], "n long, id long, k long")
    assert P.monotonicity(df, ["id"], ["n"]).first()[1:] == ("increasing", True)
    assert P.extreme_values(df, ["id"], 5).where("end = 'min'").count() == 5
    assert abs(P.spearman(df, ["id", "k"]).first().spearman - 1) < 1e-12


def test_a_profile_counts_its_values_once(spark):
    """Distinct, frequent and extreme values, histograms and URL parts read the stored counts, not the view."""
    rows = [(k, f"http://host{k % 3}.example/{k}", k % 5 / 2) for k in range(40)]
    df = spark.createDataFrame(rows, "n long, url string, x double")
    families = R.profile_view(df, R.ProfileSettings())
    for name in ("frequency_histogram", "extreme_values", "histogram", "url"):
        files = families[name].inputFiles()
        assert files and all("value-counts" in x for x in files), name
    plan = families["top_values"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("freq") and "count(1) AS freq" not in plan


def test_main_columns_of_exploded_views_are_counted_once(spark):
    """From records, not from the exploded rows; a record with an empty list still has a row in each view."""
    rows = []
    for k, themes in enumerate(["WAR;TAX;WAR;", "", "TAX;"]):
        fields = [f"20240304001500-{k}", "20240304001500", "1", f"site{k % 2}.example", f"https://site.example/{k}"] + [""] * 22
        fields[7], fields[15] = themes, f"{k % 2}.5,1,2,3,4,5,60"
        rows.append(("20240304001500.gkg.csv", k + 1, "\t".join(x or " " for x in fields)))
    gkg = I.ingest_gkg(spark.createDataFrame(rows, "source_file string, line_no int, line string")).localCheckpoint()
    assert gkg.count() == 3
    counts = reports.annotation_counts(gkg)
    for view, (df, order) in reports.annotation_views(gkg).items():
        data = df.drop(*order)
        expected = P.column_counts(data, data.columns)
        assert sorted(map(str, counts[view].collect())) == sorted(map(str, expected.collect())), view
