"""Jobs without reference SQL, checked against plain Python over the collected inputs."""

import math

import pytest
from feedlens.operators.profile import chi2_survival
from feedlens.plans import feed, profiles


def test_uniformity_by_brute_force(spark, root01):
    view = profiles.mentions_view(spark, root01)
    pdf = view.toPandas()
    got = {r.column: r for r in profiles.profile_uniformity(spark, root01).collect()}
    for column in ("MentionType", "MentionSourceName", "InRawText"):
        freq = pdf[column].dropna().value_counts()
        n, k = int(freq.sum()), len(freq)
        chi = sum((f - n / k) ** 2 / (n / k) for f in freq)
        row = got[column]
        assert row.k == k and math.isclose(row.chi_squared, chi, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.p_value, chi2_survival(chi, k - 1), rel_tol=1e-9, abs_tol=1e-300)


def test_approximate_statistics_on_locations(spark, root01):
    locations = feed.explode_locations(spark, root01)
    got = profiles.profile_quantiles_approx(spark, root01).collect()
    for column in ("V1Locations_Latitude", "V1Locations_Longitude"):
        values = sorted(r[0] for r in locations.select(column).dropna().collect())
        n = len(values)
        for r in [r for r in got if r.column == column]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert ranks and min(abs(q - r.p * n) for q in ranks) <= 0.001 * n + 1


def test_approximate_distinct_within_five_percent(spark, root01):
    got = {(r.view, r.column): r.approx_distinct
           for r in profiles.profile_distinct_approx(spark, root01).collect()}
    mentions = feed.ingest_mentions(spark, root01)
    gkg = feed.gkg_main_view(spark, root01)
    themes = feed.explode_themes(spark, root01)
    exact = {
        ("mentions", "MentionSourceName"): mentions.select("MentionSourceName").dropna().distinct().count(),
        ("mentions", "MentionIdentifier"): mentions.select("MentionIdentifier").dropna().distinct().count(),
        ("gkg_main", "V2DocumentIdentifier"): gkg.select("V2DocumentIdentifier").dropna().distinct().count(),
        ("themes", "V1Themes"): themes.select("V1Themes").dropna().distinct().count(),
    }
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
