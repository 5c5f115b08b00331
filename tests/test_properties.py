"""Properties that hold on any input: parsing inverts packing, row counts are kept."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import parse as P
from feedlens.operators import ingest as I
from feedlens.operators.repair import repair_split_records
from feedlens.operators import profile as Prof
from feedlens.operators import views as V
from feedlens.sources.tables import read_table

TEXT = st.text(alphabet=st.characters(blacklist_characters="#;\t\n\r", min_codepoint=32,
                                      max_codepoint=0x2FF), min_size=1, max_size=8)
LOCATION = st.tuples(st.integers(1, 5), TEXT, TEXT, TEXT,
                     st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False),
                     TEXT)


@settings(max_examples=15, deadline=None)
@given(st.lists(LOCATION, max_size=6))
def test_locations_parse_what_was_packed(spark, items):
    packed = ";".join("#".join(str(v) for v in item) for item in items) + (";" if items else "")
    parsed = spark.createDataFrame([(packed,)], "v string").select(
        P.parse_locations("v").alias("r")).first()["r"]
    assert [tuple(p) for p in parsed] == [tuple(i) for i in items]


def test_accepted_plus_rejected_is_every_distinct_line(spark, root_odd):
    for table, name in (("events", "event_lines"), ("mentions", "mention_lines")):
        lines = read_table(spark, root_odd, name)
        distinct = lines.select("source_file", "line_no").distinct().count()
        accepted, rejected = I.clean_table(table, lines)
        assert accepted.count() + rejected.count() == distinct
        assert accepted.join(rejected, ["source_file", "line_no"], "left_semi").count() == 0


def test_repaired_records_account_for_every_line(spark, root_odd):
    lines = read_table(spark, root_odd, "gkg_lines")
    distinct = lines.select("source_file", "line_no").distinct().count()
    records = repair_split_records(lines)
    assert records.agg(F.sum("n_lines")).first()[0] == distinct
    classified = I.classify_gkg_records(records)
    assert classified.count() == records.count()


def test_exploded_rows_equal_list_sizes(spark, root01):
    gkg = I.ingest_gkg(read_table(spark, root01, "gkg_lines")).cache()
    try:
        for name, (column, _) in V.EXPLODED.items():
            expected = gkg.agg(F.sum(F.greatest(F.size(column), F.lit(1)))).first()[0]
            assert V.explode_view(gkg, name).count() == expected, name
    finally:
        gkg.unpersist()


def test_histogram_bins_sum_to_non_null_count(spark, root01):
    gkg = V.gkg_main_view(I.ingest_gkg(read_table(spark, root01, "gkg_lines")))
    tone = [c for c in gkg.columns if c.startswith("V15Tone_")]
    sums = {r.column: r.total for r in Prof.numeric_histogram(gkg, tone)
            .groupBy("column").agg(F.sum("count").alias("total")).collect()}
    counts = gkg.agg(*[F.count(c).alias(c) for c in tone]).first().asDict()
    assert sums == {c: n for c, n in counts.items() if n > 0}
