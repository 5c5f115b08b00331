"""Inputs that are valid but rare: feed files in parts, nested URLs, huge samples."""

import datetime as dt

import pytest

from feedlens.operators import profile as P
from feedlens.operators import ingest as I
from feedlens.sources.manifest import update_manifest
from feedlens.streaming import ingest as L
from tests.test_streams import LINE, batch_counts, feed_file, land


def test_a_file_that_lands_in_parts_loses_no_line(spark, tmp_path):
    # Made-up feed files.
    rows = feed_file("20240304001500", 6)
    landing = {"events": f"{tmp_path}/landing/events"}
    for part in (rows[:3], rows[3:], rows[:4]):
        land(spark, landing["events"], part)
        live = L.run_live_ingest(spark, landing, str(tmp_path), after_batch=L.update_hourly_counts)
    got = {(r.slot_ts, r.records) for r in L.records_per_slot(spark, live, ["events"]).collect()}
    assert got == batch_counts(spark, rows)
    assert L.live_table(spark, live, "events", "rejects").count() == 1
    assert [(r.records, r.files) for r in L.live_hourly_counts(spark, live, ["events"]).collect()] == [(6, 1)]


def test_a_record_broken_across_parts_is_one_record(spark, tmp_path):
    # A made-up annotation record with a line end inside its last field.
    name, fields = "20240304001500.gkg.csv", [""] * 27
    fields[:5] = ["20240304001500-1", "20240304001500", "1", "a.example", "http://a.example/1"]
    fields[7], fields[11], fields[26] = "TAX", "a person", "first"
    rows = [(name, 1, "\t".join(fields)), (name, 2, "second")]
    landing = {"gkg": f"{tmp_path}/landing/gkg"}
    for row in rows:
        land(spark, landing["gkg"], [row])
        live = L.run_live_ingest(spark, landing, str(tmp_path))
    whole = I.ingest_gkg(spark.createDataFrame(rows, LINE)).count()
    assert L.live_table(spark, live, "gkg").count() == whole == 1
    assert L.live_table(spark, live, "gkg", "rejects").count() == 0


def test_a_url_inside_a_url_stays_in_the_query(spark):
    df = spark.createDataFrame([("http://a.example/go?u=http://b.example/x",)], "url string")
    found = {r.part: r.value for r in P.url_top_parts(df, ["url"]).collect()}
    assert found == {"scheme": "http", "host": "a.example", "path": "/go", "query": "u=http://b.example/x"}


@pytest.mark.parametrize("dof", [1e4, 1e6, 1e8])
def test_the_chi_squared_chance_converges_for_any_size(dof):
    assert P.chi2_survival(dof, dof) == pytest.approx(0.5 - 0.188 / dof**0.5, abs=1e-4)


def test_a_notice_with_an_impossible_time_gives_no_row(spark):
    body = "\n".join(f"10 abc http://h.example/{slot}.export.CSV.zip" for slot in ("20241399000000", "20240304000000"))
    notices = spark.createDataFrame([(1, dt.datetime(2024, 3, 4), body)], "notice_id long, polled_at timestamp, body string")
    assert update_manifest(notices).count() == 1


def test_both_zeros_are_one_value(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,)], "x double")
    assert [r.freq for r in P.value_counts(df, ["x"]).collect()] == [2]
