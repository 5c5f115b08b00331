"""Streams: restart-safe live ingest, hourly counts, session reset, continuity."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from feedlens import schemas as S
from feedlens.operators import ingest as I
from feedlens.streaming import continuity as C
from feedlens.streaming import ingest as L
from feedlens.operators import profile as P
from feedlens.operators import views as V
from feedlens.streaming.window_profile import FILE, count_annotations, profile_stream, read_window_profiles

LINE = "source_file string, line_no bigint, line string"


def event_line(event_id, slot):
    fields = [""] * 61
    fields[0], fields[59] = str(event_id), slot
    return "\t".join(fields)


def feed_file(slot, n, start=0):
    name = f"{slot}.export.CSV"
    rows = [(name, i + 1, event_line(start + i, slot)) for i in range(n)]
    rows.append((name, n + 1, "broken line"))
    return rows


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def batch_counts(spark, rows):
    accepted = I.ingest_events(spark.createDataFrame(rows, LINE))
    return {(r.slot_ts, r["count"]) for r in accepted.groupBy("slot_ts").count().collect()}


def test_restart_repeat_and_out_of_order(spark, work):
    landing = {"events": f"{work}/landing/events"}
    # Made-up feed files: a few events and one unreadable line each.
    first = feed_file("20240304001500", 3) + feed_file("20240304010000", 2, 100)
    land(spark, landing["events"], first)
    hook = L.update_hourly_counts
    L.run_live_ingest(spark, landing, work, max_files_per_trigger=1, after_batch=hook)
    # After a restart: an earlier slot arrives late, and a file lands a second time.
    late = feed_file("20240304000000", 4, 200)
    again = feed_file("20240304001500", 3)
    land(spark, landing["events"], late)
    land(spark, landing["events"], again)
    live = L.run_live_ingest(spark, landing, work, max_files_per_trigger=1, after_batch=hook)
    got = {(r.slot_ts, r.records) for r in L.records_per_slot(spark, live, ["events"]).collect()}
    assert got == batch_counts(spark, first + late)
    rejects = L.live_table(spark, live, "events", "rejects").count()
    assert rejects == 3
    expected = {(dt.datetime(2024, 3, 4, 0), 7, 2), (dt.datetime(2024, 3, 4, 1), 2, 1)}
    hours = {(r.window_start, r.records, r.files)
             for r in L.hourly_counts(spark, live, ["events"]).collect()}
    kept = {(r.window_start, r.records, r.files)
            for r in L.live_hourly_counts(spark, live, ["events"]).collect()}
    assert hours == expected and kept == expected


def test_lines_of_other_files_are_not_read_again(spark, work, monkeypatch):
    """Only a file that gains lines is merged with what was stored of it; other files, even of its day, are not."""
    live = f"{work}/live"
    merged = []
    whole = L._grown_files

    def noted(*args):
        out = whole(*args)
        merged.append("Join" in out._jdf.queryExecution().optimizedPlan().toString())
        return out

    monkeypatch.setattr(L, "_grown_files", noted)
    # Made-up feed files: events and an unreadable line; the last file's name holds no time.
    parts = [feed_file("20240304001500", 3), feed_file("20240304003000", 2, 10) + feed_file("20240304003000", 2, 10),
             feed_file("20240304001500", 3) + [("20240304001500.export.CSV", 5, event_line(9, "20240304001500"))],
             feed_file("20240304001500", 3), [("no-time.export.CSV", 1, event_line(8, "20240304001500"))]]
    for k, rows in enumerate(parts):
        L.store_batch(spark, "events", spark.createDataFrame(rows, LINE), k, live)
        L.update_hourly_counts(spark, "events", k, live)
    assert merged == [False, False, True, True, False]
    ledger = {(r.source_file[:14], r.batch, r.accepted, r.rejected) for r in L.live_table(spark, live, "events", "files").collect()}
    assert ledger == {("20240304001500", 2, 4, 1), ("20240304003000", 1, 2, 1), ("no-time.export", 4, 1, 0)}
    assert L.live_table(spark, live, "events").count() == 7
    hours = [(r.window_start, r.records, r.files) for r in L.live_hourly_counts(spark, live, ["events"]).collect()]
    assert hours == [(dt.datetime(2024, 3, 4), 6, 2)]


def test_session_reset_reads_from_start(spark, work):
    landing = {"events": f"{work}/landing/events"}
    rows = feed_file("20240310234500", 2) + feed_file("20240311000000", 3, 50)
    land(spark, landing["events"], rows)
    first = L.run_live_ingest(spark, landing, f"{work}/s1")
    second = L.run_live_ingest(spark, landing, f"{work}/s2", start_slot="20240311000000")
    got = {(r.slot_ts, r.records) for r in L.records_per_slot(spark, second, ["events"]).collect()}
    assert got == {(dt.datetime(2024, 3, 11), 3)}
    assert L.live_table(spark, first, "events").count() == 5


def test_window_profiles_follow_late_files(spark, work):
    landing = {"events": f"{work}/landing/events"}
    # Slot 00:15 is missing; 00:30 passing the window's end completes window 00:00.
    land(spark, landing["events"], feed_file("20240304000000", 2) + feed_file("20240304003000", 1, 10))

    def sizes():
        live = profile_stream(spark, landing, work, window_slots=2, grace_slots=0)
        rows = read_window_profiles(spark, live).filter(F.col("column") == "GLOBALEVENTID")
        return {(r.window_start, r.n_rows) for r in rows.collect()}

    assert sizes() == {(dt.datetime(2024, 3, 4, 0, 0), 2)}
    # The late 00:15 file re-profiles its window.
    land(spark, landing["events"], feed_file("20240304001500", 3, 20))
    assert sizes() == {(dt.datetime(2024, 3, 4, 0, 0), 5)}


def notice(notice_id, minute, slot):
    body = "\n".join(f"10 abc http://feed.example/v2/{slot}.{sfx}.zip"
                     for sfx in ("export.CSV", "mentions.CSV", "gkg.csv"))
    return (notice_id, dt.datetime(2024, 3, 4, 0, minute), body)


def test_continuity_statuses_across_restarts(spark, work):
    notices = [notice(1, 16, "20240304001500"), notice(2, 31, "20240304003000"),
               notice(3, 32, "20240304003000"), notice(4, 59, "20240304010000"),
               notice(5, 59, "20240304004500")]
    landing = f"{work}/notices"
    schema = "notice_id long, polled_at timestamp, body string"
    spark.createDataFrame(notices[:2], schema).coalesce(1).write.parquet(landing + "/a")
    C.run_continuity(spark, landing + "/a", work)
    spark.createDataFrame(notices[2:], schema).coalesce(1).write.mode("append").parquet(
        landing + "/a")
    out = C.run_continuity(spark, landing + "/a", work)
    got = {(r.notice_id, r.status, r.missing_slots)
           for r in out.filter(F.col("table_name") == "events").collect()}
    assert got == {(1, "first", 0), (2, "next", 0), (3, "repeat", 0), (4, "gap", 1),
                   (5, "late", 0)}
    from feedlens.sources.manifest import update_manifest
    batch = C.continuity_batch(update_manifest(spark.createDataFrame(notices, schema)))
    assert {(r.notice_id, r.table_name, r.status) for r in batch.collect()} == {
        (r.notice_id, r.table_name, r.status) for r in out.collect()}
    assert len(S.TABLES) * len(notices) == out.count()


def _rows(df, *columns):
    return {tuple(f"{x:.9g}" if isinstance(x, float) else x for x in row) for row in df.select(*columns).collect()}


def test_window_profiles_equal_batch_profiles(spark, work, root_odd):
    """Two days of all feeds: files of one half arrive first, the rest late, in another batch."""
    landing = {x: f"{work}/landing/{x}" for x in S.TABLES}
    lines = {x: spark.read.parquet(f"{root_odd}/{name}.parquet").where("source_file < '20240306'") for x, name in S.LINE_TABLE.items()}
    for late in (False, True):
        for table, rows in lines.items():
            rows.where((F.crc32("source_file") % 2 == 1) == F.lit(late)).coalesce(1).write.mode("append").parquet(landing[table])
        live = profile_stream(spark, landing, work, window_slots=96, grace_slots=0)
    first = F.col("window_start") == dt.datetime(2024, 3, 4)
    assert read_window_profiles(spark, live).where(first).select("view").distinct().count() == 8
    found = {x: read_window_profiles(spark, live, x).where(first) for x in ("summary", "top_values", "histogram", "uniformity", "extreme_values")}
    day = {x: I.clean_table(x, rows.where("source_file < '20240305'"))[0] for x, rows in lines.items()}
    for view, df in {"mentions": V.mentions_view(day["mentions"]), "gkg_counts": V.explode_counts(day["gkg"])}.items():
        df = df.cache()
        numeric = P.numeric_columns(df)
        texts = [c for c, kind in df.dtypes if kind in ("string", "boolean")]
        mine = {name: rows.where(F.col("view") == view) for name, rows in found.items()}
        for expected, rows in [
                (P.distinct_stats(df), mine["summary"]), (P.missing(df).drop("p_missing"), mine["summary"]),
                (P.numeric_summary(df, numeric), mine["summary"].where("column_kind = 'number'")),
                (P.quantiles(df, numeric), mine["summary"].where("column_kind = 'number'")),
                (P.top_values(df, texts), mine["top_values"]), (P.uniformity(df), mine["uniformity"]),
                (P.extreme_values(df, numeric), mine["extreme_values"]),
                (P.numeric_histogram(df, numeric), mine["histogram"].where("column_kind = 'number'"))]:
            assert _rows(expected, *expected.columns) == _rows(rows, *expected.columns)


def test_main_columns_of_annotations_are_counted_once(spark):
    """Exploded views repeat a record's main columns; their values are counted without exploding them."""
    # Made-up annotation records with several themes and places, or none.
    rows = []
    for k, (themes, places) in enumerate([("TAX;WAR;TAX;", 2), ("", 0), ("WAR;", 1), ("", 3)]):
        fields = [""] * 27
        fields[:5] = [f"20240304001500-{k}", "20240304001500", "1", f"site{k % 2}.example", f"https://site.example/{k}"]
        fields[7], fields[15] = themes, f"{k % 2}.5,1,2,3,4,5,60"
        fields[9] = ";".join(f"4#Town {x}#FR#FR01#{x}.5#2.25#77" for x in range(places))
        rows.append(("20240304001500.gkg.csv", k + 1, "\t".join(fields)))
    records = I.clean_table("gkg", spark.createDataFrame(rows, LINE))[0].cache()
    assert records.count() == 4
    counts, sizes = count_annotations(records)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("column, V2DocumentIdentifier,") == 1
    found = {(r.view, r.n_rows) for r in sizes.collect()}
    assert {("gkg_main", 4), ("gkg_themes", V.explode_themes(records).count()), ("gkg_locations", 7)} <= found
    for view, df in {"gkg_main": V.gkg_main_view(records, FILE), "gkg_locations": V.explode_view(records, "locations", FILE)}.items():
        expected = P.column_counts(df, [c for c in df.columns if c not in FILE], FILE)
        assert _rows(expected, *expected.columns) == _rows(counts.where(F.col("view") == view), *expected.columns)
