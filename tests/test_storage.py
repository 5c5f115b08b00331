"""Store, staging, archives and listings on small made-up inputs."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources import archives, staging, store
from feedlens.sources.manifest import pending_files, slot_manifest, update_manifest
from feedlens.sources.names import file_inventory, route_by_filename


def test_store_replaces_only_loaded_days(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = [(1, dt.datetime(2024, 3, 4, 1)), (2, dt.datetime(2024, 3, 5, 1)),
            (3, dt.datetime(2024, 3, 5, 2))]
    df = spark.createDataFrame(rows, "id long, slot_ts timestamp")
    store.store_days(df, path)
    store.store_days(df, path)
    assert store.scan(spark, path).count() == 3
    store.store_days(df.filter(F.col("id") == 3), path)
    assert sorted(r.id for r in store.scan(spark, path).collect()) == [1, 3]
    one_day = store.scan(spark, path, ["id"], days=("2024-03-04", "2024-03-04"))
    assert [r.id for r in one_day.collect()] == [1]


def test_json_staging_round_trip(spark, tmp_path):
    path = str(tmp_path / "staged")
    rows = [("a.CSV", 1, "Zoë café", None, 0.1 + 0.2, dt.datetime(2024, 3, 4, 0, 15, 0, 123456)),
            ("a.CSV", 1, "Zoë café", None, 0.1 + 0.2, dt.datetime(2024, 3, 4, 0, 15, 0, 123456)),
            ("b.CSV", 2, None, 5, -1e-300, None)]
    schema = "source_file string, line_no long, text string, n int, x double, t timestamp"
    df = spark.createDataFrame(rows, schema)
    staging.write_staged_json(df, path)
    back = staging.read_staged_json(spark, path, df.schema).select(*df.columns)
    assert sorted(back.collect()) == sorted(df.collect())
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".json")]
    assert len(files) == 2
    text = open([os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
                 if f.endswith(".json") and "a.CSV" in d][0]).read()
    assert "2024-03-04T00:15:00.123456Z" in text and '"n":null' in text


def test_zip_scan_never_returns_compressed_bytes(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("20240304001500.export.CSV", "first\tlïne\nsecond\n")
    (folder / "20240304001500.export.CSV.zip").write_bytes(buf.getvalue())
    got = archives.zip_scan(spark, str(folder)).collect()
    assert [(r.source_file, r.line_ord, r.line) for r in got] == [
        ("20240304001500.export.CSV", 1, "first\tlïne"), ("20240304001500.export.CSV", 2, "second")]


def test_damaged_archives_are_listed_and_dont_end_the_scan(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "whole.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("20240304001500.export.CSV", "first\nsecond\n" * 50)
    data = (tmp_path / "whole.zip").read_bytes()
    (tmp_path / "cut.zip").write_bytes(data[:len(data) // 2])
    # Deliberately corrupted for this test: one byte of the compressed content.
    start = 30 + len("20240304001500.export.CSV")
    (tmp_path / "flipped.zip").write_bytes(data[:start + 5] + bytes([data[start + 5] ^ 255]) + data[start + 6:])
    (tmp_path / "empty.zip").write_bytes(b"")
    assert archives.zip_scan(spark, str(tmp_path)).count() == 100
    damaged = {r.path.rsplit("/", 1)[1]: r.length for r in archives.damaged_archives(spark, str(tmp_path)).collect()}
    assert damaged == {"cut.zip": len(data) // 2, "flipped.zip": len(data)}


def test_fetch_records_missing_files(spark, tmp_path):
    mirror = tmp_path / "mirror"
    mirror.mkdir()
    (mirror / "20240304000000.export.CSV.zip").write_bytes(b"zip bytes")
    manifest = slot_manifest(spark, "2024-03-04", "2024-03-04", ["events"],
                             base_url=f"file://{mirror}/").filter(F.col("slot_ts") < dt.datetime(2024, 3, 4, 0, 30))
    status = {r.file_name: r for r in archives.fetch_archives(manifest, str(tmp_path / "land"), tasks=2).collect()}
    assert status["20240304000000.export.CSV"].status == "fetched"
    assert status["20240304001500.export.CSV"].status == "missing"
    assert (tmp_path / "land" / "20240304000000.export.CSV.zip").read_bytes() == b"zip bytes"


def test_manifest_has_96_slots_a_day(spark):
    m = slot_manifest(spark, "2024-03-04", "2024-03-05", ["events", "gkg"])
    assert m.count() == 2 * 2 * 96
    first = m.orderBy("slot_ts", "table_name").first()
    assert first.file_name == "20240304000000.export.CSV"
    assert first.url == "http://feed.example/v2/20240304000000.export.CSV.zip"


def test_listing_routes_names(spark):
    rows = [("/feed/batch/raw/events/20240304001500.export.CSV", 10),
            ("/feed/batch/raw/events/20240304001500.export.CSV.zip", 5),
            ("/feed/batch/clean/gkg/20240304001500.gkg.json", 7),
            ("/feed/batch/raw/events/20240304001500.EXPORT.CSV", 1),
            ("/feed/batch/raw/events/20240304001500.export.CSV.part", 1),
            ("/feed/live/lastupdate.txt", 3)]
    listing = spark.createDataFrame(rows, "path string, length long").withColumn(
        "modified", F.current_timestamp())
    routed = {r.path.rsplit("/", 1)[1]: r for r in route_by_filename(listing).collect()}
    assert routed["20240304001500.export.CSV"].kind == "raw"
    assert routed["20240304001500.export.CSV.zip"].kind == "zip"
    assert routed["20240304001500.gkg.json"].table_name == "gkg"
    assert not routed["20240304001500.EXPORT.CSV"].recognised
    assert not routed["20240304001500.export.CSV.part"].recognised
    inv = {(r.zone, r.table_name): (r.n_files, r.total_bytes)
           for r in file_inventory(listing).collect()}
    assert inv[("batch/raw", "events")] == (2, 15) and inv[("live", None)] == (1, 3)
    manifest = slot_manifest(spark, "2024-03-04", "2024-03-04", ["gkg"])
    pending = pending_files(manifest, listing, "/feed")
    assert pending.count() == 95


def test_notices_route_by_suffix(spark):
    # Made-up notices: lines in another order, CRLF ends, a missing annotation line.
    body = ("9 aa http://feed.example/v2/20240304001500.mentions.CSV.zip\r\n"
            "8 bb http://feed.example/v2/20240304001500.export.CSV.zip\r\n")
    notices = spark.createDataFrame([(1, dt.datetime(2024, 3, 4, 0, 20), body)],
                                    "notice_id long, polled_at timestamp, body string")
    got = {r.table_name: r for r in update_manifest(notices).collect()}
    assert set(got) == {"events", "mentions"}
    assert got["events"].size == 8 and got["mentions"].md5 == "aa"
    assert got["events"].url.endswith("export.CSV.zip")


def test_feed_files_read_as_lines(spark, tmp_path):
    from feedlens.operators.ingest import ingest_events
    from feedlens.sources.feed_files import read_feed_files

    folder = tmp_path / "landing" / "2024"
    folder.mkdir(parents=True)
    fields = [""] * 61
    fields[0], fields[59] = "5", "20240304001500"
    # Made-up event file: a CRLF line end stays in the line, like a line reader's output.
    (folder / "20240304001500.export.CSV").write_text(
        "\t".join(fields) + "\n" + "\t".join(fields) + "\r\n", encoding="utf-8")
    (folder / "notes.txt").write_text("ignored\n")
    lines = read_feed_files(spark, str(tmp_path / "landing"), "events")
    got = sorted((r.source_file, r.line_no, r.line.endswith("\r")) for r in lines.collect())
    assert got == [("20240304001500.export.CSV", 1, False), ("20240304001500.export.CSV", 2, True)]
    assert ingest_events(lines).count() == 2


def test_staged_json_arrays(spark, tmp_path):
    folder = tmp_path / "arrays"
    folder.mkdir()
    # Made-up staged file in the one-array-per-file layout.
    (folder / "20240304001500.mentions.json").write_text(
        '[{"GLOBALEVENTID": 1, "MentionTimeDate": "2024-03-04T00:15:00.000000Z"},'
        ' {"GLOBALEVENTID": 2, "MentionTimeDate": null}]')
    (folder / "20240304003000.mentions.json").write_text("")
    rows = staging.read_staged_json(spark, str(folder), T.StructType([
        T.StructField("GLOBALEVENTID", T.LongType()),
        T.StructField("MentionTimeDate", T.TimestampType())]), arrays=True).collect()
    assert sorted((r.GLOBALEVENTID, r.MentionTimeDate) for r in rows) == [
        (1, dt.datetime(2024, 3, 4, 0, 15)), (2, None)]


def test_slot_neighbours_cross_midnight(spark):
    from feedlens.sources.manifest import slot_neighbours

    # Made-up notices announcing the last slot of a day and the first of the next.
    body = ("1 a http://feed.example/v2/20240304234500.gkg.csv.zip\n"
            "1 a http://feed.example/v2/20240305000000.gkg.csv.zip\n")
    notices = spark.createDataFrame([(1, dt.datetime(2024, 3, 5, 0, 5), body)],
                                    "notice_id long, polled_at timestamp, body string")
    got = {r.slot_ts: r for r in slot_neighbours(update_manifest(notices)).collect()}
    first = got[dt.datetime(2024, 3, 5, 0, 0)]
    assert first.prev_slot == dt.datetime(2024, 3, 4, 23, 45) and first.prev_announced
    assert first.prev_url == "http://feed.example/v2/20240304234500.gkg.csv.zip"
    last = got[dt.datetime(2024, 3, 4, 23, 45)]
    assert last.next_slot == dt.datetime(2024, 3, 5, 0, 0) and not last.prev_announced
