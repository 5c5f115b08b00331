"""Backfills that run again: grown and mended files, and archives that come late or damaged."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from feedlens.plans import archive_backfill as A
from feedlens.plans import backfill as B
from feedlens.schemas import LINE_TABLE, LINES_SCHEMA

DAY = "2024-03-04"


def event(event_id, slot="20240304001500"):
    """A made-up event line."""
    fields = [""] * 61
    fields[0], fields[59] = str(event_id), slot
    return "\t".join(fields)


def archive(slot, lines, member=None):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as file:
        file.writestr(member or f"{slot}.export.CSV", "".join(x + "\n" for x in lines))
    return buffer.getvalue()


def stored(spark, store, part="records"):
    key = "GLOBALEVENTID" if part == "records" else "line"
    return sorted(x[0] for x in spark.read.parquet(f"{store}/events/{part}").select(key).collect())


def data_files(store):
    return {os.path.join(d, x): os.stat(os.path.join(d, x)).st_mtime_ns for d, _, xs in os.walk(store) for x in xs}


def save_lines(spark, root, files):
    for table, name in LINE_TABLE.items():
        rows = [(file, k + 1, x) for file, lines in files.items() for k, x in enumerate(lines)] if table == "events" else []
        spark.createDataFrame(rows, LINES_SCHEMA).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_a_grown_file_replaces_what_was_stored_of_it(spark, tmp_path):
    root, store = f"{tmp_path}/feed", f"{tmp_path}/store"
    other = {"20240304003000.export.CSV": [event(90), "unreadable"], "20240305000000.export.CSV": ["also unreadable"]}
    save_lines(spark, root, {"20240304001500.export.CSV": [event(1), "broken", event(3)], **other})
    B.run_backfill(spark, root, store, DAY, "2024-03-05", ["events"]).count()
    assert stored(spark, store) == [1, 3, 90] and len(stored(spark, store, "rejects")) == 3
    before = data_files(store)
    B.run_backfill(spark, root, store, DAY, "2024-03-05", ["events"]).count()
    assert data_files(store) == before
    # The file grew, its broken line was mended, and so was the only line of the next day.
    other["20240305000000.export.CSV"] = [event(91), event(92)]
    save_lines(spark, root, {"20240304001500.export.CSV": [event(k) for k in range(1, 7)], **other})
    report = B.run_backfill(spark, root, store, DAY, "2024-03-05", ["events"])
    fresh = B.run_backfill(spark, root, f"{tmp_path}/fresh", DAY, "2024-03-05", ["events"])
    assert sorted(report.collect()) == sorted(fresh.collect())
    assert stored(spark, store) == stored(spark, f"{tmp_path}/fresh") == [1, 2, 3, 4, 5, 6, 90, 91, 92]
    assert stored(spark, store, "rejects") == ["unreadable"]


def statuses(spark, folder, store):
    rows = A.backfill_archives(spark, str(folder), store, DAY, DAY, ["events"]).collect()
    assert len(rows) == 96
    return {x.slot_ts.strftime("%H%M"): (x.status, x.records_stored, x.records_rejected) for x in rows if x.slot_ts < dt.datetime(2024, 3, 4, 1, 15)}


def test_archives_are_stored_when_they_come_and_are_whole(spark, tmp_path):
    folder, store = tmp_path / "archives", f"{tmp_path}/store"
    folder.mkdir()

    def put(slot, content):
        (folder / f"{slot}.export.CSV.zip").write_bytes(content)

    whole = archive("20240304001500", [event(k) for k in range(4)])
    put("20240304000000", archive("20240304000000", [event(10), "broken"]))
    put("20240304001500", whole[:len(whole) // 2])
    put("20240304003000", archive("", [event(20)], member="other.txt"))
    put("20240304010000", archive("20240304010000", []))
    none = ("missing", 0, 0)
    first = {"0000": ("stored", 1, 1), "0015": ("damaged", 0, 0), "0030": ("damaged", 0, 0), "0045": none, "0100": ("stored", 0, 0)}
    assert statuses(spark, folder, store) == first
    assert stored(spark, store) == [10]
    before = data_files(store)
    assert statuses(spark, folder, store) == first and data_files(store) == before

    # The cut archive is mended, a missing one comes, a stored one is published anew, and one is cut or gone after it was stored.
    put("20240304001500", whole)
    put("20240304004500", archive("20240304004500", [event(30)]))
    put("20240304000000", archive("20240304000000", [event(10), event(11)]))
    later = first | {"0000": ("stored", 2, 0), "0015": ("stored", 4, 0), "0045": ("stored", 1, 0)}
    assert statuses(spark, folder, store) == later
    put("20240304004500", whole[:50])
    (folder / "20240304001500.export.CSV.zip").rename(tmp_path / "taken-away.zip")
    assert statuses(spark, folder, store) == later
    assert stored(spark, store) == [0, 1, 2, 3, 10, 11, 30] and stored(spark, store, "rejects") == []


def test_archives_give_what_line_tables_give(spark, tmp_path, root_odd):
    """Annotation archives, with records split over lines, against the backfill of the same lines."""
    lines = spark.read.parquet(f"{root_odd}/gkg_lines.parquet").where("source_file LIKE '20240304%.gkg.csv'").dropDuplicates(["source_file", "line_no"])
    folder = tmp_path / "archives"
    folder.mkdir()
    for name, rows in lines.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("line_no", "line")))).collect():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as file:
            file.writestr(name, "".join(x.line + "\n" for x in rows))
        (folder / f"{name}.zip").write_bytes(buffer.getvalue())
    report = A.backfill_archives(spark, str(folder), f"{tmp_path}/a", DAY, DAY, ["gkg"])
    expected = B.run_backfill(spark, root_odd, f"{tmp_path}/b", DAY, DAY, ["gkg"]).first()
    found = report.agg(F.count_if(F.col("status") == "stored"), F.sum("records_stored"), F.sum("records_rejected")).first()
    assert tuple(found) == (expected.files_present, expected.records_stored, expected.records_rejected)
