"""Following update notices: restarts, repeated and late notices, archives that come late."""

import datetime as dt

import pytest

from feedlens.sources import store
from feedlens.streaming import follow
from tests.test_backfill import archive, event, stored

SLOTS = ["20240304234500", "20240305000000", "20240305001500", "20240305003000", "20240305010000"]


@pytest.fixture
def feed(spark, tmp_path):
    """A made-up feed: archives of some slots, a way to poll notices, and a run of the follower."""
    class Feed:
        folder, work = tmp_path / "archives", str(tmp_path / "work")
        polled = 0

        def publish(self, slot, ids):
            (self.folder / f"{slot}.export.CSV.zip").write_bytes(archive(slot, [event(k, slot) for k in ids] + ["broken"]))

        def notice(self, *slots):
            rows = []
            for slot in slots:
                self.polled += 1
                rows.append((self.polled, dt.datetime(2024, 3, 5, 2, self.polled), f"9 ab http://feed.example/v2/{slot}.export.CSV.zip\r\n"))
            spark.createDataFrame(rows, follow.NOTICE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/notices")

        def run(self):
            live = follow.follow_feed(spark, f"{tmp_path}/notices", str(self.folder), self.work, max_files_per_trigger=1)
            return {x.slot_ts.strftime("%H%M"): (x.announced, x.status, x.records_stored, x.records_rejected)
                    for x in follow.followed_archives(spark, live).collect()}, stored(spark, live)

    Feed.folder.mkdir()
    return Feed()


def test_archives_are_stored_once_whatever_the_notices_say(feed):
    feed.publish(SLOTS[0], [1, 2])
    feed.publish(SLOTS[1], [3])
    feed.publish(SLOTS[3], [4, 5])
    # The slot before midnight is never announced; the one after is, twice.
    feed.notice(SLOTS[1], SLOTS[1])
    first = {"2345": (False, "stored", 2, 1), "0000": (True, "stored", 1, 1)}
    assert feed.run() == (first, [1, 2, 3])
    feed.notice(SLOTS[3])
    feed.notice(SLOTS[1])
    second = first | {"0015": (False, "missing", 0, 0), "0030": (True, "stored", 2, 1)}
    assert feed.run() == (second, [1, 2, 3, 4, 5])
    # The missing archive comes after all, and is announced late, with a slot that has none.
    feed.publish(SLOTS[2], [6])
    feed.notice(SLOTS[4])
    third = second | {"0015": (False, "stored", 1, 1), "0045": (False, "missing", 0, 0), "0100": (True, "missing", 0, 0)}
    assert feed.run() == (third, [1, 2, 3, 4, 5, 6])
    feed.notice(SLOTS[2])
    assert feed.run() == (third | {"0000": first["0000"], "0015": (True, "stored", 1, 1)}, [1, 2, 3, 4, 5, 6])


@pytest.mark.parametrize("lost", ["rejects", "archives"])
def test_a_batch_that_fails_half_way_is_made_good(feed, monkeypatch, lost):
    feed.publish(SLOTS[1], [1, 2])
    feed.notice(SLOTS[1])
    whole = store.append_files

    def failing(rows, files, path, scratch):
        if path.endswith(lost):
            raise OSError("made-up failure")
        whole(rows, files, path, scratch)

    monkeypatch.setattr(store, "append_files", failing)
    with pytest.raises(Exception, match="made-up failure"):
        feed.run()
    monkeypatch.setattr(store, "append_files", whole)
    assert feed.run() == ({"2345": (False, "missing", 0, 0), "0000": (True, "stored", 2, 1)}, [1, 2])


def test_other_days_are_not_read(spark, feed, tmp_path):
    """What a batch stored is counted in its own days, however much the live table holds besides."""
    feed.publish(SLOTS[1], [1, 2])
    feed.notice(SLOTS[1])
    for part in ("records", "rejects"):
        other_day = tmp_path / "work" / "live" / "events" / part / "slot_date=2020-01-01"
        other_day.mkdir(parents=True)
        # Made-up content that no reader can open.
        (other_day / "part-0.parquet").write_bytes(b"not a table")
    live = follow.follow_feed(spark, f"{tmp_path}/notices", str(feed.folder), feed.work)
    got = {(x.slot_ts.strftime("%H%M"), x.status, x.records_stored, x.records_rejected)
           for x in follow.followed_archives(spark, live).collect()}
    assert got == {("2345", "missing", 0, 0), ("0000", "stored", 2, 1)}
