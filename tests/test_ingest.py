"""Cleaning of raw lines: copies, rejects and repaired annotation records."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens import schemas as S
from feedlens.operators import ingest as I
from feedlens.operators.repair import repair_split_records

LINE = "source_file string, line_no bigint, line string"


def event_line(event_id="1000", date_added="20240304001500", n_fields=61, first_name="NAME"):
    fields = [""] * n_fields
    if n_fields > 0:
        fields[0] = event_id
    if n_fields > 6:
        fields[6] = first_name
    if n_fields > 59:
        fields[59] = date_added
    if n_fields > 40:
        fields[40] = "#12.5"
    return "\t".join(fields)


def test_events_accept_reject_and_copies(spark):
    # Made-up feed lines: a good one, its copy from a file landed twice, one of each defect.
    rows = [
        ("20240304001500.export.CSV", 1, event_line()),
        ("20240304001500.export.CSV", 1, event_line()),
        ("20240304001500.export.CSV", 2, event_line()),
        ("20240304001500.export.CSV", 3, event_line(n_fields=60)),
        ("20240304001500.export.CSV", 4, event_line(event_id="x1")),
        ("20240304001500.export.CSV", 5, event_line(date_added="0")),
        ("20240304001500.export.CSV", 6, event_line(date_added="202403040015")),
        ("20240304001500.export.CSV", 7, event_line(first_name='"Quoted')),
    ]
    lines = spark.createDataFrame(rows, LINE)
    accepted = I.ingest_events(lines).collect()
    rejected = {r.line_no: r.reject_reason for r in I.event_rejects(lines).collect()}
    assert sorted(r.line_no for r in accepted) == [1, 2, 7]
    assert rejected == {3: "width", 4: "bad_id", 5: "bad_date", 6: "bad_date"}
    quoted = [r for r in accepted if r.line_no == 7][0]
    assert quoted.Actor1Name == '"Quoted'
    assert quoted.Actor1Geo_Lat == 12.5
    assert quoted.slot_ts.isoformat() == "2024-03-04T00:15:00"
    assert list(accepted[0].asDict()) == S.EVENT_VIEW_COLUMNS + S.LINEAGE


def test_mentions_reject_bad_times(spark):
    good = "\t".join(["7", "20240304000000", "20240304001500", "1", "src", "http://a.example/x",
                      "", "", "", "", "1", "", "", "-2.5", "", ""])
    bad = good.replace("20240304000000", "0")
    lines = spark.createDataFrame([("20240304001500.mentions.CSV", 1, good),
                                   ("20240304001500.mentions.CSV", 2, bad)], LINE)
    accepted = I.ingest_mentions(lines).collect()
    assert [r.line_no for r in accepted] == [1]
    assert accepted[0].Confidence is None and accepted[0].InRawText is True
    assert [r.reject_reason for r in I.mention_rejects(lines).collect()] == ["bad_date"]


def brute_force_repair(rows):
    """Records by a plain scan of each file in line order."""
    import re

    start = re.compile(r"^[0-9]{14}-T?[0-9]+\t")
    by_file = {}
    for f, n, line in {(f, n): (f, n, line) for f, n, line in rows}.values():
        by_file.setdefault(f, []).append((n, line))
    out = set()
    for f, lines in by_file.items():
        lines.sort()
        current = None
        for n, line in lines:
            if start.match(line) or current is None:
                if current is not None:
                    out.add(finish(f, current))
                current = [(n, line)]
            else:
                current.append((n, line))
        out.add(finish(f, current))
    return out


def finish(f, parts):
    text = "".join((line[:-1] if line.endswith("\r") and i < len(parts) - 1 else line)
                   for i, (_, line) in enumerate(parts))
    return (f, parts[0][0], len(parts), text)


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.tuples(st.sampled_from(["a.gkg.csv", "b.gkg.csv"]),
                                 st.integers(min_value=0, max_value=40)),
                       st.sampled_from(["20240304001500-1\tx", "20240304001500-T2\ty\r",
                                        "tail", "more\r", ""]),
                       min_size=1, max_size=30),
       st.integers(min_value=0, max_value=5))
def test_repair_matches_scan_across_chunks(spark, keyed, copies):
    rows = [(f, n, line) for (f, n), line in keyed.items()]
    rows += rows[:copies]  # a file landed twice repeats its lines
    lines = spark.createDataFrame(rows, LINE)
    for chunk in (4, 1 << 15):
        got = {tuple(r) for r in repair_split_records(lines, chunk_lines=chunk).collect()}
        assert got == brute_force_repair(rows)


def test_repair_keeps_files_apart_and_counts_lines(spark):
    rng = random.Random(7)
    rows = []
    for f in ("x.gkg.csv", "y.gkg.csv"):
        n = 0
        for rec in range(30):
            n += rng.randint(1, 3)
            rows.append((f, n, f"20240304001500-{rec}\tfield"))
            if rec % 7 == 0:
                n += 1
                rows.append((f, n, "continued"))
    got = repair_split_records(spark.createDataFrame(rows, LINE), chunk_lines=5).collect()
    assert len(got) == 60
    assert sum(r.n_lines for r in got) == len(rows)
    assert {r.record for r in got if r.n_lines == 2} == {"20240304001500-0\tfieldcontinued",
                                                          "20240304001500-7\tfieldcontinued",
                                                          "20240304001500-14\tfieldcontinued",
                                                          "20240304001500-21\tfieldcontinued",
                                                          "20240304001500-28\tfieldcontinued"}


def test_gkg_sparse_and_width(spark):
    full = ["20240304001500-1", "20240304001500", "1", "src.example", "http://src.example/a",
            "", "", "T1;T2;", "", "1#France", "", "Ann Lee", "", "acme;", "", "1,2,3,4,5,6,7"]
    full += [""] * (27 - len(full))
    sparse = ["20240304001500-2", "20240304001500"] + [""] * 25
    lines = spark.createDataFrame([
        ("20240304001500.gkg.csv", 1, "\t".join(full)),
        ("20240304001500.gkg.csv", 2, "\t".join(sparse)),
        ("20240304001500.gkg.csv", 3, "20240304001500-3\tonly two"),
    ], LINE)
    accepted = I.ingest_gkg(lines).collect()
    assert len(accepted) == 1
    rec = accepted[0]
    assert rec.V1Themes == ["T1", "T2"] and rec.V1Organizations == ["acme"]
    assert rec.V15Tone.WordCount == 7
    reasons = {r.line_no: r.reject_reason for r in I.gkg_rejects(lines).collect()}
    assert reasons == {2: "sparse", 3: "width"}
