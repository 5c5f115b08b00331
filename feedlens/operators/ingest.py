"""Parse raw feed lines into typed records, quarantining what cannot be read.

Every feed table arrives as lines of tab-separated text with no header and no quoting.
A line is accepted or rejected with the first reason that applies; accepted and
rejected rows together are exactly the distinct physical lines (or, for annotations,
the repaired records). Rejection is per line, never per file.

Lines are parsed and filtered where they are read. Only then does the one shuffle collapse
files landed twice, so it moves no more than the columns that the caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens import schemas as S
from feedlens.functions import parse as P
from feedlens.operators.repair import (START_RE, repair_split_records, whole_record,
                                        with_continuations)

KEY = ["source_file", "line_no"]
REJECT_COLUMNS = ["source_file", "line_no", "reject_reason"]


def physical_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line: rows equal in file and position are copies of it.

    A file landed twice repeats every line with the same `line_no`; the same record
    at another position of a file is a different line and stays.
    """
    return lines.dropDuplicates(KEY)


def _reason(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for name, failed in rules:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def _classified(rows: DataFrame, text: str, n_fields: int, rules) -> DataFrame:
    """Add `_f` (the split fields) and `reject_reason` (null when accepted).

    The line is split once inside a lambda that returns the fields and the reason
    together. Catalyst pushes the accept/reject filter below this projection and
    substitutes the expression into it; bound this way, the split runs once there
    instead of once per field the checks look at.
    """
    def parse(f: Column) -> Column:
        checks = [("width", F.size(f) != n_fields)] + rules(f)
        return F.struct(f.alias("fields"), _reason(checks).alias("reason"))

    parsed = F.element_at(F.transform(F.array(P.split_fields(text, "\t")), parse), 1)
    return rows.withColumn("_p", parsed).select(
        *rows.columns, F.col("_p.fields").alias("_f"), F.col("_p.reason").alias("reject_reason"))


def _typed_columns(kept: list[tuple[str, str]], fields: list[str]) -> list[Column]:
    f = F.col("_f")
    return [P.typed(P.field(f, fields.index(name)), kind).alias(name) for name, kind in kept]


def _lineage() -> list[Column]:
    return [F.col("source_file"), F.col("line_no"),
            P.slot_from_file_name("source_file").alias("slot_ts")]


def _event_rules(f: Column):
    return [
        ("bad_id", ~P.is_integer_text(P.field(f, 0))),
        ("bad_date", P.compact_timestamp(P.field(f, S.EVENT_FIELDS.index("DATEADDED"))).isNull()),
    ]


def _mention_rules(f: Column):
    event_time = P.compact_timestamp(P.field(f, 1))
    mention_time = P.compact_timestamp(P.field(f, 2))
    return [
        ("bad_id", ~P.is_integer_text(P.field(f, 0))),
        ("bad_date", event_time.isNull() | mention_time.isNull()),
    ]


def parsed_event_lines(lines: DataFrame) -> DataFrame:
    """Event lines with their split fields and reject reason; copies of a line stay."""
    return _classified(lines, "line", len(S.EVENT_FIELDS), _event_rules)


def parsed_mention_lines(lines: DataFrame) -> DataFrame:
    """Mention lines with their split fields and reject reason; copies of a line stay."""
    return _classified(lines, "line", len(S.MENTION_FIELDS), _mention_rules)


def _accepted_events(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reject_reason").isNull())
            .select(*_typed_columns(S.EVENT_KEPT, S.EVENT_FIELDS), *_lineage()))


def _accepted_mentions(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reject_reason").isNull())
            .select(*_typed_columns(S.MENTION_KEPT, S.MENTION_FIELDS), *_lineage()))


def _rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: file, position, reason and the line unchanged."""
    return (classified.filter(F.col("reject_reason").isNotNull())
            .select(*REJECT_COLUMNS, "line"))


def ingest_events(lines: DataFrame) -> DataFrame:
    """Typed event records: the 33 kept fields plus `source_file`, `line_no`, `slot_ts`."""
    return physical_lines(_accepted_events(parsed_event_lines(lines)))


def event_rejects(lines: DataFrame) -> DataFrame:
    return physical_lines(_rejected_lines(parsed_event_lines(lines)))


def ingest_mentions(lines: DataFrame) -> DataFrame:
    """Typed mention records: the 9 kept fields plus lineage."""
    return physical_lines(_accepted_mentions(parsed_mention_lines(lines)))


def mention_rejects(lines: DataFrame) -> DataFrame:
    return physical_lines(_rejected_lines(parsed_mention_lines(lines)))


# Positions of the ten kept annotation fields; a record needs five of them filled.
GKG_KEPT_POSITIONS = [S.GKG_FIELDS.index(name) for name in S.GKG_KEPT]
GKG_MIN_FILLED = 5


def _gkg_rules(f: Column):
    filled = sum(
        F.when(F.coalesce(P.field(f, i), F.lit("")) != "", 1).otherwise(0)
        for i in GKG_KEPT_POSITIONS)
    return [
        ("sparse", filled < GKG_MIN_FILLED),
        ("bad_date", P.compact_timestamp(P.field(f, 1)).isNull()),
    ]


def classify_gkg_records(records: DataFrame) -> DataFrame:
    """Repaired annotation records with split fields and reject reason.

    The sparse check runs on the raw fields, before any list is parsed, so it counts
    what the file really holds.
    """
    return _classified(records, "record", len(S.GKG_FIELDS), _gkg_rules)


def _kept_fields(text: Column, names: list[str]) -> Column:
    """Number of fields, first fault apart from the width, and the named fields of a text."""
    return F.element_at(F.transform(F.array(P.split_fields(text, "\t")), lambda f: F.struct(
        F.size(f).alias("n_fields"), _reason(_gkg_rules(f)).alias("fault"),
        *[P.field(f, S.GKG_FIELDS.index(name)).alias(name) for name in names])), 1)


def ingest_gkg(lines: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Typed annotation records from raw annotation lines, with parsed lists and tone. `more` names
    fields to return besides as text.

    A start line with a field beyond the last kept one holds all kept fields, whatever
    continues it. So fields are cut out before the shuffle, and text is moved only for shorter
    start lines and for continuation lines; these last also count towards the width.
    """
    names = [*S.GKG_KEPT, *more]
    is_whole = F.col("_p.n_fields") > max(map(S.GKG_FIELDS.index, names)) + 1
    starts = physical_lines(
        lines.where(F.col("line").rlike(START_RE)).select(*KEY, "line", _kept_fields(F.col("line"), names).alias("_p"))
        .select(*KEY, F.when(is_whole, F.col("_p.n_fields")).alias("n_fields"),
                F.when(is_whole, F.col("_p.fault")).alias("fault"), F.when(~is_whole, F.col("line")).alias("part"),
                *[F.when(is_whole, F.col(f"_p.{name}")).alias(name) for name in names]))
    more_fields = F.coalesce(F.aggregate(
        "rest", F.lit(0), lambda n, x: n + F.size(P.split_fields(x["line"], "\t")) - 1), F.lit(0))
    joined = F.when(F.col("n_fields").isNull(), _kept_fields(whole_record(F.col("part"), F.col("rest")), names))
    records = with_continuations(starts, lines).withColumn("_q", joined)
    width = F.coalesce(F.col("n_fields") + more_fields, F.col("_q.n_fields"))
    good = records.where((width == len(S.GKG_FIELDS)) & F.col("fault").isNull() & F.col("_q.fault").isNull())

    def raw(name: str) -> Column:
        return F.coalesce(F.col(name), F.col(f"_q.{name}"))

    return good.select(
        P.empty_to_null(raw("GKGRECORDID")).alias("GKGRECORDID"),
        P.compact_timestamp(raw("V21DATE")).alias("V21DATE"),
        P.empty_to_null(raw("V2SourceCommonName")).alias("V2SourceCommonName"),
        P.empty_to_null(raw("V2DocumentIdentifier")).alias("V2DocumentIdentifier"),
        P.parse_counts(raw("V1Counts")).alias("V1Counts"),
        P.split_list(raw("V1Themes")).alias("V1Themes"),
        P.parse_locations(raw("V1Locations")).alias("V1Locations"),
        P.split_list(raw("V1Persons")).alias("V1Persons"),
        P.split_list(raw("V1Organizations")).alias("V1Organizations"),
        P.parse_tone(raw("V15Tone")).alias("V15Tone"),
        *[P.empty_to_null(raw(name)).alias(name) for name in more],
        *_lineage(),
    )


def gkg_rejects(lines: DataFrame) -> DataFrame:
    """Quarantined annotation records: file, position, reason and the repaired text."""
    return (classify_gkg_records(repair_split_records(lines)).filter(F.col("reject_reason").isNotNull())
            .select(*REJECT_COLUMNS, "record"))


CLEANERS = {
    "events": (ingest_events, event_rejects),
    "mentions": (ingest_mentions, mention_rejects),
    "gkg": (ingest_gkg, gkg_rejects),
}


def clean_table(table: str, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejected rows of one feed table's raw lines."""
    accept, reject = CLEANERS[table]
    return accept(lines), reject(lines)
