"""Column expressions that turn raw feed text into typed values.

Everything here is a plain `Column -> Column` function built from Spark's own
expressions, so parsing runs inside whole-stage code generation, in batch and streaming
alike. Spark runs with ANSI mode on: a bare `cast` of a malformed value fails the job,
so every conversion goes through `try_cast` or a guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens import schemas as S

COMPACT_TIME_RE = r"^[0-9]{14}\z"
INTEGER_RE = r"^[+-]?[0-9]+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """An empty field means no value."""
    return F.nullif(col(c), F.lit(""))


def compact_timestamp(c: Column | str) -> Column:
    """14-digit `yyyyMMddHHmmss` text as a UTC timestamp, null unless a valid time.

    Built with `try_make_timestamp` in UTC, so the result does not depend on the
    session time zone. `0`, 12-digit values and impossible dates give null.
    """
    c = col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    seconds = part(13, 2)
    ts = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                              part(11, 2), seconds, F.lit("UTC"))
    return F.when(c.rlike(COMPACT_TIME_RE) & (seconds < 60), ts)


def slot_from_file_name(c: Column | str) -> Column:
    """Slot time of a feed file: the 14-digit prefix of its name."""
    return compact_timestamp(F.substring(col(c), 1, 14))


def to_long(c: Column | str) -> Column:
    return empty_to_null(c).try_cast("bigint")


def to_int(c: Column | str) -> Column:
    return empty_to_null(c).try_cast("int")


def to_double(c: Column | str) -> Column:
    return empty_to_null(c).try_cast("double")


def to_flag(c: Column | str) -> Column:
    """`1` is true, `0` false; anything else is unknown."""
    c = col(c)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def clean_coordinate(c: Column | str) -> Column:
    """Drop every stray `#` around a coordinate, then read it as a number."""
    return empty_to_null(F.translate(col(c), "#", "")).try_cast("double")


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a whole number that fits 64 bits."""
    c = col(c)
    return F.coalesce(c.rlike(INTEGER_RE) & c.try_cast("bigint").isNotNull(), F.lit(False))


PARSERS = {
    S.TEXT: empty_to_null, S.BIGINT: to_long, S.INT: to_int, S.DOUBLE: to_double,
    S.COORD: clean_coordinate, S.FLAG: to_flag, S.TIME: compact_timestamp,
}


def typed(c: Column | str, kind: str) -> Column:
    return PARSERS[kind](c)


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator with no quoting; trailing empties are kept."""
    return F.split(col(c), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep


def field(parts: Column, position: int) -> Column:
    """Field at a 0-based position, null when the line is too short."""
    return F.get(parts, F.lit(position))


def split_list(c: Column | str) -> Column:
    """A `;` list as an array: empty items are dropped, order and repeats are kept.

    An empty or missing cell gives an empty array. Dropping empty items means a
    trailing `;` adds nothing and later items keep their positions.
    """
    return F.filter(F.split(F.coalesce(col(c), F.lit("")), ";", -1), lambda x: x != "")


def _tuple_struct(parts: Column, fields: list[tuple[str, str]]) -> Column:
    return F.struct(*[
        typed(field(parts, i), kind).alias(name) for i, (name, kind) in enumerate(fields)
    ])


def parse_tuples(c: Column | str, fields: list[tuple[str, str]]) -> Column:
    """A `;` list of `#` tuples as an array of structs.

    Missing or empty subfields are null, extra subfields are ignored, and a subfield
    that does not read as its type is null.
    """
    split_items = F.transform(split_list(c), lambda item: F.split(item, "#", -1))
    return F.transform(split_items, lambda parts: _tuple_struct(parts, fields))


def parse_locations(c: Column | str) -> Column:
    return parse_tuples(c, S.LOCATION_FIELDS)


def parse_counts(c: Column | str) -> Column:
    return parse_tuples(c, S.COUNT_FIELDS)


def parse_tone(c: Column | str) -> Column:
    """The comma-separated tone as a struct; fewer than 7 numbers make every field null."""
    parts = F.split(F.coalesce(col(c), F.lit("")), ",", -1)
    complete = F.size(parts) >= len(S.TONE_FIELDS)
    return F.struct(*[
        F.when(complete, typed(field(parts, i), kind)).alias(name)
        for i, (name, kind) in enumerate(S.TONE_FIELDS)
    ])


def iso_timestamp(c: Column | str) -> Column:
    """Read back `2024-03-04T00:15:00.000000Z` text written by the JSON staging sink."""
    return F.to_timestamp(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")


_UTC_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def _utc_field(ts: Column, token: str) -> Column:
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    value = {
        "yyyy": F.year(day), "MM": F.month(day), "dd": F.dayofmonth(day),
        "HH": F.floor(of_day / F.lit(3600)), "mm": F.floor(F.pmod(of_day, F.lit(3600)) / F.lit(60)),
        "ss": F.pmod(of_day, F.lit(60)),
    }[token]
    return F.lpad(value.cast("string"), _UTC_FIELDS[token], "0")


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone.

    Supports `yyyy MM dd HH mm ss` and `'quoted'` literals. The fields come from
    epoch arithmetic (`unix_seconds`, whole days, seconds of the day), so daylight-
    saving changes of the session's zone cannot shift them.
    """
    ts = col(ts)
    parts, i = [], 0
    while i < len(pattern):
        if pattern[i] == "'":
            end = pattern.index("'", i + 1)
            parts.append(F.lit(pattern[i + 1:end]))
            i = end + 1
            continue
        token = next((t for t in _UTC_FIELDS if pattern.startswith(t, i)), None)
        if token is None:
            parts.append(F.lit(pattern[i]))
            i += 1
        else:
            parts.append(_utc_field(ts, token))
            i += len(token)
    return F.when(ts.isNotNull(), F.concat(*parts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))
