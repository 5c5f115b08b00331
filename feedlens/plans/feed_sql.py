"""Reference SQL (DuckDB dialect) for the cleaning jobs and relational reports.

Each constant computes the same result as the job of the same name in
`feedlens.plans.feed`, written independently as plain SQL over the raw tables
registered as views under their table names. Tests run both and compare.
"""

from __future__ import annotations

from feedlens import schemas as S


def _compact_ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{14}}') "
            f"THEN try_strptime({x}, '%Y%m%d%H%M%S') END")


def _is_int(x: str) -> str:
    return (f"coalesce(regexp_full_match({x}, '[+-]?[0-9]+') "
            f"AND TRY_CAST({x} AS BIGINT) IS NOT NULL, false)")


def _typed(x: str, kind: str) -> str:
    return {
        S.TEXT: f"NULLIF({x}, '')",
        S.BIGINT: f"TRY_CAST(NULLIF({x}, '') AS BIGINT)",
        S.INT: f"TRY_CAST(NULLIF({x}, '') AS INTEGER)",
        S.DOUBLE: f"TRY_CAST(NULLIF({x}, '') AS DOUBLE)",
        S.COORD: f"TRY_CAST(NULLIF(replace({x}, '#', ''), '') AS DOUBLE)",
        S.FLAG: f"CASE {x} WHEN '1' THEN true WHEN '0' THEN false END",
        S.TIME: _compact_ts(x),
    }[kind]


def _f(i: int) -> str:
    return f"f[{i + 1}]"


def _classified(table: str, n_fields: int, rules: list[tuple[str, str]]) -> str:
    cases = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules)
    return f"""
    SELECT source_file, line_no, line, f,
           CASE WHEN len(f) <> {n_fields} THEN 'width' {cases} END AS reject_reason
    FROM (SELECT source_file, line_no, any_value(line) AS line,
                 string_split(any_value(line), chr(9)) AS f
          FROM {table} GROUP BY source_file, line_no)"""


EVENT_CLASSIFIED = _classified("event_lines", len(S.EVENT_FIELDS), [
    ("bad_id", f"NOT {_is_int(_f(0))}"),
    ("bad_date", f"{_compact_ts(_f(S.EVENT_FIELDS.index('DATEADDED')))} IS NULL"),
])

MENTION_CLASSIFIED = _classified("mention_lines", len(S.MENTION_FIELDS), [
    ("bad_id", f"NOT {_is_int(_f(0))}"),
    ("bad_date", f"{_compact_ts(_f(1))} IS NULL OR {_compact_ts(_f(2))} IS NULL"),
])


def _accepted(classified: str, kept, fields) -> str:
    cols = ",\n           ".join(
        f"{_typed(_f(fields.index(name)), kind)} AS {name}" for name, kind in kept)
    return f"""
    SELECT {cols},
           source_file, line_no, {_compact_ts('substr(source_file, 1, 14)')} AS slot_ts
    FROM ({classified}) WHERE reject_reason IS NULL"""


ACCEPTED_EVENTS = _accepted(EVENT_CLASSIFIED, S.EVENT_KEPT, S.EVENT_FIELDS)
ACCEPTED_MENTIONS = _accepted(MENTION_CLASSIFIED, S.MENTION_KEPT, S.MENTION_FIELDS)

REJECTED_EVENT_LINES = f"""
    SELECT source_file, line_no, reject_reason, line FROM ({EVENT_CLASSIFIED})
    WHERE reject_reason IS NOT NULL"""

REJECTED_MENTION_LINES = f"""
    SELECT source_file, line_no, reject_reason, line FROM ({MENTION_CLASSIFIED})
    WHERE reject_reason IS NOT NULL"""

# Records rebuilt by a running max of start-line numbers per file.
REPAIRED_RECORDS = r"""
    WITH l AS (SELECT source_file, line_no, any_value(line) AS line
               FROM gkg_lines GROUP BY source_file, line_no),
    o AS (SELECT *, coalesce(
                 max(CASE WHEN regexp_matches(line, '^[0-9]{14}-T?[0-9]+\t') THEN line_no END)
                     OVER (PARTITION BY source_file ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 min(line_no) OVER (PARTITION BY source_file)) AS owner
          FROM l),
    m AS (SELECT *, max(line_no) OVER (PARTITION BY source_file, owner) AS last_no FROM o)
    SELECT source_file, owner AS line_no, CAST(count(*) AS INTEGER) AS n_lines,
           string_agg(CASE WHEN line_no < last_no AND suffix(line, chr(13))
                           THEN left(line, length(line) - 1) ELSE line END, ''
                      ORDER BY line_no) AS record
    FROM m GROUP BY source_file, owner"""

GKG_KEPT_POSITIONS = [S.GKG_FIELDS.index(name) for name in S.GKG_KEPT]

GKG_CLASSIFIED = f"""
    SELECT source_file, line_no, record, f,
           CASE WHEN len(f) <> {len(S.GKG_FIELDS)} THEN 'width'
                WHEN ({' + '.join(f"(coalesce({_f(i)}, '') <> '')::INT" for i in GKG_KEPT_POSITIONS)}) < 5
                     THEN 'sparse'
                WHEN {_compact_ts(_f(1))} IS NULL THEN 'bad_date' END AS reject_reason
    FROM (SELECT *, string_split(record, chr(9)) AS f FROM ({REPAIRED_RECORDS}))"""

REJECTED_GKG_RECORDS = f"""
    SELECT source_file, line_no, reject_reason, record FROM ({GKG_CLASSIFIED})
    WHERE reject_reason IS NOT NULL"""


def _tone_field(i: int, kind: str) -> str:
    parts = "string_split(coalesce(f[16], ''), ',')"
    return f"CASE WHEN len({parts}) >= 7 THEN {_typed(f'{parts}[{i + 1}]', kind)} END"


GKG_MAIN_VIEW = f"""
    SELECT NULLIF(f[1], '') AS GKGRECORDID, {_compact_ts('f[2]')} AS V21DATE,
           NULLIF(f[4], '') AS V2SourceCommonName, NULLIF(f[5], '') AS V2DocumentIdentifier,
           {", ".join(f"{_tone_field(i, kind)} AS V15Tone_{name}"
                      for i, (name, kind) in enumerate(S.TONE_FIELDS))}
    FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL"""


def _list_view(position: int, name: str) -> str:
    """Exploded list view: one row per non-empty `;` item, one null row when none."""
    main = ", ".join(S.GKG_MAIN_COLUMNS)
    return f"""
    WITH r AS (SELECT row_number() OVER () AS rid, *,
                      list_filter(string_split(coalesce(f[{position + 1}], ''), ';'),
                                  lambda x: x <> '') AS items
               FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL),
    v AS (SELECT rid, NULLIF(f[1], '') AS GKGRECORDID, {_compact_ts('f[2]')} AS V21DATE,
                 NULLIF(f[4], '') AS V2SourceCommonName,
                 NULLIF(f[5], '') AS V2DocumentIdentifier,
                 {", ".join(f"{_tone_field(i, kind)} AS V15Tone_{n}"
                            for i, (n, kind) in enumerate(S.TONE_FIELDS))},
                 CASE WHEN len(items) = 0 THEN [NULL] ELSE items END AS items FROM r)
    SELECT {main}, unnest(items) AS {name} FROM v"""


EXPLODED_THEMES = _list_view(S.GKG_FIELDS.index("V1Themes"), "V1Themes")
EXPLODED_PERSONS = _list_view(S.GKG_FIELDS.index("V1Persons"), "V1Persons")
EXPLODED_ORGANIZATIONS = _list_view(S.GKG_FIELDS.index("V1Organizations"), "V1Organizations")


def _tuple_view(position: int, prefix: str, fields) -> str:
    main = ", ".join(S.GKG_MAIN_COLUMNS)
    item_cols = ", ".join(
        f"{_typed(f'p[{i + 1}]', kind)} AS {prefix}_{name}" for i, (name, kind) in enumerate(fields))
    null_cols = ", ".join(f"NULL AS {prefix}_{name}" for name, _ in fields)
    return f"""
    WITH r AS (SELECT row_number() OVER () AS rid, *,
                      list_filter(string_split(coalesce(f[{position + 1}], ''), ';'),
                                  lambda x: x <> '') AS items
               FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL),
    v AS (SELECT rid, items, NULLIF(f[1], '') AS GKGRECORDID, {_compact_ts('f[2]')} AS V21DATE,
                 NULLIF(f[4], '') AS V2SourceCommonName,
                 NULLIF(f[5], '') AS V2DocumentIdentifier,
                 {", ".join(f"{_tone_field(i, kind)} AS V15Tone_{n}"
                            for i, (n, kind) in enumerate(S.TONE_FIELDS))} FROM r),
    e AS (SELECT v.*, string_split(unnest(items), '#') AS p FROM v WHERE len(items) > 0)
    SELECT {main}, {item_cols} FROM e
    UNION ALL
    SELECT {main}, {null_cols} FROM v WHERE len(items) = 0"""


EXPLODED_LOCATIONS = _tuple_view(S.GKG_FIELDS.index("V1Locations"), "V1Locations",
                                 S.LOCATION_FIELDS)
EXPLODED_COUNTS = _tuple_view(S.GKG_FIELDS.index("V1Counts"), "V1Counts", S.COUNT_FIELDS)

THEME_TONE_TOP30 = f"""
    SELECT V1Themes AS theme, count(*) AS n_rows, avg(V15Tone_Tone) AS mean_tone
    FROM ({EXPLODED_THEMES}) WHERE V1Themes IS NOT NULL
    GROUP BY V1Themes ORDER BY n_rows DESC, theme LIMIT 30"""

EVENTS_WITH_MENTIONS = f"""
    WITH e AS (SELECT DISTINCT GLOBALEVENTID FROM ({ACCEPTED_EVENTS})),
    m AS (SELECT GLOBALEVENTID, count(*) AS n_mentions,
                 count(DISTINCT MentionSourceName) AS n_sources,
                 avg(Confidence) AS mean_confidence
          FROM ({ACCEPTED_MENTIONS}) GROUP BY GLOBALEVENTID)
    SELECT e.GLOBALEVENTID, coalesce(m.n_mentions, 0) AS n_mentions,
           coalesce(m.n_sources, 0) AS n_sources, m.mean_confidence
    FROM e LEFT JOIN m USING (GLOBALEVENTID)"""

MENTIONS_WITH_DOCUMENTS = f"""
    SELECT m.source_file, m.line_no, m.GLOBALEVENTID, m.MentionDocTone,
           g.GKGRECORDID, g.V15Tone_Tone AS doc_tone
    FROM ({ACCEPTED_MENTIONS}) m JOIN ({GKG_MAIN_VIEW}) g
      ON m.MentionIdentifier = g.V2DocumentIdentifier
    WHERE m.MentionType = '1'"""

MENTION_AGE = f"""
    SELECT source_file, line_no, GLOBALEVENTID,
           CAST(epoch(MentionTimeDate) - epoch(EventTimeDate) AS BIGINT) AS age_seconds,
           epoch(MentionTimeDate) = epoch(EventTimeDate) AS is_first,
           CAST(floor((epoch(MentionTimeDate) - epoch(EventTimeDate)) / 86400) AS BIGINT)
               AS age_days
    FROM ({ACCEPTED_MENTIONS})"""

MOST_CONFIDENT_MENTION = f"""
    SELECT GLOBALEVENTID, Confidence, MentionTimeDate, MentionSourceName, MentionIdentifier,
           source_file, line_no
    FROM ({ACCEPTED_MENTIONS})
    QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID
        ORDER BY Confidence DESC NULLS LAST, MentionTimeDate, MentionIdentifier NULLS LAST,
                 source_file, line_no) = 1"""
