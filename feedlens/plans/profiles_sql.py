"""Reference SQL (DuckDB dialect) for the profile jobs in `feedlens.plans.profiles`.

Approximate statistics (sketch quantiles and distinct counts) and the chi-squared test
have no entry here; their tests compare against exact values with the stated bounds.
"""

from __future__ import annotations

from feedlens import schemas as S
from feedlens.plans.feed_sql import (ACCEPTED_EVENTS, ACCEPTED_MENTIONS, EXPLODED_THEMES,
                                     GKG_MAIN_VIEW)

URL_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+(/[^?#\s]*)?(\?[^#\s]*)?(#\S*)?$"

EVENTS_VIEW = f"SELECT {', '.join(S.EVENT_VIEW_COLUMNS)} FROM ({ACCEPTED_EVENTS})"
MENTIONS_VIEW = f"SELECT {', '.join(S.MENTION_VIEW_COLUMNS)} FROM ({ACCEPTED_MENTIONS})"

EVENT_NUMERIC = [n for n, k in S.EVENT_KEPT if k in (S.BIGINT, S.INT, S.DOUBLE, S.COORD)]
MENTION_NUMERIC = ["GLOBALEVENTID", "Confidence", "MentionDocTone"]
TONE_COLUMNS = [c for c in S.GKG_MAIN_COLUMNS if c.startswith("V15Tone_")]

_KIND = {S.BIGINT: "numeric", S.INT: "numeric", S.DOUBLE: "numeric", S.COORD: "numeric",
         S.FLAG: "boolean", S.TIME: "datetime"}
_GKG_KINDS = ([("GKGRECORDID", S.TEXT), ("V21DATE", S.TIME), ("V2SourceCommonName", S.TEXT),
               ("V2DocumentIdentifier", S.TEXT)] + [(c, S.DOUBLE) for c in TONE_COLUMNS])
VIEWS = {"events": (EVENTS_VIEW, S.EVENT_KEPT), "mentions": (MENTIONS_VIEW, S.MENTION_KEPT),
         "gkg_main": (GKG_MAIN_VIEW, _GKG_KINDS)}
VIEW_TIME = {"events": "DATEADDED", "mentions": "MentionTimeDate", "gkg_main": "V21DATE"}


def _kinds(view: str) -> str:
    sql, kept = VIEWS[view]
    cols = []
    for name, kind in kept:
        if kind == S.TEXT:
            cols.append(f"CASE WHEN count({name}) > 0 AND bool_and(regexp_matches({name}, "
                        f"'{URL_RE}')) THEN 'url' ELSE 'categorical' END AS {name}")
        else:
            cols.append(f"'{_KIND[kind]}' AS {name}")
    unpivot = " UNION ALL ".join(f"SELECT '{view}' AS view, '{n}' AS column, {n} AS kind FROM k"
                                 for n, _ in kept)
    return f"WITH k AS (SELECT {', '.join(cols)} FROM ({sql})) {unpivot}"


COLUMN_KINDS = " UNION ALL ".join(f"SELECT * FROM ({_kinds(v)})" for v in VIEWS)


def _ts_label(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%dh%Hm%M')"


TIME_SPAN = " UNION ALL ".join(f"""
    SELECT '{view}' AS view, min({col}) AS earliest, max({col}) AS latest,
           {_ts_label(f'min({col})')} || '_to_' || {_ts_label(f'max({col})')} AS span_label
    FROM ({VIEWS[view][0]})""" for view, col in VIEW_TIME.items())

_TYPE_NAMES = {S.TEXT: "string", S.BIGINT: "bigint", S.INT: "int", S.DOUBLE: "double",
               S.COORD: "double", S.FLAG: "boolean", S.TIME: "timestamp"}

FRAME_INFO = " UNION ALL ".join(f"""
    SELECT '{name}' AS column, {i + 1} AS position, '{_TYPE_NAMES[kind]}' AS data_type,
           count({name}) AS non_null, count(*) AS n_rows FROM ({MENTIONS_VIEW})"""
                                for i, (name, kind) in enumerate(S.MENTION_KEPT))


def _overview(view: str) -> str:
    sql, kept = VIEWS[view]
    nulls = " + ".join(f"count(*) - count({n})" for n, _ in kept)
    return f"""
    SELECT '{view}' AS view, count(*) AS n_rows, {len(kept)} AS n_columns,
           CAST({nulls} AS BIGINT) AS missing_cells,
           CASE WHEN count(*) > 0 THEN ({nulls}) / (count(*) * {len(kept)}) END
               AS p_missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}))) AS n_duplicate_rows,
           (SELECT count(*) FILTER (kind = 'numeric') FROM ({_kinds(view)})) AS n_numeric,
           (SELECT count(*) FILTER (kind = 'categorical') FROM ({_kinds(view)})) AS n_categorical,
           (SELECT count(*) FILTER (kind = 'boolean') FROM ({_kinds(view)})) AS n_boolean,
           (SELECT count(*) FILTER (kind = 'datetime') FROM ({_kinds(view)})) AS n_datetime,
           (SELECT count(*) FILTER (kind = 'url') FROM ({_kinds(view)})) AS n_url
    FROM ({sql})"""


OVERVIEW = " UNION ALL ".join(f"SELECT * FROM ({_overview(v)})" for v in VIEWS)

MISSING = " UNION ALL ".join(f"""
    SELECT '{n}' AS column, count(*) - count({n}) AS n_missing,
           CASE WHEN count(*) > 0 THEN (count(*) - count({n})) / count(*) END AS p_missing
    FROM ({EVENTS_VIEW})""" for n in S.EVENT_VIEW_COLUMNS)

DISTINCT = " UNION ALL ".join(f"""
    SELECT '{n}' AS column, coalesce(sum(freq), 0) AS n, count(freq) AS n_distinct,
           CASE WHEN sum(freq) > 0 THEN count(freq) / sum(freq) END AS p_distinct,
           count(*) FILTER (freq = 1) AS n_unique,
           CASE WHEN sum(freq) > 0 THEN (count(*) FILTER (freq = 1)) / sum(freq) END AS p_unique
    FROM (SELECT {n}, count(*) AS freq FROM ({MENTIONS_VIEW}) WHERE {n} IS NOT NULL GROUP BY 1)"""
                              for n in S.MENTION_VIEW_COLUMNS)

NUMERIC = " UNION ALL ".join(f"""
    SELECT '{n}' AS column, count(x) AS n, sum(x) AS sum, avg(x) AS mean, min(x) AS min,
           max(x) AS max, max(x) - min(x) AS range, var_samp(x) AS variance,
           stddev_samp(x) AS stddev,
           CASE WHEN avg(x) <> 0 THEN stddev_samp(x) / avg(x) END AS cv,
           CASE WHEN count(x) > 2 AND var_pop(x) > 0 THEN skewness(x) END AS skewness,
           CASE WHEN count(x) > 3 AND var_pop(x) > 0 THEN kurtosis(x) END AS kurtosis,
           count(*) FILTER (x = 0) AS n_zeros, count(*) FILTER (x < 0) AS n_negative,
           count(*) FILTER (isinf(x)) AS n_infinite
    FROM (SELECT CAST({n} AS DOUBLE) AS x FROM ({EVENTS_VIEW}))""" for n in EVENT_NUMERIC)

QUANTILES = " UNION ALL ".join(f"""
    SELECT '{n}' AS column, q[1] AS q05, q[2] AS q25, q[3] AS q50, q[4] AS q75, q[5] AS q95,
           q[4] - q[2] AS iqr,
           (SELECT quantile_cont(abs(CAST({n} AS DOUBLE) - q[3]), 0.5) FROM ({MENTIONS_VIEW}))
               AS mad
    FROM (SELECT quantile_cont(CAST({n} AS DOUBLE), [0.05, 0.25, 0.5, 0.75, 0.95]) AS q
          FROM ({MENTIONS_VIEW}))""" for n in MENTION_NUMERIC)


def _histogram(values_sql: str, max_bins: int = 40) -> str:
    """Histogram rule over `(column, x)` rows, empty bins included."""
    return f"""
    WITH v AS ({values_sql}),
    s AS (SELECT "column", min(x) AS lo, max(x) AS hi, count(DISTINCT x) AS nd FROM v
          GROUP BY "column"),
    k AS (SELECT *, CASE WHEN lo = hi THEN 1 ELSE least({max_bins}, nd) END AS k,
                 (hi - lo) / least({max_bins}, nd) AS w FROM s),
    b AS (SELECT v.column, CASE WHEN hi = lo THEN 1
                 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, k) END AS bin
          FROM v JOIN k USING ("column")),
    c AS (SELECT "column", bin, count(*) AS count FROM b GROUP BY ALL),
    g AS (SELECT "column", lo, hi, w, unnest(range(1, k + 1)) AS bin FROM k)
    SELECT g.column, CAST(g.bin AS INTEGER) AS bin,
           CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * w END AS lower,
           CASE WHEN hi = lo THEN hi ELSE lo + g.bin * w END AS upper,
           coalesce(c.count, 0) AS count
    FROM g LEFT JOIN c ON c.column = g.column AND c.bin = g.bin"""


HISTOGRAM = _histogram(" UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST({c} AS DOUBLE) AS x FROM ({GKG_MAIN_VIEW}) WHERE {c} IS NOT NULL"
    for c in TONE_COLUMNS))

FREQUENCY_HISTOGRAM = _histogram(f"""
    SELECT "column", CAST(freq AS DOUBLE) AS x FROM (
      SELECT "column", freq, row_number() OVER (PARTITION BY "column" ORDER BY freq DESC, value)
                AS r
      FROM (SELECT 'V1Themes' AS column, V1Themes AS value, count(*) AS freq
            FROM ({EXPLODED_THEMES}) WHERE V1Themes IS NOT NULL GROUP BY ALL
            UNION ALL
            SELECT 'V2SourceCommonName', V2SourceCommonName, count(*)
            FROM ({GKG_MAIN_VIEW}) WHERE V2SourceCommonName IS NOT NULL GROUP BY ALL))
    WHERE r <= 50""")

DATETIME = f"""
    WITH h AS ({_histogram(" UNION ALL ".join(
        f"SELECT '{c}' AS column, epoch({c}) AS x FROM ({MENTIONS_VIEW}) WHERE {c} IS NOT NULL"
        for c in ("EventTimeDate", "MentionTimeDate")))}),
    r AS ({" UNION ALL ".join(
        f"SELECT '{c}' AS column, min({c}) AS min_ts, max({c}) AS max_ts FROM ({MENTIONS_VIEW})"
        for c in ("EventTimeDate", "MentionTimeDate"))})
    SELECT h.column, min_ts, max_ts, CAST(epoch(max_ts) - epoch(min_ts) AS BIGINT) AS range_seconds,
           bin, lower, upper, count
    FROM h JOIN r USING ("column")"""

BOOLEAN = f"""
    SELECT 'events' AS view, 'IsRootEvent' AS column, count(*) FILTER (IsRootEvent) AS n_true,
           count(*) FILTER (NOT IsRootEvent) AS n_false,
           count(*) FILTER (IsRootEvent IS NULL) AS n_missing FROM ({EVENTS_VIEW})
    UNION ALL
    SELECT 'mentions', 'InRawText', count(*) FILTER (InRawText), count(*) FILTER (NOT InRawText),
           count(*) FILTER (InRawText IS NULL) FROM ({MENTIONS_VIEW})"""


def _url_parts(column: str, view_sql: str) -> str:
    return f"""
    SELECT '{column}' AS column, u,
           split_part(u, '://', 1) AS scheme,
           regexp_extract(substr(u, strpos(u, '://') + 3), '^[^/?#]*') AS host,
           substr(substr(u, strpos(u, '://') + 3),
                  length(regexp_extract(substr(u, strpos(u, '://') + 3), '^[^/?#]*')) + 1)
               AS rest
    FROM (SELECT {column} AS u FROM ({view_sql})) WHERE regexp_matches(u, '{URL_RE}')"""


URL_TOP_PARTS = f"""
    WITH p AS ({_url_parts('SOURCEURL', EVENTS_VIEW)}
               UNION ALL {_url_parts('MentionIdentifier', MENTIONS_VIEW)}),
    parts AS (
      SELECT "column", 'scheme' AS part, scheme AS value FROM p
      UNION ALL SELECT "column", 'host', host FROM p
      UNION ALL SELECT "column", 'path', regexp_extract(rest, '^(/[^?#]*)', 1) FROM p
          WHERE starts_with(rest, '/')
      UNION ALL SELECT "column", 'query', regexp_extract(rest, '^[^?#]*\\?([^#]*)', 1) FROM p
          WHERE regexp_matches(rest, '^[^#]*\\?')
      UNION ALL SELECT "column", 'fragment', regexp_extract(rest, '^[^#]*#(.*)$', 1) FROM p
          WHERE contains(rest, '#')),
    c AS (SELECT "column", part, value, count(*) AS count FROM parts GROUP BY ALL)
    SELECT "column", part,
           CAST(row_number() OVER (PARTITION BY "column", part ORDER BY count DESC, value)
                AS INTEGER) AS rank, value, count
    FROM c QUALIFY rank <= 30"""

PEARSON = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count(y, x) AS n,
           CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS pearson
    FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM ({EVENTS_VIEW}))"""
                             for i, a in enumerate(EVENT_NUMERIC) for b in EVENT_NUMERIC[i + 1:])

SPEARMAN = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           CASE WHEN count(*) >= 2 AND regr_sxx(rb, ra) > 0 AND regr_syy(rb, ra) > 0
                THEN regr_sxy(rb, ra) / sqrt(regr_sxx(rb, ra) * regr_syy(rb, ra)) END AS spearman
    FROM (SELECT (rank() OVER (ORDER BY x) + rank() OVER (ORDER BY x)
                  + count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
                 (rank() OVER (ORDER BY y) + rank() OVER (ORDER BY y)
                  + count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
          FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM ({MENTIONS_VIEW})
                WHERE {a} IS NOT NULL AND {b} IS NOT NULL))"""
                              for i, a in enumerate(MENTION_NUMERIC)
                              for b in MENTION_NUMERIC[i + 1:])


def _bins(col: str, x: str) -> str:
    return f"""(SELECT '{col}' AS column, min({x}) AS lo, max({x}) AS hi,
                count(DISTINCT {x}) AS nd FROM ({GKG_MAIN_VIEW}))"""


_INTERACTION_COLS = TONE_COLUMNS + ["V21DATE"]


def _num(c: str) -> str:
    return f"epoch({c})" if c == "V21DATE" else f"CAST({c} AS DOUBLE)"


def _bin_expr(c: str) -> str:
    s = f"s_{c}"
    return (f"CASE WHEN {_num(c)} IS NULL THEN NULL WHEN {s}.hi = {s}.lo THEN 1 ELSE "
            f"least(CAST(floor(({_num(c)} - {s}.lo) / (({s}.hi - {s}.lo) / least(40, {s}.nd)))"
            f" AS INTEGER) + 1, least(40, {s}.nd)) END")


INTERACTIONS = f"""
    WITH b AS (SELECT {", ".join(f"{_bin_expr(c)} AS b_{c}" for c in _INTERACTION_COLS)}
               FROM ({GKG_MAIN_VIEW}) g,
                    {", ".join(f"{_bins(c, _num(c))} s_{c}" for c in _INTERACTION_COLS)})
    {" UNION ALL ".join(
        f"SELECT '{t}' AS target, '{c}' AS column, b_{t} AS target_bin, b_{c} AS column_bin, "
        f"count(*) AS count FROM b WHERE b_{t} IS NOT NULL AND b_{c} IS NOT NULL GROUP BY ALL"
        for t in ("V15Tone_Tone", "V21DATE") for c in _INTERACTION_COLS if c != t)}"""

_DUP_ORDER = ["GLOBALEVENTID", "MentionTimeDate", "MentionIdentifier"] + [
    c for c in S.MENTION_VIEW_COLUMNS
    if c not in ("GLOBALEVENTID", "MentionTimeDate", "MentionIdentifier")]

DUPLICATES = f"""
    WITH g AS (SELECT {", ".join(S.MENTION_VIEW_COLUMNS)}, count(*) AS count
               FROM ({MENTIONS_VIEW}) GROUP BY ALL HAVING count(*) > 1)
    SELECT CAST(row_number() OVER (ORDER BY count DESC,
               {", ".join(f"{c} ASC NULLS FIRST" for c in _DUP_ORDER)}) AS INTEGER) AS rank,
           {", ".join(S.MENTION_VIEW_COLUMNS)}, count,
           (SELECT CAST(coalesce(sum(count - 1), 0) AS BIGINT) FROM g) AS extra_rows
    FROM g QUALIFY rank <= 10"""

MONOTONICITY = " UNION ALL ".join(f"""
    SELECT '{c}' AS column,
           CASE WHEN count(*) < 2 OR (bool_and(coalesce(x >= p, true))
                                      AND bool_and(coalesce(x <= p, true))) THEN 'constant'
                WHEN bool_and(coalesce(x >= p, true)) THEN 'increasing'
                WHEN bool_and(coalesce(x <= p, true)) THEN 'decreasing' ELSE 'none' END
               AS monotonic,
           coalesce(count(*) >= 2 AND (bool_and(coalesce(x > p, true))
                                       OR bool_and(coalesce(x < p, true))), false) AS strict
    FROM (SELECT x, lag(x) OVER (ORDER BY slot_ts, source_file, line_no) AS p
          FROM (SELECT CAST({c} AS DOUBLE) AS x, slot_ts, source_file, line_no
                FROM ({ACCEPTED_MENTIONS}) WHERE {c} IS NOT NULL))""" for c in MENTION_NUMERIC)

TOP_VALUES = " UNION ALL ".join(f"""
    SELECT * FROM (
      WITH c AS (SELECT {c} AS value, count(*) AS count FROM ({MENTIONS_VIEW})
                 WHERE {c} IS NOT NULL GROUP BY 1),
      r AS (SELECT *, row_number() OVER (ORDER BY count DESC, value) AS rank FROM c)
      SELECT '{c}' AS column, 'value' AS kind, CAST(rank AS INTEGER) AS rank, value, count
      FROM r WHERE rank <= 30
      UNION ALL
      SELECT '{c}', 'other', NULL, NULL, coalesce(sum(count) FILTER (rank > 30), 0) FROM r
      UNION ALL
      SELECT '{c}', 'missing', NULL, NULL, count(*) - count({c}) FROM ({MENTIONS_VIEW}))"""
                                for c in ["MentionType", "MentionSourceName", "MentionIdentifier"])

EXTREME_VALUES = " UNION ALL ".join(f"""
    SELECT * FROM (
      WITH c AS (SELECT CAST({c} AS DOUBLE) AS value, count(*) AS count FROM ({EVENTS_VIEW})
                 WHERE {c} IS NOT NULL GROUP BY 1)
      SELECT '{c}' AS column, 'min' AS "end",
             CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS rank, value, count
      FROM c QUALIFY rank <= 10
      UNION ALL
      SELECT '{c}', 'max', CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER) AS rank,
             value, count
      FROM c QUALIFY rank <= 10)""" for c in EVENT_NUMERIC)

SAMPLES = f"""
    WITH m AS ({ACCEPTED_MENTIONS})
    SELECT * FROM (
      SELECT 'head' AS "end",
             CAST(row_number() OVER (ORDER BY slot_ts, source_file, line_no) AS INTEGER) AS rank,
             source_file, line_no, {", ".join(S.MENTION_VIEW_COLUMNS)} FROM m QUALIFY rank <= 10
      UNION ALL
      SELECT 'tail', CAST(row_number() OVER (ORDER BY slot_ts DESC, source_file DESC,
                                                 line_no DESC) AS INTEGER) AS rank,
             source_file, line_no, {", ".join(S.MENTION_VIEW_COLUMNS)} FROM m QUALIFY rank <= 10)"""
