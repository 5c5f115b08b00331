"""Reference SQL (DuckDB dialect) for the reports in `feedlens.plans.insights`."""

from __future__ import annotations

from feedlens import schemas as S
from feedlens.plans.codes_sql import CODEBOOK_DIMENSION, DECODED_EVENT_CODES
from feedlens.plans.feed_sql import (ACCEPTED_EVENTS, ACCEPTED_MENTIONS, EVENT_CLASSIFIED, EXPLODED_COUNTS, GKG_CLASSIFIED,
                                     GKG_MAIN_VIEW, MENTION_CLASSIFIED)
from feedlens.plans.files_sql import SLOT_MANIFEST, UPDATE_MANIFEST

SOURCE_PAIRS = f"""
    WITH m AS (SELECT GLOBALEVENTID AS id, MentionSourceName AS s,
                      epoch(MentionTimeDate) - epoch(EventTimeDate) AS lag
               FROM ({ACCEPTED_MENTIONS}) WHERE MentionSourceName IS NOT NULL),
    l AS (SELECT DISTINCT id, s FROM m WHERE lag = 0),
    f AS (SELECT id, s, min(lag) AS lag FROM m ANTI JOIN l USING (id, s) WHERE lag > 0 GROUP BY id, s)
    SELECT l.s AS leader, f.s AS follower, count(*) AS n_events, avg(f.lag) AS mean_lag_seconds,
           CAST(max(f.lag) AS BIGINT) AS max_lag_seconds
    FROM l JOIN f USING (id) GROUP BY l.s, f.s"""

_FIRST_EVENTS = f"""
    SELECT * FROM ({ACCEPTED_EVENTS})
    QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY slot_ts, source_file, line_no) = 1"""

COUNTRY_RELATIONS = f"""
    WITH m AS (SELECT GLOBALEVENTID, count(*) AS n FROM ({ACCEPTED_MENTIONS}) GROUP BY ALL),
    d AS (SELECT CAST(DATEADDED AS DATE) AS event_date, Actor1CountryCode AS source_country,
                 Actor2CountryCode AS target_country, count(*) AS n_events,
                 count(*) FILTER (QuadClass IN (1, 2)) AS n_cooperation,
                 count(*) FILTER (QuadClass IN (3, 4)) AS n_conflict, avg(AvgTone) AS mean_tone,
                 CAST(coalesce(sum(m.n), 0) AS BIGINT) AS n_mentions
          FROM ({_FIRST_EVENTS}) LEFT JOIN m USING (GLOBALEVENTID)
          WHERE Actor1CountryCode IS NOT NULL AND Actor2CountryCode IS NOT NULL GROUP BY ALL),
    c AS (SELECT code, label FROM ({CODEBOOK_DIMENSION}) WHERE domain = 'country')
    SELECT d.*, a.label AS source_label, b.label AS target_label,
           (SELECT CAST(sum(w.n_conflict) AS BIGINT) FROM d w
            WHERE w.source_country = d.source_country AND w.target_country = d.target_country
              AND w.event_date BETWEEN d.event_date - 6 AND d.event_date) AS n_conflict_week
    FROM d LEFT JOIN c a ON a.code = source_country LEFT JOIN c b ON b.code = target_country"""


def _items(name: str) -> str:
    position = S.GKG_FIELDS.index(name) + 1
    return f"list_distinct(list_filter(string_split(coalesce(f[{position}], ''), ';'), lambda x: x <> ''))"


def _top(name: str) -> str:
    return f"""SELECT id, list(item ORDER BY n DESC, item)[1:5] AS top FROM
        (SELECT id, item, count(*) AS n FROM (SELECT id, unnest({name}) AS item FROM r) GROUP BY ALL) GROUP BY id"""


EVENT_BRIEFS = f"""
    WITH g AS (SELECT f[5] AS doc, {_items('V1Themes')} AS themes, {_items('V1Persons')} AS persons,
                      string_split(coalesce(f[16], ''), ',') AS t
               FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL AND f[5] <> ''),
    m AS (SELECT GLOBALEVENTID AS id, MentionType, MentionIdentifier AS doc FROM ({ACCEPTED_MENTIONS})),
    r AS (SELECT id, g.*, CASE WHEN len(t) >= 7 THEN TRY_CAST(t[1] AS DOUBLE) END AS tone
          FROM (SELECT DISTINCT id, doc FROM m WHERE MentionType = '1') JOIN g USING (doc)),
    n AS (SELECT id, count(*) AS n FROM m GROUP BY id),
    d AS (SELECT id, count(DISTINCT doc) AS n, avg(tone) AS tone FROM r GROUP BY id),
    t AS ({_top('themes')}), p AS ({_top('persons')}),
    e AS (SELECT GLOBALEVENTID AS id, nearest_label AS event_label
          FROM ({_FIRST_EVENTS}) JOIN ({DECODED_EVENT_CODES}) USING (source_file, line_no))
    SELECT e.id AS GLOBALEVENTID, event_label, coalesce(n.n, 0) AS n_mentions, coalesce(d.n, 0) AS n_documents,
           d.tone AS mean_doc_tone, coalesce(t.top, []) AS top_themes, coalesce(p.top, []) AS top_persons
    FROM e LEFT JOIN n USING (id) LEFT JOIN d USING (id) LEFT JOIN t USING (id) LEFT JOIN p USING (id)"""

_NUMBERS = (S.BIGINT, S.INT, S.DOUBLE, S.COORD)


def _drift(view: str, rows: str, column: str, kind: str) -> str:
    """Drift of one column from the week of 4 March 2024 to the next."""
    gap = ("max(abs(sum_before / n_before - sum_after / n_after))" if kind in _NUMBERS
           else "sum(abs(before / n_before - after / n_after)) / 2")
    return f"""
    SELECT '{view}' AS view, '{column}' AS "column", any_value(p_before) AS p_missing_before,
           any_value(p_after) AS p_missing_after, {gap} AS drift
    FROM (SELECT count(*) FILTER (v IS NULL AND NOT later) / nullif(count(*) FILTER (NOT later), 0) AS p_before,
                 count(*) FILTER (v IS NULL AND later) / nullif(count(*) FILTER (later), 0) AS p_after,
                 nullif(count(v) FILTER (NOT later), 0) AS n_before, nullif(count(v) FILTER (later), 0) AS n_after
          FROM (SELECT {column} AS v, later FROM {rows}))
    LEFT JOIN (SELECT v, count(*) FILTER (NOT later) AS before, count(*) FILTER (later) AS after,
                      sum(before) OVER (ORDER BY v) AS sum_before, sum(after) OVER (ORDER BY v) AS sum_after
               FROM (SELECT {column} AS v, later FROM {rows}) WHERE v IS NOT NULL GROUP BY v) ON true"""


def _weeks(rows: str) -> str:
    return f"""SELECT *, slot_ts >= TIMESTAMP '2024-03-11' AS later FROM ({rows})
        WHERE slot_ts >= TIMESTAMP '2024-03-04' AND slot_ts < TIMESTAMP '2024-03-18'"""


_GKG_KINDS = [(c, S.TEXT) for c in S.GKG_MAIN_COLUMNS[:4] if c != "V21DATE"] + [
    ("V15Tone_" + name, kind) for name, kind in S.TONE_FIELDS]
_GKG_ROWS = GKG_MAIN_VIEW.replace(
    "SELECT ", "SELECT try_strptime(substr(source_file, 1, 14), '%Y%m%d%H%M%S') AS slot_ts, ", 1)

WEEKLY_DRIFT = f"""
    WITH e AS MATERIALIZED ({_weeks(ACCEPTED_EVENTS)}), m AS MATERIALIZED ({_weeks(ACCEPTED_MENTIONS)}),
    g AS MATERIALIZED ({_weeks(_GKG_ROWS)})
    {" UNION ALL ".join(
        _drift(view, rows, column, kind)
        for view, rows, kept in (("events", "e", S.EVENT_KEPT), ("mentions", "m", S.MENTION_KEPT),
                                 ("gkg_main", "g", _GKG_KINDS))
        for column, kind in kept if kind != S.TIME)}"""


_HOURLY_GKG = f"""
    SELECT date_trunc('hour', strptime(left(source_file, 14), '%Y%m%d%H%M%S')) AS hour,
           {_items('V1Themes')} AS theme, {_items('V1Persons')} AS person, {_items('V1Organizations')} AS organization
    FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL"""

EMERGING_TOPICS = f"""
    WITH g AS ({_HOURLY_GKG}), r AS (SELECT hour, count(*) AS n FROM g GROUP BY hour),
    t AS (SELECT kind, topic, hour, count(*) AS n FROM (
              SELECT 'theme' AS kind, unnest(theme) AS topic, hour FROM g UNION ALL
              SELECT 'person', unnest(person), hour FROM g UNION ALL
              SELECT 'organization', unnest(organization), hour FROM g) GROUP BY ALL),
    w AS (SELECT a.hour, any_value(a.n) AS n, sum(b.n) AS before FROM r a
          LEFT JOIN r b ON b.hour < a.hour AND b.hour >= a.hour - INTERVAL 168 HOUR GROUP BY a.hour),
    e AS (SELECT a.kind, a.topic, a.hour, any_value(a.n) AS n,
                 coalesce(sum(b.n) FILTER (b.hour >= a.hour - INTERVAL 168 HOUR), 0) AS before, count(b.hour) = 0 AS is_new
          FROM t a LEFT JOIN t b ON a.kind = b.kind AND a.topic = b.topic AND b.hour < a.hour GROUP BY ALL)
    SELECT kind, topic, hour, n_documents, expected, (n_documents - expected) / sqrt(nullif(expected, 0)) AS surge, is_new
    FROM (SELECT kind, topic, hour, e.n AS n_documents, w.n * e.before / w.before AS expected, is_new FROM e JOIN w USING (hour))"""

CRISIS_MAP = f"""
    WITH r AS (SELECT V1Counts_CountType AS count_type, V1Counts_LocationFeatureID AS feature_id, V1Counts_Count AS n,
                      V2DocumentIdentifier AS doc, V21DATE AS d, V1Counts_LocationFullName AS place_name,
                      V1Counts_LocationLatitude AS latitude, V1Counts_LocationLongitude AS longitude
               FROM ({EXPLODED_COUNTS}) WHERE count_type IS NOT NULL AND feature_id IS NOT NULL AND n IS NOT NULL AND doc IS NOT NULL),
    t AS (SELECT count_type, feature_id, count(*) AS n_reports, count(DISTINCT doc) AS n_documents, min(n) AS lowest,
                 CAST(median(n) AS DOUBLE) AS median, max(n) AS highest, min(first_date) AS first_date, max(last_date) AS last_date
          FROM (SELECT count_type, feature_id, n, doc, min(d) AS first_date, max(d) AS last_date FROM r GROUP BY ALL) GROUP BY ALL),
    p AS (SELECT feature_id, place_name FROM r WHERE place_name IS NOT NULL GROUP BY feature_id, place_name
          QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY count(*) DESC, place_name) = 1),
    c AS (SELECT feature_id, latitude, longitude FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY feature_id, latitude, longitude
          QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY count(*) DESC, latitude, longitude) = 1)
    SELECT t.*, place_name, latitude, longitude FROM t LEFT JOIN p USING (feature_id) LEFT JOIN c USING (feature_id)"""

EVENT_EMOTIONS = f"""
    WITH g AS (SELECT row_number() OVER () AS id, f[5] AS doc, string_split(f[18], ',') AS items FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL),
    i AS (SELECT id, item[1] AS key, CAST(item[2] AS DOUBLE) AS n FROM (SELECT id, string_split(unnest(items), ':') AS item FROM g)
          WHERE len(item) = 2 AND regexp_full_match(item[2], '-?[0-9]+(\\.[0-9]+)?')),
    d AS (SELECT id, doc, sum(n) AS words FROM i JOIN g USING (id) WHERE key = 'wc' GROUP BY ALL HAVING sum(n) > 0),
    x AS (SELECT id, key AS dimension, sum(n / words) AS density FROM i JOIN d USING (id) WHERE starts_with(key, 'c') GROUP BY ALL),
    k AS (SELECT DISTINCT id, EventRootCode AS code FROM d JOIN ({ACCEPTED_MENTIONS}) m ON m.MentionIdentifier = d.doc AND MentionType = '1'
          JOIN ({ACCEPTED_EVENTS}) e ON e.GLOBALEVENTID = m.GLOBALEVENTID WHERE EventRootCode IS NOT NULL),
    c AS (SELECT code, count(*) AS n FROM k GROUP BY code),
    o AS (SELECT dimension, sum(density) / (SELECT count(*) FROM d) AS overall FROM x GROUP BY dimension)
    SELECT code AS event_root_code, dimension, any_value(c.n) AS n_documents, sum(density) / any_value(c.n) AS mean_density,
           sum(density) / any_value(c.n) / nullif(any_value(overall), 0) AS lift
    FROM x JOIN k USING (id) JOIN c USING (code) JOIN o USING (dimension) GROUP BY code, dimension"""

_RECORDS = " UNION ALL ".join(f"SELECT source_file, reject_reason FROM ({x})" for x in (EVENT_CLASSIFIED, MENTION_CLASSIFIED, GKG_CLASSIFIED))

FEED_AUDIT = f"""
    WITH r AS (SELECT source_file AS file_name, count(*) - count(reject_reason) AS good, count(reject_reason) AS bad FROM ({_RECORDS}) GROUP BY ALL),
    a AS (SELECT source_file AS file_name, count(*) AS n, min(arrived_at) AS t FROM file_arrivals GROUP BY ALL),
    u AS (SELECT DISTINCT table_name, slot_ts FROM ({UPDATE_MANIFEST})),
    f AS (SELECT m.table_name, m.slot_ts, u.slot_ts IS NOT NULL AS announced, coalesce(a.n, 0) AS n_arrivals, a.t AS first_arrival,
                 CAST(floor(epoch(a.t) - epoch(m.slot_ts)) AS BIGINT) AS delay_seconds,
                 CAST(coalesce(good, 0) AS BIGINT) AS records_stored, CAST(coalesce(bad, 0) AS BIGINT) AS records_rejected,
                 '/feed/batch/clean/' || m.table_name || '/' || strftime(m.slot_ts, '%Y%m%d%H%M%S') || '.'
                     || CASE m.table_name WHEN 'events' THEN 'export' ELSE m.table_name END || '.json' IN (SELECT path FROM file_listing) AS staged
          FROM ({SLOT_MANIFEST}) m LEFT JOIN u ON u.table_name = m.table_name AND u.slot_ts = m.slot_ts
          LEFT JOIN a ON a.file_name = m.file_name LEFT JOIN r ON r.file_name = m.file_name)
    SELECT *, CASE WHEN NOT announced THEN 'announce' WHEN n_arrivals = 0 THEN 'arrive' WHEN records_stored = 0 THEN 'clean'
                   WHEN NOT staged THEN 'stage' END AS lost_at FROM f"""
