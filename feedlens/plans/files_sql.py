"""Reference SQL (DuckDB dialect) for the storage, manifest and notice jobs in
`feedlens.plans.files`."""

from __future__ import annotations

ROUTED_FILES = r"""
    WITH n AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM file_listing),
    c AS (SELECT *,
            regexp_full_match(file_name,
                '([0-9]{14})\.(export\.CSV|mentions\.CSV|gkg\.csv)(\.zip)?') AS raw,
            regexp_full_match(file_name, '([0-9]{14})\.(export|mentions|gkg)\.json') AS staged,
            try_strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') AS slot
          FROM n),
    r AS (SELECT *, coalesce((raw OR staged) AND slot IS NOT NULL, false) AS recognised FROM c)
    SELECT path, file_name,
           CASE WHEN recognised THEN CASE split_part(file_name, '.', 2)
                WHEN 'export' THEN 'events' WHEN 'mentions' THEN 'mentions'
                WHEN 'gkg' THEN 'gkg' END END AS table_name,
           CASE WHEN recognised THEN slot END AS slot_ts,
           CASE WHEN recognised THEN CASE WHEN staged THEN 'staged'
                WHEN suffix(file_name, '.zip') THEN 'zip' ELSE 'raw' END END AS kind,
           recognised
    FROM r"""

FILE_INVENTORY = f"""
    WITH p AS (SELECT path, length, string_split(path, '/') AS parts FROM file_listing),
    z AS (SELECT *, list_filter(list_slice(parts, 1, len(parts) - 1), lambda x: x <> '')
                    AS dirs FROM p),
    r AS (SELECT path, table_name FROM ({ROUTED_FILES}))
    SELECT array_to_string(list_slice(dirs, 2, 3), '/') AS zone, r.table_name,
           count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes
    FROM z JOIN r USING (path) GROUP BY ALL"""

_ANNOUNCED = r"""
    WITH l AS (SELECT notice_id, polled_at,
                      regexp_replace(unnest(regexp_split_to_array(body, '\r?\n')),
                                     '^\s+|\s+$', '', 'g') AS text
               FROM update_notices),
    t AS (SELECT *, string_split(text, ' ') AS tokens FROM l WHERE text <> ''),
    u AS (SELECT *, tokens[-1] AS url, regexp_extract(tokens[-1], '[^/]*$') AS name FROM t)
    SELECT notice_id, polled_at,
           CASE regexp_extract(name, '^[0-9]{14}\.(.*)\.zip$', 1)
                WHEN 'export.CSV' THEN 'events' WHEN 'mentions.CSV' THEN 'mentions'
                WHEN 'gkg.csv' THEN 'gkg' END AS table_name,
           try_strptime(substr(name, 1, 14), '%Y%m%d%H%M%S') AS slot_ts, url,
           CASE WHEN regexp_full_match(tokens[1], '[0-9]+') THEN TRY_CAST(tokens[1] AS BIGINT)
                END AS size,
           tokens[2] AS md5
    FROM u
    WHERE regexp_full_match(name, '[0-9]{14}\.(export\.CSV|mentions\.CSV|gkg\.csv)\.zip')"""

UPDATE_MANIFEST = f"""
    SELECT notice_id, table_name, slot_ts, url, size, md5 FROM ({_ANNOUNCED})"""

SLOT_NEIGHBOURS = f"""
    WITH s AS (SELECT DISTINCT table_name, slot_ts FROM ({_ANNOUNCED})
               WHERE slot_ts IS NOT NULL)
    SELECT s.table_name, s.slot_ts, s.slot_ts - INTERVAL 15 MINUTE AS prev_slot,
           s.slot_ts + INTERVAL 15 MINUTE AS next_slot,
           'http://feed.example/v2/' || strftime(s.slot_ts - INTERVAL 15 MINUTE, '%Y%m%d%H%M%S')
               || '.' || CASE s.table_name WHEN 'events' THEN 'export.CSV'
                          WHEN 'mentions' THEN 'mentions.CSV' ELSE 'gkg.csv' END
               || '.zip' AS prev_url,
           EXISTS (SELECT 1 FROM s p WHERE p.table_name = s.table_name
                   AND p.slot_ts = s.slot_ts - INTERVAL 15 MINUTE) AS prev_announced
    FROM s"""

PENDING_FILES = r"""
    WITH slots AS (SELECT unnest(generate_series(TIMESTAMP '2024-03-04 00:00:00',
                          TIMESTAMP '2024-03-17 23:45:00', INTERVAL 15 MINUTE)) AS slot_ts),
    t AS (SELECT * FROM (VALUES ('events', 'export.CSV', 'export'),
                                ('mentions', 'mentions.CSV', 'mentions'),
                                ('gkg', 'gkg.csv', 'gkg')) v(table_name, suffix, stem)),
    m AS (SELECT table_name, slot_ts,
                 strftime(slot_ts, '%Y%m%d%H%M%S') || '.' || suffix AS file_name,
                 '/feed/batch/clean/' || table_name || '/' || strftime(slot_ts, '%Y%m%d%H%M%S')
                     || '.' || stem || '.json' AS path
          FROM t, slots)
    SELECT table_name, slot_ts, file_name FROM m
    WHERE path NOT IN (SELECT path FROM file_listing)"""

CONTINUITY_STATUSES = f"""
    WITH a AS (SELECT notice_id, table_name, max(slot_ts) AS slot_ts,
                      any_value(polled_at) AS polled_at
               FROM ({_ANNOUNCED}) WHERE slot_ts IS NOT NULL GROUP BY notice_id, table_name),
    w AS (SELECT *, max(slot_ts) OVER (PARTITION BY table_name ORDER BY polled_at, notice_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM a)
    SELECT notice_id, table_name, slot_ts,
           CASE WHEN latest IS NULL THEN 'first' WHEN slot_ts = latest THEN 'repeat'
                WHEN slot_ts = latest + INTERVAL 15 MINUTE THEN 'next'
                WHEN slot_ts > latest THEN 'gap' ELSE 'late' END AS status,
           CASE WHEN slot_ts > latest + INTERVAL 15 MINUTE
                THEN CAST((epoch(slot_ts) - epoch(latest)) / 900 - 1 AS INTEGER) ELSE 0 END
               AS missing_slots
    FROM w"""

SLOT_MANIFEST = r"""
    WITH f AS (SELECT source_file FROM event_lines UNION ALL SELECT source_file FROM mention_lines
               UNION ALL SELECT source_file FROM gkg_lines),
    d AS (SELECT min(substr(source_file, 1, 8)) AS first, max(substr(source_file, 1, 8)) AS last
          FROM f WHERE regexp_full_match(substr(source_file, 1, 8), '[0-9]{8}')),
    s AS (SELECT unnest(generate_series(strptime(first, '%Y%m%d'),
                 strptime(last, '%Y%m%d') + INTERVAL 23 HOUR + INTERVAL 45 MINUTE,
                 INTERVAL 15 MINUTE)) AS slot_ts FROM d),
    t AS (SELECT * FROM (VALUES ('events', 'export.CSV'), ('mentions', 'mentions.CSV'),
                                ('gkg', 'gkg.csv')) v(table_name, suffix))
    SELECT table_name, slot_ts, strftime(slot_ts, '%Y%m%d%H%M%S') || '.' || suffix AS file_name,
           'http://feed.example/v2/' || strftime(slot_ts, '%Y%m%d%H%M%S') || '.' || suffix
               || '.zip' AS url,
           CAST(slot_ts AS DATE) AS slot_date
    FROM t, s"""
