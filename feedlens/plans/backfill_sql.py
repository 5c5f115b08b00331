"""Reference SQL (DuckDB dialect) for the backfill report: per table and day of the
period, the expected, present and missing files and the accepted and rejected records."""

from __future__ import annotations

from feedlens.plans.feed_sql import EVENT_CLASSIFIED, GKG_CLASSIFIED, MENTION_CLASSIFIED

BACKFILL_REPORT = f"""
    WITH t AS (SELECT * FROM (VALUES ('events', 'export.CSV'), ('mentions', 'mentions.CSV'),
                                     ('gkg', 'gkg.csv')) v(table_name, suffix)),
    days AS (SELECT table_name, suffix, CAST(unnest(generate_series(DATE '2024-03-04',
                    DATE '2024-03-17', INTERVAL 1 DAY)) AS DATE) AS slot_date FROM t),
    rows AS (SELECT 'events' AS table_name, source_file, reject_reason FROM ({EVENT_CLASSIFIED})
             UNION ALL
             SELECT 'mentions', source_file, reject_reason FROM ({MENTION_CLASSIFIED})
             UNION ALL
             SELECT 'gkg', source_file, reject_reason FROM ({GKG_CLASSIFIED})),
    f AS (SELECT r.table_name, r.source_file,
                 CAST(strptime(substr(r.source_file, 1, 14), '%Y%m%d%H%M%S') AS DATE) AS slot_date,
                 count(*) FILTER (reject_reason IS NULL) AS accepted,
                 count(*) FILTER (reject_reason IS NOT NULL) AS rejected
          FROM rows r JOIN t ON r.table_name = t.table_name
          WHERE regexp_full_match(r.source_file, '[0-9]{{14}}\\.' || replace(t.suffix, '.', '\\.'))
            AND try_strptime(substr(r.source_file, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
          GROUP BY ALL)
    SELECT d.table_name, d.slot_date, 96 AS files_expected,
           CAST(count(f.source_file) AS INTEGER) AS files_present,
           CAST(96 - count(f.source_file) AS INTEGER) AS files_missing,
           CAST(coalesce(sum(f.accepted), 0) AS BIGINT) AS records_stored,
           CAST(coalesce(sum(f.rejected), 0) AS BIGINT) AS records_rejected
    FROM days d LEFT JOIN f ON f.table_name = d.table_name AND f.slot_date = d.slot_date
    GROUP BY d.table_name, d.slot_date"""

INGEST_SUMMARY = f"""
    SELECT table_name, CAST(sum(files_expected) AS BIGINT) AS files_expected,
           CAST(sum(files_present) AS BIGINT) AS files_present,
           CAST(sum(files_missing) AS BIGINT) AS files_missing,
           CAST(sum(records_stored) AS BIGINT) AS records_stored,
           CAST(sum(records_rejected) AS BIGINT) AS records_rejected
    FROM ({BACKFILL_REPORT}) GROUP BY table_name"""
