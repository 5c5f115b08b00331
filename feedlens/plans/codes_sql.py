"""Reference SQL (DuckDB dialect) for the code-book and label jobs in `feedlens.plans.codes`."""

from __future__ import annotations

from feedlens import schemas as S
from feedlens.plans.feed_sql import (ACCEPTED_EVENTS, ACCEPTED_MENTIONS, EVENT_CLASSIFIED,
                                     GKG_CLASSIFIED)

CODEBOOK_DIMENSION = r"""
    SELECT domain, code,
           regexp_replace(regexp_replace(regexp_replace(arg_max(label, entry_no),
               '^\s+|\s+$', '', 'g'), '\*+$', ''), '^\s+|\s+$', '', 'g') AS label,
           arg_max(parent_code, entry_no) AS parent_code
    FROM code_labels GROUP BY domain, code"""

DECODED_EVENT_CODES = f"""
    WITH d AS (SELECT code, label FROM ({CODEBOOK_DIMENSION}) WHERE domain = 'event'),
    e AS (SELECT source_file, line_no, EventCode FROM ({ACCEPTED_EVENTS}))
    SELECT e.source_file, e.line_no, e.EventCode, r.label AS root_label, b.label AS base_label,
           f.label AS event_label, coalesce(f.label, b.label, r.label) AS nearest_label
    FROM e
    LEFT JOIN d r ON r.code = substr(e.EventCode, 1, 2)
    LEFT JOIN d b ON length(e.EventCode) >= 3 AND b.code = substr(e.EventCode, 1, 3)
    LEFT JOIN d f ON f.code = e.EventCode"""

DECODED_COUNTRY_REGION = f"""
    WITH dim AS ({CODEBOOK_DIMENSION}),
    c AS (SELECT code, label, parent_code FROM dim WHERE domain = 'country'),
    r AS (SELECT code, label FROM dim WHERE domain = 'region'),
    e AS (SELECT source_file, line_no, Actor1CountryCode AS a1, Actor2CountryCode AS a2
          FROM ({ACCEPTED_EVENTS})),
    x AS (SELECT e.source_file, e.line_no,
                 c1.label AS actor1_country_label,
                 CASE WHEN c1.code IS NOT NULL THEN c1.parent_code
                      WHEN r1.code IS NOT NULL THEN e.a1 END AS actor1_region_code,
                 c2.label AS actor2_country_label,
                 CASE WHEN c2.code IS NOT NULL THEN c2.parent_code
                      WHEN r2.code IS NOT NULL THEN e.a2 END AS actor2_region_code
          FROM e LEFT JOIN c c1 ON c1.code = e.a1 LEFT JOIN r r1 ON r1.code = e.a1
                 LEFT JOIN c c2 ON c2.code = e.a2 LEFT JOIN r r2 ON r2.code = e.a2)
    SELECT x.source_file, x.line_no, actor1_country_label, actor1_region_code,
           ra.label AS actor1_region_label, actor2_country_label, actor2_region_code,
           rb.label AS actor2_region_label
    FROM x LEFT JOIN r ra ON ra.code = x.actor1_region_code
           LEFT JOIN r rb ON rb.code = x.actor2_region_code"""

DECODED_ACTOR_TYPES = f"""
    WITH t AS (SELECT code, label, parent_code FROM ({CODEBOOK_DIMENSION})
               WHERE domain = 'actor_type'),
    e AS (SELECT * FROM ({ACCEPTED_EVENTS})),
    u AS ({" UNION ALL ".join(
        f"SELECT source_file, line_no, {a} AS actor, {p} AS position, "
        f"Actor{a}Type{p}Code AS type_code FROM e"
        for a in (1, 2) for p in (1, 2, 3))})
    SELECT u.source_file, u.line_no, u.actor, u.position, u.type_code, t.label,
           t.parent_code AS tier
    FROM u LEFT JOIN t ON t.code = u.type_code WHERE u.type_code IS NOT NULL"""

_RELIGION_POSITIONS = [S.EVENT_FIELDS.index(n) for n in
                       ["Actor1Religion1Code", "Actor1Religion2Code",
                        "Actor2Religion1Code", "Actor2Religion2Code"]]

DECODED_RELIGION = f"""
    WITH d AS (SELECT code, label FROM ({CODEBOOK_DIMENSION}) WHERE domain = 'religion'),
    a AS (SELECT * FROM ({EVENT_CLASSIFIED}) WHERE reject_reason IS NULL),
    u AS ({" UNION ALL ".join(
        f"SELECT source_file, line_no, '{S.EVENT_FIELDS[i]}' AS field, f[{i + 1}] AS code FROM a"
        for i in _RELIGION_POSITIONS)})
    SELECT u.source_file, u.line_no, u.field, u.code, p3.label AS family_label,
           p6.label AS branch_label, p9.label AS group_label,
           coalesce(w.label, p9.label, p6.label, p3.label) AS label
    FROM u
    LEFT JOIN d p3 ON p3.code = substr(u.code, 1, 3)
    LEFT JOIN d p6 ON length(u.code) >= 6 AND p6.code = substr(u.code, 1, 6)
    LEFT JOIN d p9 ON length(u.code) >= 9 AND p9.code = substr(u.code, 1, 9)
    LEFT JOIN d w ON w.code = u.code
    WHERE coalesce(u.code, '') <> ''"""

LABELLED_EVENT_CLASSES = f"""
    SELECT source_file, line_no,
           CASE QuadClass WHEN 1 THEN 'Verbal Cooperation' WHEN 2 THEN 'Material Cooperation'
                WHEN 3 THEN 'Verbal Conflict' WHEN 4 THEN 'Material Conflict' END
               AS QuadClass_label,
           {", ".join(
               f"CASE {p}_Type WHEN 1 THEN 'COUNTRY' WHEN 2 THEN 'USSTATE' WHEN 3 THEN 'USCITY' "
               f"WHEN 4 THEN 'WORLDCITY' WHEN 5 THEN 'WORLDSTATE' END AS {p}_Type_label"
               for p in ("Actor1Geo", "Actor2Geo", "ActionGeo"))}
    FROM ({ACCEPTED_EVENTS})"""

LABELLED_MENTION_TYPES = f"""
    SELECT source_file, line_no, MentionType,
           CASE MentionType WHEN '1' THEN 'WEB' WHEN '2' THEN 'CITATIONONLY'
                WHEN '3' THEN 'CORE' WHEN '4' THEN 'DTIC' WHEN '5' THEN 'JSTOR'
                WHEN '6' THEN 'NONTEXTUALSOURCE' END AS MentionType_label,
           CASE WHEN MentionType IN ('1', '6') THEN true
                WHEN MentionType IN ('2', '3', '4', '5') THEN false END AS identifier_is_url
    FROM ({ACCEPTED_MENTIONS})"""

GKG_ID_PARTS = f"""
    WITH g AS (SELECT source_file, line_no, NULLIF(f[1], '') AS GKGRECORDID
               FROM ({GKG_CLASSIFIED}) WHERE reject_reason IS NULL),
    m AS (SELECT *, coalesce(regexp_full_match(GKGRECORDID, '[0-9]{{14}}-T?[0-9]+'), false) AS ok
          FROM g)
    SELECT source_file, line_no, GKGRECORDID,
           CASE WHEN ok THEN try_strptime(substr(GKGRECORDID, 1, 14), '%Y%m%d%H%M%S') END
               AS id_slot_ts,
           CASE WHEN ok THEN TRY_CAST(regexp_extract(GKGRECORDID, '[0-9]+$') AS BIGINT) END
               AS sequence,
           CASE WHEN ok THEN substr(GKGRECORDID, 16, 1) = 'T' END AS translated
    FROM m"""
