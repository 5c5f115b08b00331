"""Reference SQL (DuckDB dialect) for the staging and storage jobs: each must return
exactly the cleaned rows it stored."""

from __future__ import annotations

from feedlens import schemas as S
from feedlens.plans.feed_sql import ACCEPTED_EVENTS, ACCEPTED_MENTIONS

STAGED_MENTIONS = ACCEPTED_MENTIONS

STORED_EVENTS = f"""
    SELECT {", ".join(S.EVENT_VIEW_COLUMNS)}, source_file, line_no, slot_ts,
           CAST(slot_ts AS DATE) AS slot_date
    FROM ({ACCEPTED_EVENTS})"""

SCANNED_MENTIONS = f"""
    SELECT source_file, line_no, GLOBALEVENTID, MentionTimeDate, Confidence, MentionIdentifier
    FROM ({ACCEPTED_MENTIONS})"""
