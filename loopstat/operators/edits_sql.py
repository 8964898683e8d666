"""Reference SQL (DuckDB dialect) for the milepost-edit jobs, used to test them."""

from loopstat.operators.rollup_sql import utc_wall

NUMBER_REGEX = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _edits_with(filter_sql: str = "") -> str:
    return rf"""
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM milepost_edits {filter_sql}),
p AS (SELECT e.*, regexp_replace(milepost_text, '^\s+|\s+$', '', 'g') AS t FROM e),
v AS (SELECT p.*, coalesce(regexp_full_match(t, '{NUMBER_REGEX}'), false) AS valid FROM p),
targets AS (SELECT locationtext, min(stationid) AS stationid FROM road_stations GROUP BY locationtext),
cand AS (
    SELECT tg.stationid, v.edit_id, TRY_CAST(v.t AS DOUBLE) AS new_milepost, v.submitted_at
    FROM v JOIN targets tg ON v.locationtext = tg.locationtext WHERE v.valid
),
win AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationid ORDER BY submitted_at DESC, edit_id DESC) AS rn
                   FROM cand) WHERE rn = 1
)"""


MILEPOST_TEXT_PARSE_SQL = _edits_with() + """
SELECT edit_id, CASE WHEN valid THEN TRY_CAST(t AS DOUBLE) END AS milepost, valid,
       CASE WHEN valid THEN NULL WHEN milepost_text IS NULL OR t = '' THEN 'missing' ELSE 'malformed' END AS reason
FROM v
"""

_APPLY = """
SELECT s.stationid, s.highwayid, s.locationtext, coalesce(w.new_milepost, s.milepost) AS milepost, s.length,
       s.upstream, s.downstream, s.numberlanes
FROM road_stations s LEFT JOIN win w ON s.stationid = w.stationid
"""

APPLY_MILEPOST_EDITS_SQL = _edits_with() + _APPLY

STATIONS_AS_OF_SQL = _edits_with("WHERE submitted_at <= TIMESTAMPTZ '2026-10-15 00:00:00+00'") + _APPLY

MILEPOST_CHANGE_LOG_SQL = utc_wall(_edits_with() + """
SELECT w.stationid, s.locationtext, s.milepost AS old_milepost, w.new_milepost, w.edit_id, w.submitted_at
FROM win w JOIN road_stations s ON w.stationid = s.stationid
""", ['submitted_at'])

EDIT_ACTIVITY_REPORT_SQL = _edits_with() + """,
c AS (
    SELECT v.*, CASE WHEN tg.stationid IS NULL THEN 'unknown_station' WHEN v.valid THEN 'valid' ELSE 'bad' END AS status
    FROM v LEFT JOIN targets tg ON v.locationtext = tg.locationtext
)
SELECT submitted_by, count(*) AS edits,
       count(*) FILTER (WHERE status = 'unknown_station') AS bad_name,
       count(*) FILTER (WHERE status = 'bad') AS bad_number,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE edit_id IN (SELECT edit_id FROM win)) AS applied
FROM c GROUP BY submitted_by
"""
