"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them.

The sequence queries here order each detector's whole history in one window,
the plain way to state them; the Spark jobs split the same work by day.
"""

from loopstat.operators.rollup_sql import local_date_sql, local_instant_sql, utc_wall

READING_VALIDATION_SQL = utc_wall("""
SELECT * FROM (
    SELECT r.detectorid, r.starttime, r.volume, r.speed, r.received_at,
           CASE WHEN r.starttime IS NULL THEN 'no_time'
                WHEN d.detectorid IS NULL THEN 'unknown_detector'
                WHEN r.speed < 0 OR r.speed > 200 THEN 'bad_speed'
                WHEN r.volume < 0 THEN 'bad_volume' END AS reason
    FROM loop_readings r LEFT JOIN loop_detectors d ON r.detectorid = d.detectorid
) WHERE reason IS NOT NULL
""", ['starttime', 'received_at'])

DUPLICATE_READINGS_REPORT_SQL = """
WITH whole AS (
    SELECT detectorid, starttime, volume, speed, occupancy, status, dqflags, received_at, count(*) AS n
    FROM loop_readings GROUP BY ALL
), per AS (
    SELECT detectorid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS d FROM whole GROUP BY detectorid
), conf AS (
    SELECT detectorid, count(*) AS c FROM (
        SELECT detectorid, starttime FROM (
            SELECT DISTINCT detectorid, starttime, volume, speed, occupancy FROM loop_readings
            WHERE starttime IS NOT NULL
        ) GROUP BY ALL HAVING count(*) > 1
    ) GROUP BY detectorid
)
SELECT per.detectorid, rows, rows - d AS exact_repeats, coalesce(c, 0) AS conflicting_instants
FROM per LEFT JOIN conf ON per.detectorid = conf.detectorid
"""

_LATEST_READINGS = """
SELECT detectorid, starttime, volume, speed, occupancy, status, dqflags, received_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY detectorid, starttime
        ORDER BY received_at DESC, volume DESC NULLS LAST, speed DESC NULLS LAST, occupancy DESC NULLS LAST,
                 status DESC NULLS LAST, dqflags DESC NULLS LAST) AS rn
    FROM loop_readings WHERE starttime IS NOT NULL
) WHERE rn = 1
"""

LATEST_READING_DEDUP_SQL = utc_wall(_LATEST_READINGS, ["starttime", "received_at"])

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT local_date, count(*) AS rows, count(*) FILTER (WHERE lag > 3600) AS late_rows,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share, max(lag) AS max_lag_seconds
FROM (
    SELECT {local_date_sql("starttime")} AS local_date, (epoch_us(received_at) - epoch_us(starttime)) / 1e6 AS lag
    FROM loop_readings WHERE starttime IS NOT NULL
) GROUP BY local_date
"""

UNKNOWN_DETECTOR_READINGS_SQL = utc_wall("""
SELECT r.detectorid, count(*) AS rows, CAST(sum(coalesce(r.volume, 0)) AS BIGINT) AS vehicles,
       min(r.starttime) AS first_seen, max(r.starttime) AS last_seen
FROM loop_readings r ANTI JOIN loop_detectors d ON r.detectorid = d.detectorid
GROUP BY r.detectorid
""", ['first_seen', 'last_seen'])

DETECTOR_COMPLETENESS_SQL = f"""
WITH r AS (
    SELECT r.detectorid, r.starttime, {local_date_sql("r.starttime")} AS local_date
    FROM loop_readings r JOIN loop_detectors d ON r.detectorid = d.detectorid
    WHERE d.detectorclass IN (1, 2) AND r.starttime IS NOT NULL
), s AS (
    SELECT detectorid, local_date,
           floor((epoch_us(starttime) - epoch_us({local_instant_sql("local_date")})) / 20000000) AS slot,
           (epoch_us({local_instant_sql("local_date + 1")}) - epoch_us({local_instant_sql("local_date")}))
               / 3600000000 * 180 AS expected
    FROM r
)
SELECT detectorid, local_date, count(DISTINCT slot) AS slots, CAST(max(expected) AS BIGINT) AS expected,
       count(DISTINCT slot) / max(expected) AS completeness
FROM s GROUP BY ALL
"""

REPORTING_GAPS_SQL = utc_wall("""
WITH t AS (
    SELECT DISTINCT r.detectorid, r.starttime
    FROM loop_readings r JOIN loop_detectors d ON r.detectorid = d.detectorid
    WHERE r.starttime IS NOT NULL
), g AS (
    SELECT detectorid, lag(starttime) OVER (PARTITION BY detectorid ORDER BY starttime) AS gap_start,
           starttime AS gap_end
    FROM t
)
SELECT detectorid, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1e6) AS BIGINT) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
""", ['gap_start', 'gap_end'])

STUCK_DETECTORS_SQL = utc_wall(f"""
WITH d AS ({_LATEST_READINGS}),
x AS (SELECT detectorid, starttime, volume, speed, coalesce(volume > 0 AND speed > 0, false) AS valid FROM d),
y AS (
    SELECT *, CASE WHEN NOT valid THEN 1
                   WHEN coalesce(lag(valid) OVER w AND lag(volume) OVER w = volume AND lag(speed) OVER w = speed,
                                 false) THEN 0
                   ELSE 1 END AS new_run
    FROM x WINDOW w AS (PARTITION BY detectorid ORDER BY starttime)
),
z AS (SELECT *, sum(new_run) OVER (PARTITION BY detectorid ORDER BY starttime ROWS UNBOUNDED PRECEDING) AS run FROM y)
SELECT detectorid, min(starttime) AS run_start, max(starttime) AS run_end, count(*) AS readings
FROM z WHERE valid GROUP BY detectorid, run HAVING count(*) >= 30
""", ['run_start', 'run_end'])

DETECTOR_SESSIONS_SQL = utc_wall("""
WITH r AS (SELECT detectorid, starttime, coalesce(volume, 0) AS volume FROM loop_readings WHERE starttime IS NOT NULL),
y AS (
    SELECT *, CASE WHEN lag(starttime) OVER w IS NULL
                     OR epoch_us(starttime) - epoch_us(lag(starttime) OVER w) > 600000000 THEN 1 ELSE 0 END AS new
    FROM r WINDOW w AS (PARTITION BY detectorid ORDER BY starttime)
),
z AS (SELECT *, sum(new) OVER (PARTITION BY detectorid ORDER BY starttime ROWS UNBOUNDED PRECEDING) AS sid FROM y)
SELECT detectorid, min(starttime) AS session_start, max(starttime) AS session_end, count(*) AS readings,
       CAST(sum(volume) AS BIGINT) AS vehicles
FROM z GROUP BY detectorid, sid
""", ['session_start', 'session_end'])

NETWORK_ORPHANS_SQL = """
SELECT 'detector_no_station' AS kind, detectorid AS id FROM loop_detectors
WHERE stationid IS NULL OR stationid NOT IN (SELECT stationid FROM road_stations)
UNION
SELECT 'detector_silent', detectorid FROM loop_detectors WHERE detectorid NOT IN (SELECT detectorid FROM loop_readings)
UNION
SELECT 'station_no_detector', stationid FROM road_stations
WHERE stationid NOT IN (SELECT stationid FROM loop_detectors WHERE stationid IS NOT NULL)
UNION
SELECT 'station_no_highway', stationid FROM road_stations WHERE highwayid NOT IN (SELECT highwayid FROM road_highways)
UNION
SELECT 'highway_no_station', highwayid FROM road_highways WHERE highwayid NOT IN (SELECT highwayid FROM road_stations)
"""
