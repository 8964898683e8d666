"""Reference SQL (DuckDB dialect) for the volume jobs, used to test them."""

from loopstat.operators.rollup_sql import BUCKETS_WITH, local_date_sql, local_instant_sql

_KNOWN = "stationid IN (SELECT stationid FROM road_stations)"
_LD = local_date_sql("startdate")

SPEED_EXTREMES_SQL = BUCKETS_WITH + """
SELECT CAST(sum(low_speed_volume) AS BIGINT) AS low_speed_volume,
       CAST(sum(high_speed_volume) AS BIGINT) AS high_speed_volume
FROM buckets HAVING count(*) > 0
"""

STATION_DAILY_VOLUME_SQL = BUCKETS_WITH + f"""
SELECT stationid, {_LD} AS local_date, CAST(sum(total_volume) AS BIGINT) AS volume
FROM buckets WHERE {_KNOWN} GROUP BY ALL
"""

STATION_RANGE_VOLUME_SQL = BUCKETS_WITH + f"""
SELECT stationid, CAST(sum(total_volume) AS BIGINT) AS volume
FROM buckets
WHERE {_KNOWN}
  AND startdate >= {local_instant_sql("'2026-09-17 00:00:00'")}
  AND enddate < {local_instant_sql("'2026-11-15 00:00:00'")}
GROUP BY stationid
"""

REFERENCE_DAY_VOLUME_SQL = BUCKETS_WITH + f"""
SELECT stationid, CAST(sum(total_volume) AS BIGINT) AS volume
FROM buckets
WHERE {_KNOWN}
  AND startdate >= {local_instant_sql("'2026-09-17 00:00:00'")}
  AND enddate < {local_instant_sql("'2026-09-18 00:00:00'")}
GROUP BY stationid
"""

STATION_DAILY_SUMMARY_SQL = BUCKETS_WITH + f"""
SELECT stationid, {_LD} AS local_date, count(*) AS buckets,
       CAST(sum(total_volume) AS BIGINT) AS volume,
       CASE WHEN sum(total_volume) <> 0 THEN sum(total_speed) / sum(total_volume) END AS mean_speed,
       CAST(sum(low_speed_volume) AS BIGINT) AS low_speed_volume,
       CAST(sum(high_speed_volume) AS BIGINT) AS high_speed_volume
FROM buckets WHERE {_KNOWN} GROUP BY ALL
"""

_HOUR_VOLUMES = f""", hv AS (
    SELECT stationid, {_LD} AS local_date,
           CAST(hour(timezone('America/Los_Angeles', startdate)) AS INTEGER) AS hour,
           CAST(sum(total_volume) AS BIGINT) AS hour_volume
    FROM buckets WHERE {_KNOWN} GROUP BY ALL
)"""

HOURLY_VOLUME_PROFILE_SQL = BUCKETS_WITH + _HOUR_VOLUMES + """
SELECT stationid, CASE WHEN isodow(local_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour, count(*) AS observed_hours, avg(hour_volume) AS avg_volume
FROM hv GROUP BY ALL
"""

PEAK_HOUR_PER_STATION_SQL = BUCKETS_WITH + _HOUR_VOLUMES + """
SELECT stationid, local_date, hour AS peak_hour, hour_volume AS peak_volume, day_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY stationid, local_date ORDER BY hour_volume DESC, hour) AS rn,
           CAST(sum(hour_volume) OVER (PARTITION BY stationid, local_date) AS BIGINT) AS day_volume
    FROM hv
) WHERE rn = 1
"""

TOP_CONGESTED_STATIONS_SQL = BUCKETS_WITH + f"""
SELECT CAST(row_number() OVER (ORDER BY p.slow DESC, p.stationid) AS INTEGER) AS rank,
       p.stationid, s.locationtext, p.slow, p.volume
FROM (
    SELECT stationid, CAST(sum(low_speed_volume) AS BIGINT) AS slow, CAST(sum(total_volume) AS BIGINT) AS volume
    FROM buckets WHERE {_KNOWN} GROUP BY stationid
) p JOIN road_stations s ON p.stationid = s.stationid
ORDER BY rank LIMIT 20
"""

HIGHWAY_VOLUME_ROLLUP_SQL = BUCKETS_WITH + f"""
SELECT CAST(CASE grouping(highwayid, stationid, local_date) WHEN 0 THEN 3 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       highwayid, stationid, local_date, CAST(sum(total_volume) AS BIGINT) AS volume
FROM (
    SELECT s.highwayid, b.stationid, {local_date_sql("b.startdate")} AS local_date, b.total_volume
    FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
)
GROUP BY GROUPING SETS ((highwayid, stationid, local_date), (highwayid, local_date), (highwayid), ())
"""

LANE_VOLUME_SHARE_SQL = f"""
WITH lanes AS (
    SELECT d.stationid, {local_date_sql("r.starttime")} AS local_date, d.lanenumber,
           CAST(sum(coalesce(r.volume, 0)) AS BIGINT) AS volume
    FROM loop_readings r JOIN loop_detectors d ON r.detectorid = d.detectorid
    WHERE r.starttime IS NOT NULL AND d.stationid IS NOT NULL AND d.lanenumber IS NOT NULL
    GROUP BY ALL
)
SELECT stationid, local_date, lanenumber, volume,
       CASE WHEN sum(volume) OVER w <> 0 THEN volume / sum(volume) OVER w END AS share
FROM lanes WINDOW w AS (PARTITION BY stationid, local_date)
"""

CORRIDOR_DAILY_VMT_SQL = BUCKETS_WITH + f"""
SELECT s.highwayid, {local_date_sql("b.startdate")} AS local_date,
       CAST(sum(b.total_volume) AS BIGINT) AS vehicles,
       sum(b.total_volume * coalesce(s.length, 0)) AS vmt
FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
GROUP BY ALL
"""

VOLUME_CONSERVATION_CHECK_SQL = BUCKETS_WITH + f""",
raw AS (
    SELECT {local_date_sql("starttime")} AS local_date, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS raw_volume
    FROM loop_readings WHERE starttime IS NOT NULL GROUP BY 1
), bk AS (
    SELECT {_LD} AS local_date, CAST(sum(total_volume) AS BIGINT) AS bucket_volume FROM buckets GROUP BY 1
)
SELECT local_date, raw_volume, coalesce(bucket_volume, 0) AS bucket_volume,
       coalesce(bucket_volume, 0) - raw_volume AS difference
FROM raw LEFT JOIN bk USING (local_date)
"""

SPEED_HISTOGRAM_SQL = """
SELECT d.highwayid, CAST(least(floor(r.speed / 5) * 5, 100) AS INTEGER) AS band,
       CAST(sum(r.volume) AS BIGINT) AS vehicles, count(*) AS readings
FROM loop_readings r JOIN loop_detectors d ON r.detectorid = d.detectorid
WHERE r.starttime IS NOT NULL AND r.volume IS NOT NULL AND r.speed IS NOT NULL AND r.speed >= 0
GROUP BY ALL
"""

DETECTOR_SPEED_CLASSES_SQL = f"""
SELECT detectorid, {local_date_sql("starttime")} AS local_date,
       CASE WHEN coalesce(speed, 0) > 0 AND coalesce(speed, 0) < 5 THEN 'low'
            WHEN coalesce(speed, 0) > 80 THEN 'high' ELSE 'other' END AS speed_class,
       count(*) AS readings, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS vehicles
FROM loop_readings WHERE starttime IS NOT NULL GROUP BY ALL
"""

STATION_HOURLY_OCCUPANCY_SQL = f"""
SELECT d.stationid, {local_date_sql("r.starttime")} AS local_date,
       CAST(hour(timezone('America/Los_Angeles', r.starttime)) AS INTEGER) AS hour,
       count(*) AS readings,
       avg(CASE WHEN r.occupancy BETWEEN 0 AND 100 THEN r.occupancy END) AS mean_occupancy
FROM loop_readings r JOIN loop_detectors d ON r.detectorid = d.detectorid
WHERE r.starttime IS NOT NULL AND d.detectorclass IN (1, 2)
  AND d.stationid IN (SELECT stationid FROM road_stations)
GROUP BY ALL
"""
