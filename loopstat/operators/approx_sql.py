"""Reference SQL (DuckDB dialect) for the percentile jobs, used to test them."""

from loopstat.operators.rollup_sql import local_date_sql

_VEHICLES = """
SELECT d.stationid, r.starttime, r.volume, r.speed
FROM loop_readings r JOIN loop_detectors d ON r.detectorid = d.detectorid
WHERE r.starttime IS NOT NULL AND r.volume > 0 AND r.speed > 0 AND r.speed <= 200
  AND d.stationid IN (SELECT stationid FROM road_stations)
"""

APPROX_SPEED_QUANTILES_SQL = f"""
WITH v AS ({_VEHICLES}),
h AS (
    SELECT stationid, {local_date_sql("starttime")} AS local_date, speed, sum(volume) AS vehicles
    FROM v GROUP BY ALL
),
c AS (
    SELECT *, sum(vehicles) OVER (PARTITION BY stationid, local_date ORDER BY speed) AS cum,
           sum(vehicles) OVER (PARTITION BY stationid, local_date) AS total
    FROM h
)
SELECT stationid, local_date, CAST(max(total) AS BIGINT) AS vehicles,
       min(speed) FILTER (WHERE cum * 2 >= total) AS p50,
       min(speed) FILTER (WHERE cum * 20 >= total * 17) AS p85
FROM c GROUP BY stationid, local_date
"""

FREE_FLOW_SPEED_SQL = f"""
WITH v AS ({_VEHICLES}),
h AS (
    SELECT stationid, speed, sum(volume) AS vehicles FROM v
    WHERE hour(timezone('America/Los_Angeles', starttime)) BETWEEN 0 AND 4
    GROUP BY ALL
),
c AS (
    SELECT *, sum(vehicles) OVER (PARTITION BY stationid ORDER BY speed) AS cum,
           sum(vehicles) OVER (PARTITION BY stationid) AS total
    FROM h
)
SELECT stationid, CAST(max(total) AS BIGINT) AS vehicles, min(speed) FILTER (WHERE cum * 20 >= total * 17) AS free_flow_speed
FROM c GROUP BY stationid
"""
