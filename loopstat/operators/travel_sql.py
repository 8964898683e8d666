"""Reference SQL (DuckDB dialect) for the travel-time jobs, used to test them."""

from loopstat.operators.rollup_sql import BUCKETS_WITH, local_date_sql, local_instant_sql, utc_wall

_TT = "CASE WHEN {v} <> 0 AND {s} <> 0 THEN {l} / ({s} / {v}) * {f} END"

STATION_TRAVEL_TIMES_SQL = utc_wall(BUCKETS_WITH + f"""
SELECT b.stationid, b.startdate,
       {_TT.format(v="b.total_volume", s="b.total_speed", l="s.length", f=3600)} AS travel_seconds
FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
ORDER BY b.startdate, b.stationid
""", ['startdate'], 'startdate, stationid')

FIRST_TRAVEL_TIMES_SQL = utc_wall(BUCKETS_WITH + f"""
SELECT stationid, startdate, travel_seconds FROM (
    SELECT b.stationid, b.startdate,
           {_TT.format(v="b.total_volume", s="b.total_speed", l="s.length", f=3600)} AS travel_seconds,
           row_number() OVER (PARTITION BY b.stationid ORDER BY b.startdate) AS rn
    FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
    WHERE b.startdate >= {local_instant_sql("'2026-09-17 00:00:00'")}
      AND b.enddate < {local_instant_sql("'2026-09-18 00:00:00'")}
) WHERE rn <= 10
""", ['startdate'])

_CORRIDOR = f""",
corridor AS (SELECT highwayid, sum(length) AS l FROM road_stations GROUP BY highwayid),
cb AS (
    SELECT s.highwayid, b.*, {local_date_sql("b.startdate")} AS local_date
    FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
),
periods(period, smin, emin) AS (VALUES ('AM', 420, 540), ('PM', 960, 1080)),
pb AS (
    SELECT cb.*, p.period FROM cb JOIN periods p
      ON cb.startdate >= {local_instant_sql("CAST(cb.local_date AS TIMESTAMP) + to_minutes(p.smin)")}
     AND cb.enddate < {local_instant_sql("CAST(cb.local_date AS TIMESTAMP) + to_minutes(p.emin)")}
),
peak AS (
    SELECT pb.highwayid, pb.local_date, pb.period,
           {_TT.format(v="sum(pb.total_volume)", s="sum(pb.total_speed)", l="c.l", f=60)} AS travel_minutes,
           c.l AS l
    FROM pb JOIN corridor c ON pb.highwayid = c.highwayid
    GROUP BY pb.highwayid, pb.local_date, pb.period, c.l
)"""

CORRIDOR_PEAK_TRAVEL_TIME_SQL = BUCKETS_WITH + _CORRIDOR + """
SELECT highwayid, local_date, period, travel_minutes FROM peak
"""

SUMMED_BUCKET_TRAVEL_TIME_SQL = BUCKETS_WITH + _CORRIDOR + f"""
SELECT pb.highwayid, pb.local_date,
       sum(coalesce({_TT.format(v="pb.total_volume", s="pb.total_speed", l="c.l", f=60)}, 0)) AS summed_minutes
FROM pb JOIN corridor c ON pb.highwayid = c.highwayid
GROUP BY pb.highwayid, pb.local_date
"""

TRAVEL_TIME_INDEX_SQL = BUCKETS_WITH + _CORRIDOR + """
SELECT highwayid, local_date, period, travel_minutes, l / 60 * 60 AS free_flow_minutes,
       CASE WHEN travel_minutes IS NOT NULL AND l <> 0 THEN travel_minutes / (l / 60 * 60) END AS tti
FROM peak
"""

TRAVEL_TIME_RELIABILITY_SQL = BUCKETS_WITH + _CORRIDOR + """,
ranked AS (
    SELECT highwayid, period, travel_minutes,
           row_number() OVER (PARTITION BY highwayid, period ORDER BY travel_minutes) AS rn,
           count(*) OVER (PARTITION BY highwayid, period) AS n
    FROM peak WHERE travel_minutes IS NOT NULL
), pct AS (
    SELECT highwayid, period, max(n) AS days,
           min(travel_minutes) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
           min(travel_minutes) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95
    FROM ranked GROUP BY highwayid, period
)
SELECT highwayid, period, days, p50, p95, CASE WHEN p50 <> 0 THEN (p95 - p50) / p50 END AS buffer_index FROM pct
"""

CORRIDOR_BUCKET_TRAVEL_TIMES_SQL = utc_wall(BUCKETS_WITH + f""",
corridor AS (SELECT highwayid, sum(length) AS l FROM road_stations GROUP BY highwayid)
SELECT s.highwayid, b.startdate, count(*) AS stations_reporting, CAST(sum(b.total_volume) AS BIGINT) AS volume,
       {_TT.format(v="sum(b.total_volume)", s="sum(b.total_speed)", l="c.l", f=60)} AS travel_minutes
FROM buckets b JOIN road_stations s ON b.stationid = s.stationid JOIN corridor c ON s.highwayid = c.highwayid
GROUP BY s.highwayid, b.startdate, c.l
""", ['startdate'])

WEEKDAY_SPEED_PROFILE_SQL = BUCKETS_WITH + """
SELECT s.highwayid, CAST(isodow(timezone('America/Los_Angeles', b.startdate)) AS INTEGER) AS weekday,
       CAST(hour(timezone('America/Los_Angeles', b.startdate)) AS INTEGER) AS hour,
       CAST(sum(b.total_volume) AS BIGINT) AS volume,
       CASE WHEN sum(b.total_volume) <> 0 THEN sum(b.total_speed) / sum(b.total_volume) END AS mean_speed
FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
GROUP BY ALL
"""

CORRIDOR_DAILY_DELAY_SQL = BUCKETS_WITH + f"""
SELECT s.highwayid, {local_date_sql("b.startdate")} AS local_date, CAST(sum(b.total_volume) AS BIGINT) AS vehicles,
       sum(s.length * b.total_volume / (b.total_speed / b.total_volume)) AS vehicle_hours,
       sum(greatest(s.length * b.total_volume / (b.total_speed / b.total_volume)
                    - s.length * b.total_volume / 60.0, 0.0)) AS delay_hours
FROM buckets b JOIN road_stations s ON b.stationid = s.stationid
WHERE s.length IS NOT NULL AND b.total_volume <> 0 AND b.total_speed <> 0
GROUP BY ALL
"""

NAMED_ROAD_PEAK_TIMES_SQL = BUCKETS_WITH + _CORRIDOR + f""",
road AS (
    SELECT highwayid, upper(trim(highwayname)) AS highwayname, upper(trim(direction)) AS direction FROM road_highways
    WHERE highwayname IS NOT NULL AND direction IS NOT NULL
),
miles AS (SELECT highwayname, direction, sum(l) AS l FROM road JOIN corridor USING (highwayid) GROUP BY ALL)
SELECT r.highwayname, r.direction, period, count(DISTINCT local_date) AS days, CAST(sum(total_volume) AS BIGINT) AS volume,
       {_TT.format(v="sum(total_volume)", s="sum(total_speed)", l="any_value(m.l)", f=60)} AS travel_minutes
FROM pb JOIN road r USING (highwayid) JOIN miles m ON m.highwayname = r.highwayname AND m.direction = r.direction
WHERE startdate >= {local_instant_sql("'2026-09-17 00:00:00'")} AND enddate < {local_instant_sql("'2026-11-15 00:00:00'")}
GROUP BY r.highwayname, r.direction, period
"""
