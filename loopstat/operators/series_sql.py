"""Reference SQL (DuckDB dialect) for the bucket time-series jobs, used to test them."""

from loopstat.operators.rollup_sql import BUCKETS_WITH, local_date_sql, utc_wall

_KNOWN = ", kb AS (SELECT * FROM buckets WHERE stationid IN (SELECT stationid FROM road_stations))"
_SPEED = "CASE WHEN total_volume <> 0 AND total_speed <> 0 THEN total_speed / total_volume END"

MOVING_AVERAGE_SPEED_SQL = utc_wall(BUCKETS_WITH + _KNOWN + """
SELECT stationid, startdate, CAST(count(*) OVER w AS INTEGER) AS window_buckets,
       CAST(sum(total_volume) OVER w AS BIGINT) AS window_volume,
       CASE WHEN sum(total_volume) OVER w <> 0 THEN sum(total_speed) OVER w / sum(total_volume) OVER w END AS avg_speed
FROM kb
WINDOW w AS (PARTITION BY stationid ORDER BY epoch_us(startdate) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
""", ['startdate'])

SPEED_DROP_ALERTS_SQL = utc_wall(BUCKETS_WITH + _KNOWN + f""",
s AS (SELECT stationid, startdate, {_SPEED} AS speed FROM kb)
SELECT c.stationid, c.startdate, p.speed AS prev_speed, c.speed, p.speed - c.speed AS drop_mph
FROM s c JOIN s p ON p.stationid = c.stationid AND p.startdate = c.startdate - INTERVAL 5 MINUTE
WHERE c.speed IS NOT NULL AND p.speed IS NOT NULL AND p.speed - c.speed >= 20
""", ['startdate'])

CONGESTION_EPISODES_SQL = utc_wall(BUCKETS_WITH + _KNOWN + f""",
s AS (SELECT stationid, startdate, total_volume, {_SPEED} AS speed FROM kb),
slow AS (SELECT * FROM s WHERE speed < 30),
f AS (
    SELECT *, CASE WHEN lag(startdate) OVER w = startdate - INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new
    FROM slow WINDOW w AS (PARTITION BY stationid ORDER BY startdate)
),
g AS (SELECT *, sum(new) OVER (PARTITION BY stationid ORDER BY startdate ROWS UNBOUNDED PRECEDING) AS eid FROM f)
SELECT stationid, min(startdate) AS episode_start, max(startdate) + INTERVAL 5 MINUTE AS episode_end,
       CAST(count(*) AS INTEGER) AS buckets, CAST(sum(total_volume) AS BIGINT) AS volume, min(speed) AS min_speed
FROM g GROUP BY stationid, eid
""", ['episode_start', 'episode_end'])

BUCKET_GAP_FILL_SQL = utc_wall(BUCKETS_WITH + _KNOWN + """,
span AS (SELECT stationid, min(startdate) AS lo, max(startdate) AS hi FROM kb GROUP BY stationid),
slots AS (SELECT stationid, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS startdate FROM span)
SELECT s.stationid, s.startdate, s.startdate + INTERVAL 5 MINUTE AS enddate,
       coalesce(b.total_volume, 0) AS total_volume, coalesce(b.total_speed, 0.0) AS total_speed,
       coalesce(b.high_speed_volume, 0) AS high_speed_volume, coalesce(b.low_speed_volume, 0) AS low_speed_volume,
       b.stationid IS NULL AS filled
FROM slots s LEFT JOIN kb b ON b.stationid = s.stationid AND b.startdate = s.startdate
""", ['startdate', 'enddate'])

CONGESTION_EVENTS_SQL = utc_wall(BUCKETS_WITH.replace("WITH", "WITH RECURSIVE", 1) + _KNOWN + f""",
c AS (
    SELECT row_number() OVER (ORDER BY startdate, b.stationid) AS id, b.stationid, startdate, total_volume,
           coalesce(length, 0) AS miles, upstream, downstream
    FROM kb b JOIN road_stations s ON s.stationid = b.stationid WHERE {_SPEED} < 30
),
e AS (
    SELECT x.id AS a, y.id AS b FROM c x JOIN c y ON y.stationid = x.stationid AND y.startdate = x.startdate + INTERVAL 5 MINUTE
    UNION SELECT x.id, y.id FROM c x JOIN c y ON y.startdate = x.startdate AND y.stationid <> x.stationid
    AND (x.upstream = y.stationid OR x.downstream = y.stationid)
),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(id, reached) AS (SELECT id, id FROM c UNION SELECT r.id, u.b FROM r JOIN u ON u.a = r.reached WHERE u.b > r.id),
roots AS (SELECT reached AS id, min(id) AS root FROM r GROUP BY reached),
m AS (SELECT root, startdate, sum(miles) AS miles FROM c JOIN roots USING (id) GROUP BY root, startdate)
SELECT f.startdate AS event_start, f.stationid AS first_station, max(c.startdate) + INTERVAL 5 MINUTE AS event_end,
       count(DISTINCT c.stationid) AS stations, count(*) AS buckets, CAST(sum(c.total_volume) AS BIGINT) AS volume,
       (SELECT max(miles) FROM m WHERE m.root = roots.root) AS max_miles
FROM c JOIN roots USING (id) JOIN c f ON f.id = roots.root GROUP BY roots.root, f.startdate, f.stationid
""", ['event_start', 'event_end'])


def recurring_bottlenecks_sql(threshold: float) -> str:
    """The bottlenecks of queues slower than ``threshold`` mph."""
    return BUCKETS_WITH.replace("WITH", "WITH RECURSIVE", 1) + _KNOWN + f""",
c AS (
    SELECT b.stationid, startdate, total_volume, {_SPEED} AS speed, coalesce(length, 0) AS miles, downstream
    FROM kb b JOIN road_stations s ON s.stationid = b.stationid WHERE {_SPEED} > 0
),
slow AS (SELECT * FROM c WHERE speed < {threshold}),
walk(stationid, startdate, reached) AS (
    SELECT stationid, startdate, stationid FROM slow
    UNION SELECT w.stationid, w.startdate, n.stationid
    FROM walk w JOIN slow a ON a.stationid = w.reached AND a.startdate = w.startdate
    JOIN slow n ON n.stationid = a.downstream AND n.startdate = a.startdate
),
fronts AS (
    SELECT a.stationid, a.startdate FROM slow a JOIN c n ON n.stationid = a.downstream AND n.startdate = a.startdate AND n.speed >= {threshold}
),
m AS (
    SELECT f.stationid, f.startdate, sum(s.miles) AS miles, sum(s.total_volume * (s.miles / s.speed - s.miles / 60)) AS delay
    FROM fronts f JOIN walk w ON w.reached = f.stationid AND w.startdate = f.startdate
    JOIN slow s ON s.stationid = w.stationid AND s.startdate = w.startdate GROUP BY f.stationid, f.startdate
)
SELECT stationid, count(DISTINCT {local_date_sql('startdate')}) AS days, count(*) AS buckets, sum(delay) AS delay_hours,
       max(miles) AS queue_miles
FROM m GROUP BY stationid
"""


RECURRING_BOTTLENECKS_SQL = recurring_bottlenecks_sql(30)

SPEED_CONTOUR_MAP_SQL = utc_wall(BUCKETS_WITH + """,
b AS (
    SELECT s.highwayid, s.milepost AS place, startdate AS t, total_volume, total_speed / total_volume AS speed
    FROM buckets b JOIN road_stations s ON s.stationid = b.stationid
    WHERE total_volume > 0 AND total_speed > 0 AND s.milepost IS NOT NULL
),
near AS (
    SELECT highwayid, k.k * 0.5::DOUBLE AS milepost, t + to_minutes(5 * m.m) AS startdate, speed,
           total_volume * exp(-(abs(k.k * 0.5::DOUBLE - place) / 0.5 + abs(m.m))) AS weight
    FROM b, LATERAL (SELECT floor(place * 2) + unnest(range(-4, 6)) AS k) k, (SELECT unnest(range(-3, 4)) AS m) m
    WHERE abs(k.k * 0.5::DOUBLE - place) <= 1.5
)
SELECT highwayid, milepost, startdate, count(*) AS buckets, sum(weight * speed) / sum(weight) AS speed
FROM near GROUP BY highwayid, milepost, startdate
""", ["startdate"])
