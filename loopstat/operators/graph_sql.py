"""Reference SQL (DuckDB dialect) for the station-graph jobs, used to test them.

These walk one hop per recursion step and carry the visited path to stop at
a repeat: the plain statement of each walk.
"""

from loopstat.operators.rollup_sql import BUCKETS_WITH, LOCAL_TZ, utc_wall

STATION_REACHABILITY_SQL = """
WITH RECURSIVE w(src, cur, hops, miles, path) AS (
    SELECT stationid, stationid, 0, CAST(0 AS DOUBLE), [stationid] FROM road_stations
    UNION ALL
    SELECT w.src, n.stationid, w.hops + 1, w.miles + coalesce(n.length, 0), list_append(w.path, n.stationid)
    FROM w JOIN road_stations c ON c.stationid = w.cur JOIN road_stations n ON n.stationid = c.downstream
    WHERE c.downstream <> 0 AND NOT list_contains(w.path, n.stationid)
)
SELECT src AS from_station, cur AS to_station, CAST(hops AS INTEGER) AS hops, miles FROM w WHERE hops >= 1
"""

CHAIN_ORDER_SQL = """
WITH RECURSIVE w(head, stationid, position, cumulative_length, path) AS (
    SELECT stationid, stationid, 0, coalesce(length, 0.0), [stationid] FROM road_stations WHERE upstream = 0
    UNION ALL
    SELECT w.head, n.stationid, w.position + 1, w.cumulative_length + coalesce(n.length, 0),
           list_append(w.path, n.stationid)
    FROM w JOIN road_stations c ON c.stationid = w.stationid JOIN road_stations n ON n.stationid = c.downstream
    WHERE c.downstream <> 0 AND NOT list_contains(w.path, n.stationid)
)
SELECT head, stationid, CAST(position AS INTEGER) AS position, cumulative_length FROM w
"""

_ROUTE_WALK = """
WITH RECURSIVE lk AS (SELECT locationtext, min(stationid) AS sid FROM road_stations GROUP BY locationtext),
req AS (
    SELECT r.request_id, r.link, o.sid AS oid, d.sid AS did
    FROM route_requests r JOIN lk o ON r.origin = o.locationtext JOIN lk d ON r.destination = d.locationtext
    WHERE r.link IN ('downstream', 'upstream')
),
w(request_id, link, did, hop, stationid, cum, path) AS (
    SELECT q.request_id, q.link, q.did, 0, q.oid, coalesce(s.length, 0.0), [q.oid]
    FROM req q JOIN road_stations s ON s.stationid = q.oid
    UNION ALL
    SELECT w.request_id, w.link, w.did, w.hop + 1, n.stationid, w.cum + coalesce(n.length, 0),
           list_append(w.path, n.stationid)
    FROM w JOIN road_stations c ON c.stationid = w.stationid
    JOIN road_stations n ON n.stationid = CASE WHEN w.link = 'downstream' THEN c.downstream ELSE c.upstream END
    WHERE w.stationid <> w.did AND NOT list_contains(w.path, n.stationid)
),
ok AS (SELECT request_id, min(hop) AS h FROM w WHERE stationid = did GROUP BY request_id),
route AS (
    SELECT w.request_id, CAST(w.hop AS INTEGER) AS hop, w.stationid, s.locationtext, w.cum AS cumulative_length
    FROM w JOIN ok ON w.request_id = ok.request_id AND w.hop <= ok.h
    JOIN road_stations s ON s.stationid = w.stationid
)"""

STATION_ROUTE_SQL = _ROUTE_WALK + "\nSELECT * FROM route"

ROUTE_REQUEST_VALIDATION_SQL = _ROUTE_WALK + """
SELECT r.request_id,
       CASE WHEN r.link IS NULL OR r.link NOT IN ('downstream', 'upstream') THEN 'bad_link'
            WHEN o.sid IS NULL THEN 'unknown_origin'
            WHEN d.sid IS NULL THEN 'unknown_destination'
            WHEN h.hops IS NULL THEN 'no_route' ELSE 'ok' END AS status,
       CAST(CASE WHEN r.link IN ('downstream', 'upstream') AND o.sid IS NOT NULL AND d.sid IS NOT NULL
                 THEN h.hops END AS INTEGER) AS hops
FROM route_requests r
LEFT JOIN lk o ON r.origin = o.locationtext
LEFT JOIN lk d ON r.destination = d.locationtext
LEFT JOIN (SELECT request_id, max(hop) AS hops FROM route GROUP BY request_id) h ON h.request_id = r.request_id
"""

ROUTE_TRAVEL_TIME_SQL = BUCKETS_WITH.replace("WITH", "WITH RECURSIVE", 1) + ",\n" + _ROUTE_WALK.replace(
    "WITH RECURSIVE", "", 1) + """,
speeds AS (
    SELECT stationid, CASE WHEN sum(total_speed) <> 0 AND sum(total_volume) <> 0
                           THEN sum(total_speed) / sum(total_volume) END AS speed
    FROM buckets GROUP BY stationid
)
SELECT r.request_id, CAST(count(*) AS INTEGER) AS stations,
       CASE WHEN count(*) FILTER (WHERE sp.speed IS NULL) = 0
            THEN sum(CASE WHEN s.length IS NULL THEN 0 ELSE s.length / sp.speed * 60 END) END AS minutes
FROM route r LEFT JOIN speeds sp ON r.stationid = sp.stationid JOIN road_stations s ON s.stationid = r.stationid
GROUP BY r.request_id
"""

LINK_CONSISTENCY_CHECK_SQL = """
WITH RECURSIVE w(src, cur, path) AS (
    SELECT stationid, stationid, [stationid] FROM road_stations
    UNION ALL
    SELECT w.src, n.stationid, list_append(w.path, n.stationid)
    FROM w JOIN road_stations c ON c.stationid = w.cur JOIN road_stations n ON n.stationid = c.downstream
    WHERE c.downstream <> 0 AND NOT list_contains(w.path, n.stationid)
)
SELECT DISTINCT w.src AS stationid, 'on_cycle' AS issue
FROM w JOIN road_stations c ON c.stationid = w.cur WHERE c.downstream = w.src
UNION ALL
SELECT s.stationid, 'dangling_downstream' FROM road_stations s
WHERE s.downstream <> 0 AND s.downstream NOT IN (SELECT stationid FROM road_stations)
UNION ALL
SELECT s.stationid, 'dangling_upstream' FROM road_stations s
WHERE s.upstream <> 0 AND s.upstream NOT IN (SELECT stationid FROM road_stations)
UNION ALL
SELECT s.stationid, 'one_sided_downstream' FROM road_stations s JOIN road_stations x ON x.stationid = s.downstream
WHERE s.downstream <> 0 AND x.upstream <> s.stationid
UNION ALL
SELECT s.stationid, 'one_sided_upstream' FROM road_stations s JOIN road_stations x ON x.stationid = s.upstream
WHERE s.upstream <> 0 AND x.downstream <> s.stationid
"""

CHAIN_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
    SELECT s.stationid AS a, s.downstream AS b FROM road_stations s
    WHERE s.downstream <> 0 AND s.downstream IN (SELECT stationid FROM road_stations)
    UNION
    SELECT s.stationid, s.upstream FROM road_stations s
    WHERE s.upstream <> 0 AND s.upstream IN (SELECT stationid FROM road_stations)
), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
r(src, dst) AS (
    SELECT stationid, stationid FROM road_stations
    UNION
    SELECT r.src, u.b FROM r JOIN u ON u.a = r.dst
)
SELECT src AS stationid, min(dst) AS component, count(*) AS component_size FROM r GROUP BY src
"""

DEPARTURE_TRIP_TIMES_SQL = utc_wall(BUCKETS_WITH.replace("WITH", "WITH RECURSIVE", 1) + ",\n" + _ROUTE_WALK.replace(
    "WITH RECURSIVE", "", 1) + f""",
b AS (SELECT *, hour(timezone('{LOCAL_TZ}', startdate)) AS h FROM buckets),
own AS (SELECT stationid, h, sum(total_speed) AS s, sum(total_volume) AS v FROM b GROUP BY ALL),
road AS (SELECT highwayid, h, sum(total_speed) AS s, sum(total_volume) AS v FROM b JOIN road_stations USING (stationid) GROUP BY ALL),
ever AS (SELECT highwayid, sum(s) AS s, sum(v) AS v FROM road GROUP BY ALL),
trip(request_id, hop, secs, measured) AS (
    SELECT request_id, 0, epoch_us(requested_at) / 1e6, 0 FROM (SELECT DISTINCT request_id, requested_at FROM route_requests)
    UNION ALL
    SELECT request_id, hop + 1,
           CASE WHEN coalesce(bucket, own, road, ever) IS NOT NULL
                THEN secs + coalesce(length / coalesce(bucket, own, road, ever) * 3600, 0) END,
           measured + CASE WHEN bucket IS NULL THEN 0 ELSE 1 END
    FROM (
        SELECT t.*, s.length,
               CASE WHEN n.total_speed > 0 AND n.total_volume > 0 THEN n.total_speed / n.total_volume END AS bucket,
               CASE WHEN o.s > 0 AND o.v > 0 THEN o.s / o.v END AS own,
               CASE WHEN r.s > 0 AND r.v > 0 THEN r.s / r.v END AS road,
               CASE WHEN e.s > 0 AND e.v > 0 THEN e.s / e.v END AS ever
        FROM trip t JOIN route q ON q.request_id = t.request_id AND q.hop = t.hop
        JOIN road_stations s ON s.stationid = q.stationid
        LEFT JOIN b n ON n.stationid = q.stationid AND epoch_us(n.startdate) = floor(t.secs / 300) * 300000000
        LEFT JOIN own o ON o.stationid = q.stationid AND o.h = hour(timezone('{LOCAL_TZ}', to_timestamp(t.secs)))
        LEFT JOIN road r ON r.highwayid = s.highwayid AND r.h = hour(timezone('{LOCAL_TZ}', to_timestamp(t.secs)))
        LEFT JOIN ever e ON e.highwayid = s.highwayid
        WHERE t.secs IS NOT NULL
    )
),
sizes AS (SELECT request_id, count(*) AS stations FROM (SELECT DISTINCT request_id, hop FROM route) GROUP BY request_id)
SELECT z.request_id, r.requested_at AS departure, CAST(z.stations AS INTEGER) AS stations,
       CASE WHEN t.secs IS NOT NULL THEN CAST(t.measured AS INTEGER) END AS measured,
       (t.secs - epoch_us(r.requested_at) / 1e6) / 60 AS minutes
FROM sizes z JOIN (SELECT DISTINCT request_id, requested_at FROM route_requests) r USING (request_id)
LEFT JOIN trip t ON t.request_id = z.request_id AND t.hop = z.stations
""", ["departure"])
