"""Reference SQL (DuckDB dialect) for jobs over labelled periods, used to test them."""

from loopstat.operators.rollup_sql import BUCKETS_WITH, LOCAL_TZ, utc_wall

WORK_PERIOD_IMPACT_SQL = utc_wall(BUCKETS_WITH + f""",
names AS (SELECT locationtext, min(stationid) AS stationid FROM road_stations GROUP BY locationtext),
periods AS (
    SELECT DISTINCT e.edit_id AS period_id, n.stationid, e.submitted_at AS period_start,
           e.submitted_at + to_hours(CAST(1 + abs(e.edit_id) % 12 AS INTEGER)) AS period_end
    FROM milepost_edits e JOIN names n ON n.locationtext = e.locationtext
),
b AS (SELECT *, hour(timezone('{LOCAL_TZ}', startdate)) AS h FROM buckets),
own AS (SELECT p.period_id, b.* FROM periods p JOIN b ON b.stationid = p.stationid
        AND b.startdate >= p.period_start AND b.enddate < p.period_end),
inside AS (SELECT period_id, count(*) AS buckets, sum(total_volume) AS v, sum(total_speed) AS s FROM own GROUP BY period_id),
outside AS (
    SELECT p.period_id, sum(b.total_volume) AS v, sum(b.total_speed) AS s
    FROM periods p JOIN (SELECT DISTINCT period_id, h FROM own) o ON o.period_id = p.period_id
    JOIN b ON b.stationid = p.stationid AND b.h = o.h AND NOT (b.startdate >= p.period_start AND b.enddate < p.period_end)
    GROUP BY p.period_id
)
SELECT p.*, coalesce(i.buckets, 0) AS buckets, CAST(coalesce(i.v, 0) AS BIGINT) AS volume,
       CASE WHEN i.v <> 0 AND i.s <> 0 THEN i.s / i.v END AS mean_speed,
       CASE WHEN o.v <> 0 AND o.s <> 0 THEN o.s / o.v END AS usual_speed
FROM periods p LEFT JOIN inside i USING (period_id) LEFT JOIN outside o USING (period_id)
""", ["period_start", "period_end"])
