"""Reference SQL (DuckDB dialect) for the rollup jobs, used to test them.

Tables are views under their own names. ``BUCKETS_WITH`` opens a WITH clause
that defines ``buckets`` exactly as ``bucket_rollup`` does; other reference
queries continue it.
"""

LOCAL_TZ = "America/Los_Angeles"


def _buckets_with(width_seconds: int) -> str:
    return f"""
WITH timed AS (
    SELECT coalesce(d.stationid, 0) AS stationid,
           r.starttime,
           coalesce(r.volume, 0) AS volume,
           coalesce(r.speed, 0.0) AS speed
    FROM loop_readings r LEFT JOIN loop_detectors d ON r.detectorid = d.detectorid
    WHERE r.starttime IS NOT NULL
), buckets AS (
    SELECT stationid,
           to_timestamp(floor(epoch_us(starttime) / {width_seconds * 1_000_000}) * {width_seconds}) AS startdate,
           to_timestamp(floor(epoch_us(starttime) / {width_seconds * 1_000_000}) * {width_seconds} + {width_seconds}) AS enddate,
           CAST(sum(volume) AS BIGINT) AS total_volume,
           CAST(sum(speed * volume) AS DOUBLE) AS total_speed,
           CAST(sum(CASE WHEN speed > 80 THEN volume ELSE 0 END) AS BIGINT) AS high_speed_volume,
           CAST(sum(CASE WHEN speed > 0 AND speed < 5 THEN volume ELSE 0 END) AS BIGINT) AS low_speed_volume
    FROM timed
    GROUP BY ALL
)"""


BUCKETS_WITH = _buckets_with(300)


def utc_wall(sql: str, columns: list[str], order_by: str | None = None) -> str:
    """Wrap a query so the named instant columns come out as plain UTC timestamps."""
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    tail = f" ORDER BY {order_by}" if order_by else ""
    return f"SELECT * REPLACE ({replaced}) FROM ({sql}){tail}"


def local_date_sql(expr: str) -> str:
    """DuckDB expression for the local date of an instant."""
    return f"CAST(timezone('{LOCAL_TZ}', {expr}) AS DATE)"


def local_instant_sql(wall: str) -> str:
    """DuckDB expression for the instant of a local wall-clock time."""
    return f"timezone('{LOCAL_TZ}', CAST({wall} AS TIMESTAMP))"


BUCKET_ROLLUP_SQL = utc_wall(BUCKETS_WITH + "\nSELECT * FROM buckets", ["startdate", "enddate"])

HOURLY_BUCKETS_SQL = utc_wall(_buckets_with(3600) + "\nSELECT * FROM buckets", ["startdate", "enddate"])

READINGS_WITH_STATION_SQL = utc_wall("""
SELECT coalesce(r.detectorid, d.detectorid) AS detectorid,
       coalesce(d.stationid, 0) AS stationid,
       r.starttime,
       coalesce(r.volume, 0) AS volume,
       coalesce(r.speed, 0.0) AS speed
FROM loop_readings r FULL OUTER JOIN loop_detectors d ON r.detectorid = d.detectorid
""", ["starttime"])

STORED_BUCKET_RANGE_SQL = utc_wall(BUCKETS_WITH + f"""
SELECT * FROM buckets
WHERE startdate >= {local_instant_sql("'2026-09-17 00:00:00'")} AND enddate < {local_instant_sql("'2026-09-18 00:00:00'")}
""", ["startdate", "enddate"])

CORRECTED_BUCKETS_SQL = utc_wall(BUCKETS_WITH.replace("WITH", """WITH valid AS (
    SELECT * FROM loop_readings WHERE starttime IS NOT NULL AND detectorid IN (SELECT detectorid FROM loop_detectors)
    AND NOT coalesce(speed < 0 OR speed > 200, false) AND NOT coalesce(volume < 0, false)
), latest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (
        PARTITION BY detectorid, starttime ORDER BY received_at DESC, volume DESC NULLS LAST, speed DESC NULLS LAST) = 1
),""", 1).replace("FROM loop_readings r", "FROM latest r") + "\nSELECT * FROM buckets", ["startdate", "enddate"])

# The states of the bucket table after each of the last seven arrival dates.
BUCKET_VERSIONS_SQL = """
WITH arrived AS (
    SELECT coalesce(d.stationid, 0) AS stationid, floor(epoch_us(r.starttime) / 300000000) AS bucket,
           CAST(timezone('UTC', r.received_at) AS DATE) AS batch_date, coalesce(r.volume, 0) AS volume
    FROM loop_readings r LEFT JOIN loop_detectors d ON r.detectorid = d.detectorid
    WHERE r.starttime IS NOT NULL
), parts AS (
    SELECT stationid, bucket, batch_date, sum(volume) AS volume,
           min(batch_date) OVER (PARTITION BY stationid, bucket) AS first_date
    FROM arrived GROUP BY stationid, bucket, batch_date
), versions AS (
    SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS batch_date FROM loop_readings
    WHERE received_at IS NOT NULL ORDER BY batch_date DESC LIMIT 7
)
SELECT v.batch_date,
       count(*) FILTER (p.batch_date = p.first_date) AS buckets,
       CAST(coalesce(sum(p.volume), 0) AS BIGINT) AS volume,
       count(*) FILTER (p.batch_date = v.batch_date AND p.first_date = v.batch_date) AS added,
       count(*) FILTER (p.batch_date = v.batch_date AND p.first_date < v.batch_date) AS changed
FROM versions v LEFT JOIN parts p ON p.batch_date <= v.batch_date
GROUP BY v.batch_date
"""
