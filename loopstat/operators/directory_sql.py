"""Reference SQL (DuckDB dialect) for the station-table jobs, used to test them."""

STATION_DIRECTORY_SQL = """
SELECT s.stationid, s.locationtext, s.milepost, s.length, h.direction, s.upstream, s.downstream
FROM road_highways h FULL OUTER JOIN road_stations s ON h.highwayid = s.highwayid
"""

CORRIDOR_LENGTH_SQL = """
SELECT s.highwayid, h.direction, count(*) AS stations, sum(s.length) AS length_miles,
       count(*) FILTER (WHERE s.length IS NULL) AS null_lengths
FROM road_stations s LEFT JOIN road_highways h ON s.highwayid = h.highwayid
GROUP BY s.highwayid, h.direction
"""

STATION_NAME_LOOKUP_SQL = """
SELECT locationtext, min(stationid) AS stationid, arg_min(length, stationid) AS length, count(*) AS matches
FROM road_stations GROUP BY locationtext
"""
