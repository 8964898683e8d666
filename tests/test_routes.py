"""Routes over links that merge, loop, lead nowhere or exist on one side only."""

from loopstat.operators import graph

#: (stationid, upstream, downstream, length): 1 and 5 both lead to 2; 6, 7 and 8 form a loop that 9 enters; 4 leads to a missing station.
LINKS = [(1, 0, 2, 1.0), (2, 1, 3, 2.0), (3, 2, 4, None), (4, 3, 99, 4.0), (5, 0, 2, 5.0),
         (6, 8, 7, 1.0), (7, 6, 8, 1.0), (8, 7, 6, 1.0), (9, 0, 6, 1.0)]


def _stations(spark):
    return spark.createDataFrame([(*r, f"s{r[0]}") for r in LINKS],
                                 "stationid int, upstream int, downstream int, length double, locationtext string")


def test_routes_over_odd_links(spark):
    asked = [(1, "s5", "s4", "downstream"), (2, "s1", "s5", "downstream"), (3, "s9", "s8", "downstream"),
             (4, "s8", "s7", "downstream"), (5, "s6", "s9", "downstream"), (6, "s4", "s1", "upstream"), (7, "s2", "s2", "upstream")]
    requests = spark.createDataFrame(asked, "request_id int, origin string, destination string, link string")
    found = {}
    for r in graph.station_route(requests, _stations(spark)).orderBy("request_id", "hop").collect():
        found.setdefault(r.request_id, []).append((r.stationid, r.cumulative_length))
    assert found == {1: [(5, 5.0), (2, 7.0), (3, 7.0), (4, 11.0)], 3: [(9, 1.0), (6, 2.0), (7, 3.0), (8, 4.0)],
                     4: [(8, 1.0), (6, 2.0), (7, 3.0)], 6: [(4, 4.0), (3, 4.0), (2, 6.0), (1, 7.0)], 7: [(2, 2.0)]}


def test_only_loops_count_as_cycles(spark):
    stations = _stations(spark)
    assert {r.stationid for r in graph.cycle_stations(stations.unionByName(stations)).collect()} == {6, 7, 8}
