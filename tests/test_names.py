"""Station name suggestions against a comparison of all names with all stations."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from loopstat import schemas
from loopstat.operators import names
from loopstat.sources.tables import Inputs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name: str) -> str:
    return re.sub(r"\s+", " ", name).strip(" ").lower()


def expected(edits, requests, stations) -> set[tuple]:
    known = [(r.stationid, r.locationtext) for r in stations.collect() if r.locationtext is not None]
    uses = Counter(name for name, _ in {(r.locationtext, r.edit_id) for r in edits.collect()})
    uses.update(x for r in requests.collect() for x in (r.origin, r.destination))
    out = set()
    for name, n in uses.items():
        if name is not None and name not in {x for _, x in known}:
            d, i, text = min((distance(plain(name), plain(x)), i, x) for i, x in known)
            out.add((name, i, text, d, n))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_match_all_comparisons(spark, folder):
    t = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    edits = t.edits.limit(60)
    got = names.station_name_suggestions(edits, t.requests, t.stations)
    assert {tuple(r) for r in got.collect()} == expected(edits, t.requests, t.stations)


def test_names_at_any_distance(spark):
    # made-up names: typing slips, ties, repeated letters, one letter, nothing alike, very long
    stations = ["Velmont Rd NB", "Velmont Rd SB", "Anna", "Ännä", "X", "aaaa aaaa", "North  Bridge", None]
    typed = ["velmont rd nb", "Velmnt Rd NB", "Velmont Rd WB", "Vlemotn Rdd  N B", "Anne", "Änna", "", " ", "x", "q", "zzzzzzzzzz", "aaaaaaaa",
             "north\tbridge ", "v" * 3000, "Bridge North"]
    s = spark.createDataFrame([(9 - i, 1, x, 0.0, 1.0, 0, 0, 1) for i, x in enumerate(stations)], schemas.STATIONS)
    e = spark.createDataFrame([(i, x) for i, x in enumerate(typed * 2)], "edit_id long, locationtext string")
    r = spark.createDataFrame([("q", "Anna"), ("q", None)], "origin string, destination string")
    assert {tuple(x) for x in names.station_name_suggestions(e, r, s).collect()} == expected(e, r, s)
