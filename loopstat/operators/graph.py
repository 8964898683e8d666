"""Walks along the station chain: routes, chain order, reachability, components.

Every station has at most one ``downstream`` and one ``upstream`` link, so a
walk from a station is fixed by its start. Walks are computed by pointer
doubling instead of one join per hop: round k knows where 2^k links lead from
every station and extends the walks asked for by that much, so about
log2(longest walk) rounds cover every walk. Only walks from the given starts
are kept, each up to its first repeated station. Each round is written to cut
the lineage.

Route requests grow with use, the station table does not; requests are
reduced to distinct (origin, destination, link) keys before they meet the
walks, then joined back, so a popular pair is resolved once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.session import scratch_path

LINKS = ("downstream", "upstream")


def materialize(df: DataFrame) -> DataFrame:
    """Write one round's result below the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint and also resets Spark's size
    estimate to the real file size; a checkpoint keeps the estimate of the
    plan that built it, which for repeated self-joins grows each round.
    """
    path = scratch_path(df.sparkSession, "graph-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def link_edges(stations: DataFrame, links=LINKS) -> DataFrame:
    """``link, src, dst, miles``: one hop along each link column to an existing station.

    ``miles`` is the length of ``dst``.
    """
    parts = []
    for link in links:
        if link not in LINKS:
            raise ValueError(f"link must be one of {LINKS}")
        parts.append(stations.select(F.lit(link).alias("link"), F.col("stationid").alias("src"),
                                     F.col(link).alias("dst")).where(F.col("dst") != 0))
    src = parts[0]
    for p in parts[1:]:
        src = src.unionByName(p)
    dst = stations.select(F.col("stationid").alias("dst"), F.coalesce("length", F.lit(0.0)).alias("miles"))
    return src.join(dst, "dst", "inner").select("link", "src", "dst", "miles")


def walks(stations: DataFrame, links=LINKS, starts: DataFrame | None = None) -> DataFrame:
    """Every (link, src, dst) with dst reached from src along ``link`` before any station repeats.

    ``starts`` has the distinct ``link, src`` to walk from; None walks from
    every station, which gives all reachable pairs.

    Columns ``link, src, dst, hops, miles``; ``miles`` sums the lengths of
    the stations after ``src`` up to and including ``dst``. A row with
    ``src == dst`` means the walk from ``src`` returns to it (a cycle). All
    link columns are walked in the same rounds.

    A walk visits new stations on consecutive hops until its first repeat, so
    a walk with no first arrival at exactly the next span has ended or
    repeated by then and has nothing left to add; the loop stops when no walk
    has one.
    """
    hops = link_edges(stations, links).select("link", "src", "dst", F.lit(1).alias("hops"), "miles")
    first = hops if starts is None else hops.join(starts, ["link", "src"], "left_semi")
    both = materialize(hops.withColumn("jump", F.lit(True)).unionByName(first.withColumn("jump", F.lit(False))))
    span = 1
    while not both.where(~F.col("jump") & (F.col("hops") == span)).isEmpty():
        both = materialize(_double(both))
        span *= 2
    return both.where(~F.col("jump")).drop("jump")


def _double(both: DataFrame) -> DataFrame:
    """Extend jumps and walks by one jump each; of the walks keep each pair's first arrival."""
    w, j = both.alias("w"), both.where("jump").alias("j")
    further = w.join(j, (F.col("w.link") == F.col("j.link")) & (F.col("w.dst") == F.col("j.src"))).select(
        "w.link", "w.src", "j.dst", (F.col("w.hops") + F.col("j.hops")).alias("hops"),
        (F.col("w.miles") + F.col("j.miles")).alias("miles"), "w.jump")
    return both.where(~F.col("jump")).unionByName(further).groupBy("jump", "link", "src", "dst").agg(
        F.min("hops").alias("hops"), F.min_by("miles", "hops").alias("miles"))


def cycle_stations(stations: DataFrame, link: str = "downstream") -> DataFrame:
    """``stationid`` of the stations on a cycle: where walks of at least as many hops as there are stations end."""
    jumps = materialize(link_edges(stations, (link,)).select("src", "dst"))
    span, most = 1, jumps.count()
    while span <= most and not jumps.isEmpty():
        jumps = materialize(jumps.alias("a").join(jumps.alias("b"), F.col("a.dst") == F.col("b.src")).select("a.src", "b.dst").distinct())
        span *= 2
    return jumps.select(F.col("dst").alias("stationid")).distinct()


def station_reachability(stations: DataFrame) -> DataFrame:
    """Every ordered pair where the second station is reachable by downstream links."""
    p = walks(stations, ("downstream",)).where(F.col("src") != F.col("dst"))
    return p.select(F.col("src").alias("from_station"), F.col("dst").alias("to_station"),
                    F.col("hops").cast("int").alias("hops"), "miles")


def chain_order(stations: DataFrame) -> DataFrame:
    """Stations of every chain in order from its head (``upstream = 0``), with running length."""
    heads = stations.where(F.col("upstream") == 0).select(
        F.col("stationid").alias("head"), F.coalesce("length", F.lit(0.0)).alias("head_length"))
    starts = heads.select(F.lit("downstream").alias("link"), F.col("head").alias("src"))
    pairs = walks(stations, ("downstream",), starts).where(F.col("src") != F.col("dst"))
    tail = heads.join(pairs, F.col("head") == F.col("src")).select(
        "head", F.col("dst").alias("stationid"), F.col("hops").cast("int").alias("position"),
        (F.col("head_length") + F.col("miles")).alias("cumulative_length"))
    start = heads.select("head", F.col("head").alias("stationid"), F.lit(0).alias("position"),
                         F.col("head_length").alias("cumulative_length"))
    return start.unionByName(tail)


def resolved_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Route requests with origin and destination resolved to the lowest station id of each exact name."""
    lookup = stations.groupBy("locationtext").agg(F.min("stationid").alias("sid"))
    o = lookup.select(F.col("locationtext").alias("origin"), F.col("sid").alias("origin_id"))
    d = lookup.select(F.col("locationtext").alias("destination"), F.col("sid").alias("destination_id"))
    return requests.join(o, "origin", "left").join(d, "destination", "left")


def _route_rows(keys: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows of the routes of distinct keys ``link, origin_id, destination_id``."""
    lengths = stations.select(F.col("stationid").alias("origin_id"),
                              F.coalesce("length", F.lit(0.0)).alias("origin_length"))
    starts = keys.select("link", F.col("origin_id").alias("src")).distinct()
    pairs = walks(stations, LINKS, starts).where(F.col("src") != F.col("dst"))
    ends = pairs.select("link", F.col("src").alias("origin_id"), F.col("dst").alias("destination_id"),
                        F.col("hops").alias("route_hops"))
    found = keys.join(ends, ["link", "origin_id", "destination_id"], "inner").join(lengths, "origin_id", "left")
    steps = found.join(pairs.withColumnRenamed("link", "_link"),
                       (F.col("link") == F.col("_link")) & (F.col("origin_id") == F.col("src"))).where(
        F.col("hops") <= F.col("route_hops")).select(
        "link", "origin_id", "destination_id", F.col("hops").cast("int").alias("hop"),
        F.col("dst").alias("stationid"), (F.col("origin_length") + F.col("miles")).alias("cumulative_length"))
    first = found.select("link", "origin_id", "destination_id", F.lit(0).alias("hop"),
                         F.col("origin_id").alias("stationid"), F.col("origin_length").alias("cumulative_length"))
    same = keys.where(F.col("origin_id") == F.col("destination_id")).join(lengths, "origin_id", "left").select(
        "link", "origin_id", "destination_id", F.lit(0).alias("hop"), F.col("origin_id").alias("stationid"),
        F.col("origin_length").alias("cumulative_length"))
    return same.unionByName(first).unionByName(steps)


def station_route(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """For each request, the stations from origin to destination along its link, with cumulative length.

    A request gives no rows when its link is not exactly ``downstream`` or
    ``upstream``, a name is unknown, or the walk ends (link 0, a missing
    station, a repeat) before the destination.
    """
    r = resolved_requests(requests, stations).where(
        F.col("link").isin(*LINKS) & F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull())
    keys = r.select("link", "origin_id", "destination_id").distinct()
    rows = _route_rows(keys, stations)
    names = stations.select("stationid", "locationtext")
    out = r.select("request_id", "link", "origin_id", "destination_id").join(
        rows, ["link", "origin_id", "destination_id"], "inner")
    return out.join(names, "stationid", "left").select(
        "request_id", "hop", "stationid", "locationtext", "cumulative_length")


def route_request_validation(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Whether each request has a route, and if not the first reason why."""
    r = resolved_requests(requests, stations)
    hops = station_route(requests, stations).groupBy("request_id").agg(F.max("hop").alias("route_hops"))
    j = r.join(hops, "request_id", "left")
    status = (F.when(~F.coalesce(F.col("link").isin(*LINKS), F.lit(False)), F.lit("bad_link"))
              .when(F.col("origin_id").isNull(), F.lit("unknown_origin"))
              .when(F.col("destination_id").isNull(), F.lit("unknown_destination"))
              .when(F.col("route_hops").isNull(), F.lit("no_route"))
              .otherwise(F.lit("ok")))
    return j.select("request_id", status.alias("status"),
                    F.when(status == "ok", F.col("route_hops")).cast("int").alias("hops"))


def route_travel_time(requests: DataFrame, stations: DataFrame, buckets: DataFrame, lo=None, hi=None) -> DataFrame:
    """Minutes along each request's route from station mean speeds over ``[lo, hi)``.

    ``lo`` and ``hi`` are instants (or None for no bound). A station on the
    route without a counted bucket, or with a zero sum, makes the request's
    minutes null.
    """
    from loopstat.functions.timecols import to_instant
    b = buckets
    if lo is not None:
        b = b.where(F.col("startdate") >= F.lit(to_instant(lo, "UTC")))
    if hi is not None:
        b = b.where(F.col("enddate") < F.lit(to_instant(hi, "UTC")))
    speeds = b.groupBy("stationid").agg(F.sum("total_speed").alias("_s"), F.sum("total_volume").alias("_v"))
    speeds = speeds.select("stationid", F.when((F.col("_s") != 0) & (F.col("_v") != 0),
                                               F.col("_s") / F.col("_v")).alias("speed"))
    route = station_route(requests, stations).select("request_id", "stationid")
    lengths = stations.select("stationid", "length")
    j = route.join(speeds, "stationid", "left").join(lengths, "stationid", "left")
    minutes = F.when(F.col("length").isNull(), F.lit(0.0)).otherwise(F.col("length") / F.col("speed") * 60.0)
    g = j.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("stations"),
        F.count_if(F.col("speed").isNull()).alias("_missing"),
        F.sum(minutes).alias("_minutes"))
    return g.select("request_id", "stations", F.when(F.col("_missing") == 0, F.col("_minutes")).alias("minutes"))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes ``v`` of any ordered type with ``label``, the smallest node that undirected ``edges`` (``a, b``) connect them to.

    Label propagation with root hooking and pointer jumping: each round,
    every edge offers its smaller label both to the other node and to the
    node that node's label points at (merging whole label trees at
    once), then every node takes the label of its label. Labels only fall
    and always name a node of the same piece, so the loop stops when a
    round changes nothing.
    """
    edges = materialize(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(nodes.select("v", F.col("v").alias("label")))
    while True:
        la = labels.select(F.col("v").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("v").alias("b"), F.col("label").alias("lb"))
        e = edges.join(la, "a").join(lb, "b").where(F.col("la") < F.col("lb"))
        offers = e.select(F.col("lb").alias("v"), F.col("la").alias("offer")).unionByName(
            e.select(F.col("b").alias("v"), F.col("la").alias("offer")))
        best = offers.groupBy("v").agg(F.min("offer").alias("offer"))
        m = labels.join(best, "v", "left").select("v", F.least("label", F.coalesce("offer", "label")).alias("label"))
        jumped = m.alias("x").join(m.alias("y"), F.col("x.label") == F.col("y.v"), "left").select(
            F.col("x.v").alias("v"),
            F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.alias("n").join(labels.alias("o"), "v").where(F.col("n.label") != F.col("o.label"))
        labels = jumped
        if changed.isEmpty():
            return labels


def chain_components(stations: DataFrame) -> DataFrame:
    """Connected pieces of the undirected link graph, labelled by their smallest station id."""
    ids = stations.select("stationid")
    half = []
    for link in LINKS:
        e = stations.select(F.col("stationid").alias("a"), F.col(link).alias("b")).where(F.col("b") != 0)
        half.append(e.join(ids.withColumnRenamed("stationid", "b"), "b", "left_semi"))
    labels = connected_labels(ids.withColumnRenamed("stationid", "v"), half[0].unionByName(half[1]))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("v").alias("stationid"), F.col("label").alias("component"),
                                              "component_size")


def link_consistency_check(stations: DataFrame) -> DataFrame:
    """Broken, one-sided and circular links, one row per station and issue."""
    s = stations.select("stationid", "upstream", "downstream")
    ids = s.select(F.col("stationid").alias("x"), F.col("upstream").alias("x_up"), F.col("downstream").alias("x_down"))
    issues = []
    for link, back, side in (("downstream", "x_up", "one_sided_downstream"), ("upstream", "x_down", "one_sided_upstream")):
        j = s.where(F.col(link) != 0).join(ids, F.col(link) == F.col("x"), "left")
        issues.append(j.where(F.col("x").isNull()).select("stationid", F.lit(f"dangling_{link}").alias("issue")))
        issues.append(j.where(F.col("x").isNotNull() & (F.col(back) != F.col("stationid"))).select(
            "stationid", F.lit(side).alias("issue")))
    cyc = cycle_stations(stations).select("stationid", F.lit("on_cycle").alias("issue"))
    out = cyc
    for i in issues:
        out = out.unionByName(i)
    return out
