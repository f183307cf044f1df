"""Road-network searches against plain BFS, and feed parsing and merging."""

import datetime as dt
import uuid
from collections import deque

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from roadcam.operators import network as N
from roadcam.sources.tables import load_tables


def _bfs(adj, start):
    dist = {start: 0}
    todo = deque([start])
    while todo:
        x = todo.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    return dist


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_and_hops_match_bfs(spark, folder):
    t = load_tables(spark, data_dir(folder))
    hw = [r[0] for r in t.highways.select("highway_num").collect()]
    exits = {(r[0], r[1]) for r in t.exits.select("highway_num", "exit_num").collect()}
    adj = {}
    for h1, x1, h2, x2 in t.interchanges.collect():
        if (h1, x1) in exits and (h2, x2) in exits and h1 in hw and h2 in hw and h1 != h2:
            adj.setdefault(h1, set()).add(h2)
            adj.setdefault(h2, set()).add(h1)
    comps = {r[0]: (r[1], r[2]) for r in N.highway_network_components(t.highways, t.exits, t.interchanges).collect()}
    hops = {(r[0], r[1]): r[2] for r in N.highway_hop_distance(t.highways, t.exits, t.interchanges).collect()}
    want_hops = {}
    for h in hw:
        dist = _bfs(adj, h)
        assert comps[h] == (min(dist), len(dist))
        want_hops.update({(h, o): d for o, d in dist.items() if o != h})
    assert hops == want_hops


def test_reachable_exits_match_bfs(spark):
    t = load_tables(spark, data_dir("odd"))
    rows = t.exits.select("highway_num", "exit_num", "is_exit_open").collect()
    state = {(r[0], r[1]): r[2] for r in rows}
    adj = {}
    for h1, x1, h2, x2 in t.interchanges.collect():
        if state.get((h1, x1)) is True and state.get((h2, x2)) is True and h1 != h2:
            adj.setdefault(h1, set()).add(h2)
            adj.setdefault(h2, set()).add(h1)
    start = min(state)
    starts = spark.createDataFrame([start], "start_highway bigint, start_exit bigint")
    got = {(r.highway_num, r.exit_num): r.interchanges_used for r in N.reachable_exits(t.exits, t.interchanges, starts).collect()}
    dist = _bfs(adj, start[0])
    want = {(h, x): dist[h] for (h, x) in state if h in dist}
    assert got == want
