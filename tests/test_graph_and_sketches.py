"""Border-graph jobs against a plain Python search, and the approximate summaries
against exact counts within their stated error."""

import math
import os
from collections import defaultdict, deque

from pyspark.sql import functions as F

from riskfeeds.operators import graph, sketches
from riskfeeds.plans import conflict, reports
from riskfeeds.sources import tables


def _records(spark, rows):
    return spark.createDataFrame(rows, "country_code STRING, borders STRING")


def _adjacency(rows):
    adj = defaultdict(set)
    for code, borders in rows:
        adj[code]
        for b in filter(None, borders.split(",")):
            adj[code].add(b)
            adj[b].add(code)
    return adj


ROWS = [("AAA", "BBB,CCC"), ("BBB", ""), ("DDD", "EEE"), ("FFF", ""), ("CCC", "ZZZ"), ("GGG", "EEE,HHH")]


def _python_components(rows):
    adj = _adjacency(rows)
    seen, expected = set(), {}
    for start in sorted(adj):
        if start in seen:
            continue
        comp, todo = set(), [start]
        while todo:
            n = todo.pop()
            if n not in comp:
                comp.add(n)
                todo.extend(adj[n])
        seen |= comp
        for n in comp:
            expected[n] = (min(comp), len(comp))
    return expected


def test_components_match_a_python_search(spark):
    nodes, edges = graph.border_edges(_records(spark, ROWS))
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(nodes, edges).collect()}
    assert got == _python_components(ROWS)


def _scrambled_graph():
    """A 150-node path whose codes jump back and forth in name order, a ring, a star
    and a lone node: labels have to travel far and merge from several sides."""
    order = sorted(range(150), key=lambda i: (i * 61) % 150)
    path = [f"P{i:03d}" for i in order]
    rows = [(a, b) for a, b in zip(path, path[1:])]
    ring = [f"R{i:02d}" for i in (5, 2, 9, 0, 7, 3, 8, 1, 6, 4)]
    rows += [(a, b) for a, b in zip(ring, ring[1:] + ring[:1])]
    rows += [("S00", ",".join(f"S{i:02d}" for i in range(20, 0, -1))), ("LONE", "")]
    return rows


def test_components_on_long_scrambled_chains(spark):
    rows = _scrambled_graph()
    nodes, edges = graph.border_edges(_records(spark, rows))
    got = {r[0]: (r[1], r[2]) for r in graph.connected_components(nodes, edges).collect()}
    assert got == _python_components(rows)


def test_hops_match_a_python_search(spark):
    nodes, edges = graph.border_edges(_records(spark, ROWS))
    hotspots = spark.createDataFrame([("CCC",), ("EEE",), ("QQQ",)], "country_code STRING")
    got = {r[0]: (r[1], r[2]) for r in graph.hops_to_hotspots(nodes, edges, hotspots).collect()}
    adj = _adjacency(ROWS)
    expected = {}
    for node in adj:
        best = None
        dist = {node: 0}
        queue = deque([node])
        while queue:
            n = queue.popleft()
            for m in adj[n]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
        reachable = [(d, h) for h, d in dist.items() if h in {"CCC", "EEE"}]
        best = min(reachable) if reachable else (None, None)
        expected[node] = best
    assert got == expected


def test_border_components_on_landed_metadata(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = reports.border_components(spark, root).collect()
    sizes = defaultdict(int)
    for r in out:
        sizes[r.component_id] += 1
    assert all(r.component_size == sizes[r.component_id] for r in out)
    assert all(r.component_id <= r.country_code for r in out)


def test_distinct_actor_estimates_within_tolerance(spark, data_dir):
    staged = conflict.staged_conflicts(spark, os.path.join(data_dir, "sf0.01"))
    names = staged.select("event_date", F.explode(F.array("actor1_name", "actor2_name")).alias("n")).filter("n IS NOT NULL")
    exact = {r[0]: r[1] for r in names.groupBy("event_date").agg(F.count_distinct("n")).collect()}
    approx = {r[0]: r[1] for r in sketches.distinct_actors_per_day(staged).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.15 * exact[d] for d in exact)


def test_quantiles_are_values_of_the_group_near_their_rank(spark, data_dir):
    staged = conflict.staged_conflicts(spark, os.path.join(data_dir, "sf0.01"))
    values = defaultdict(list)
    for r in staged.filter("goldstein_scale IS NOT NULL").select("event_type", "goldstein_scale").collect():
        values[r[0]].append(r[1])
    for r in sketches.goldstein_quantiles(staged).collect():
        group = sorted(values[r.event_type])
        n = len(group)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_top_hosts_cover_every_heavy_host(spark, data_dir):
    events = tables.gdelt_events(spark, os.path.join(data_dir, "sf0.01"))
    urls = [r[0] for r in events.filter("SOURCEURL IS NOT NULL").select("SOURCEURL").collect()]
    counts = defaultdict(int)
    for u in urls:
        counts[u.split("://", 1)[1].split("/", 1)[0].lower()] += 1
    n = len(urls)
    got = {r.host: r.est_rows for r in sketches.top_hosts(events).collect()}
    assert {h for h, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[h] >= 0.005 * n and abs(c - counts[h]) <= 0.001 * n for h, c in got.items())


BORDERS_SQL = """
WITH good AS (
  SELECT pipeline_date, unnest(json_extract(body, '$[*]')) AS c,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
  FROM payloads WHERE feed = 'countries' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'ARRAY'
), day AS (
  SELECT max(pipeline_date) AS d FROM good
  WHERE json_extract_string(c, '$.cca3') IN (SELECT country_code FROM country_watchlist)
), rows AS (
  SELECT json_extract_string(c, '$.cca3') AS code,
         coalesce(array_to_string(json_extract_string(c, '$.borders[*]'), ','), '') AS borders, pos
  FROM good WHERE pipeline_date = (SELECT d FROM day)
)
SELECT code, arg_max(borders, pos) AS borders FROM rows WHERE code IS NOT NULL GROUP BY code
"""


def test_border_jobs_on_landed_metadata_match_a_python_search(spark, data_dir):
    from tests.compare import duck

    root = os.path.join(data_dir, "sf0.01")
    con = duck(root)
    adj = _adjacency([tuple(r) for r in con.sql(BORDERS_SQL).fetchall()])
    hot = {r[0] for r in con.sql("SELECT country_code FROM country_watchlist WHERE is_hotspot").fetchall()}
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        members, todo = set(), [start]
        while todo:
            n = todo.pop()
            if n not in members:
                members.add(n)
                todo.extend(adj[n])
        for n in members:
            comp[n] = (min(members), len(members))
    got = {r[0]: (r[1], r[2]) for r in reports.border_components(spark, root).collect()}
    assert got == comp
    expected = {}
    for node in adj:
        dist, queue = {node: 0}, deque([node])
        while queue:
            n = queue.popleft()
            for m in adj[n]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
        reach = [(d, h) for h, d in dist.items() if h in hot]
        expected[node] = min(reach) if reach else (None, None)
    got = {r[0]: (r[1], r[2]) for r in reports.hotspot_border_distance(spark, root).collect()}
    assert got == expected


def test_joins_of_written_rounds_gather_nothing_in_the_driver(spark):
    one, other = (graph.written_round(spark.range(n).withColumnRenamed("id", "node")) for n in (9, 5))
    for joined in (one.join(other.groupBy("node").count(), "node"), one.join(other, "node", "left_anti")):
        assert joined.count() in (4, 5)
        joined.collect()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
