"""The land-border graph of the country metadata: connected components and hop
distance to the nearest hotspot.

Both are iterative joins over an edge table. Each round is one job: its result is
written as a table in the session's checkpoint folder (so rounds never recompute their
predecessors, and a lost executor costs at most one round), and the rows that changed
are counted while writing, which is the convergence test. Both run until nothing changes,
which always happens: labels only shrink, and every search round reaches new nodes.
"""

import uuid
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from riskfeeds import workspace


def border_edges(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) from country records with comma-joined ``borders``. Nodes are the
    listed codes and every code named in borders; edges are undirected, stored in both
    directions, without repeats."""
    named = records.select(
        F.col("country_code").alias("src"),
        F.explode(F.split(F.col("borders"), ",")).alias("dst"),
    ).filter(F.col("src").isNotNull() & (F.col("dst") != ""))
    edges = named.unionByName(named.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    nodes = (
        records.select(F.col("country_code").alias("node"))
        .filter(F.col("node").isNotNull())
        .unionByName(edges.select(F.col("src").alias("node")))
        .distinct()
    )
    return nodes, edges


def written_round(df: DataFrame, progress=None):
    """Writes a result as a Parquet table in the checkpoint folder and reads it back, so
    later rounds read it instead of recomputing the graph's inputs and every earlier
    round. A written table also starts a fresh plan: ``checkpoint()`` keeps the plan's
    constraints, which grow with every round of these self-referencing updates.

    The table grows with the input, so joins sort and merge it: broadcasts would gather it in
    the driver, once for every join of every round.

    With ``progress`` (a boolean column), also returns how many rows satisfy it,
    counted while writing, so a round needs no separate job to test convergence."""
    folder = workspace.new_folder(df.sparkSession, "graph_round")
    observed = None
    if progress is not None:
        observed = Observation(f"graph_progress_{uuid.uuid4().hex}")
        df = df.observe(observed, F.count_if(progress).alias("n"))
    df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder).hint("merge")
    if observed is None:
        return table
    return table, observed.get["n"]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component_id, component_size): component_id is the smallest node of the
    component (for text, in binary order). ``edges`` (src, dst) has every edge in both directions.

    Each round hooks every node to the smallest label offered to it, then jumps: a node
    takes the label of the node its label names. Across each edge, the source's label
    is offered to the destination and to the destination's label node, so whole label
    trees merge at their roots instead of one border hop at a time. Labels are always
    nodes of the same component and never grow; at the fixed point every edge joins
    equal labels and the component's smallest node labels itself, so all nodes carry
    it. Jumping halves label chains, so a long border chain needs about log2(length)
    rounds instead of one round per hop.
    """
    nodes, edges = written_round(nodes), written_round(edges)
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        src_labels = labels.select(F.col("node").alias("src"), F.col("label").alias("src_label"))
        dst_labels = labels.select(F.col("node").alias("dst"), F.col("label").alias("dst_label"))
        across = edges.join(src_labels, "src").join(dst_labels, "dst").filter(
            F.col("src_label") < F.col("dst_label")
        )
        offered = across.select(
            F.explode(F.array("dst", "dst_label")).alias("node"), F.col("src_label").alias("offer")
        )
        hooked = labels.join(offered.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("hook"), F.col("label").alias("old")
        )
        pointer = hooked.select(F.col("node").alias("hook"), F.col("hook").alias("jump"))
        jumped = hooked.join(pointer, "hook", "left").select(
            "node", F.least("hook", F.coalesce("jump", "hook")).alias("label"), "old"
        )
        jumped, changed = written_round(jumped, F.col("label") != F.col("old"))
        labels = jumped.select("node", "label")
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component_id"), "component_size"
    )


def hops_to_hotspots(nodes: DataFrame, edges: DataFrame, hotspots: DataFrame) -> DataFrame:
    """(country_code, hops, nearest_hotspot): fewest border crossings to a hotspot node,
    and the smallest hotspot code at that distance; NULL when none is reachable.

    Multi-source breadth-first search: round k reaches the nodes first seen at distance
    k, each taking the smallest nearest-hotspot code among its neighbours at distance
    k - 1, which is the smallest hotspot at distance k.
    """
    nodes, edges = written_round(nodes), written_round(edges)
    spots = hotspots.select(F.col("country_code").alias("node"))
    frontier = nodes.join(spots, "node", "left_semi").select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("nearest")
    )
    frontier, size = written_round(frontier, F.lit(True))
    seen = frontier
    for round_no in count(1):
        if size == 0:
            break
        reached = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(F.col("dst").alias("node"), "nearest")
            .join(seen.select("node"), "node", "left_anti")
            .groupBy("node")
            .agg(F.min("nearest").alias("nearest"))
            .select("node", F.lit(round_no).alias("hops"), "nearest")
        )
        # The new frontier feeds the emptiness test, the visited set and the next round;
        # the visited set is materialised every few rounds.
        reached, size = written_round(reached, F.lit(True))
        seen = seen.unionByName(reached)
        if round_no % 4 == 0:
            seen = written_round(seen)
        frontier = reached
    return nodes.join(seen, "node", "left").select(
        F.col("node").alias("country_code"), F.col("hops").cast("int").alias("hops"),
        F.col("nearest").alias("nearest_hotspot"),
    )
