"""Graph walks over record links, as iterated DataFrame joins.

Both algorithms need a logarithmic number of join rounds, whatever the chain
length or component size, and never gather a group into one task:

- `follow_links`: pointer doubling over a functional graph (each node has at
  most one outgoing link). After round i every unfinished node knows the node
  2**i links ahead, so chains of length L finish in about log2(L) rounds.
  Walks that never end are cycles (or lead into one).
- `connected_components`: the alternating large-star / small-star algorithm
  (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
  which labels every node with the smallest node of its component in
  O(log^2 n) rounds. Shared-key links are fed in as stars (each member linked
  to the key's smallest member), never as all pairs.

Each round's result is written as a table under the shared checkpoint folder
and read back, so plans stay short and a lost executor only recomputes one
round. Joins whose one side is unique per key (the next step of a walk, a
star's centre) go through join_to_unique, so a hub holding many rows is split
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.joins import join_to_unique
from casebook.sources.store import RoundTables


def follow_links(links: DataFrame) -> DataFrame:
    """Follow node -> next links to the end.

    `links` has columns node, next (at most one row per node). Returns node,
    end, hops: the node with no outgoing link that the walk reaches and the
    links followed. For a walk that revisits a node, end is the smallest node
    of the cycle it runs into and hops is null.
    """
    rounds_store = RoundTables(links.sparkSession, "follow-links")
    _cut = rounds_store.cut
    linked = links.select("node").withColumnRenamed("node", "_n")
    state = (
        links.join(linked, F.col("next") == F.col("_n"), "left")
        .select(
            "node",
            F.col("next").alias("target"),
            F.lit(1).cast("long").alias("hops"),
            F.col("node").alias("pmin"),
            F.col("_n").isNull().alias("done"),
        )
    )
    state = _cut(state)
    n_links = state.count()
    finished = state.where("done")
    active = state.where(~F.col("done"))
    reach = 1
    while reach <= n_links:
        if active.isEmpty():
            break
        step = state.select(
            F.col("node").alias("_via"), F.col("target").alias("_t"), F.col("hops").alias("_h"),
            F.col("pmin").alias("_pm"), F.col("done").alias("_d"),
        )
        moved = join_to_unique(active, step, "target", "_via").select(
            "node",
            F.col("_t").alias("target"),
            (F.col("hops") + F.col("_h")).alias("hops"),
            F.least("pmin", "_pm").alias("pmin"),
            F.col("_d").alias("done"),
        )
        state = _cut(finished.unionByName(moved))
        finished = state.where("done")
        active = state.where(~F.col("done"))
        reach *= 2
    ends = finished.select("node", F.col("target").alias("end"), "hops")
    if active.isEmpty():
        return ends
    # Unfinished walks have made more than n_links steps: their target lies on
    # a cycle, and that target's own row covers the whole cycle in pmin.
    cycle_min = state.select(F.col("node").alias("_c"), F.col("pmin").alias("_cm"))
    looping = active.join(cycle_min, F.col("target") == F.col("_c")).select(
        "node", F.col("_cm").alias("end"), F.lit(None).cast("long").alias("hops")
    )
    return ends.unionByName(looping)


def _large_star(d: DataFrame) -> DataFrame:
    # Each node's larger neighbours are re-linked to its smallest neighbour (or itself).
    mp = d.groupBy(F.col("child").alias("_u")).agg(F.min("parent").alias("_m"))
    up = join_to_unique(d, mp, "parent", "_u", "left").select(
        "child", F.coalesce("_m", "parent").alias("parent")
    )
    return up.where(F.col("child") != F.col("parent")).distinct()


def _small_star(d: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours are linked to the smallest of them.
    m = d.groupBy(F.col("child").alias("_u")).agg(F.min("parent").alias("_m"))
    joined = join_to_unique(d, m, "child", "_u")
    own = joined.select(F.col("child"), F.col("_m").alias("parent"))
    others = joined.where(F.col("parent") != F.col("_m")).select(
        F.col("parent").alias("child"), F.col("_m").alias("parent")
    )
    return own.unionByName(others).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    nodes: column node. edges: columns a, b (undirected; self-links and
    repeats allowed). Edges whose ends are not both nodes are ignored.
    Returns node, component.
    """
    _cut = RoundTables(nodes.sparkSession, "components").cut
    ends = nodes.select(F.col("node").alias("_e")).distinct()
    e = join_to_unique(join_to_unique(edges, ends, "a", "_e", "left_semi"), ends, "b", "_e", "left_semi").where(
        F.col("a") != F.col("b")
    )
    d = _cut(e.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())
    while True:
        d = _cut(_small_star(_large_star(d)))
        # Converged when the links form stars: every child has a single parent
        # and no parent is itself a child. One aggregate over the nodes checks both.
        roles = d.select(F.col("child").alias("node"), F.lit(1).alias("as_child"), F.lit(0).alias("as_parent")).unionByName(
            d.select(F.col("parent").alias("node"), F.lit(0).alias("as_child"), F.lit(1).alias("as_parent"))
        )
        broken = roles.groupBy("node").agg(
            F.sum("as_child").alias("c"), F.max("as_parent").alias("p")
        ).where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
        if broken.isEmpty():
            break
    roots = d.select(F.col("child").alias("_n"), F.col("parent").alias("_r"))
    return (
        nodes.select("node").distinct()
        .join(roots, F.col("node") == F.col("_n"), "left")
        .select("node", F.coalesce("_r", "node").alias("component"))
    )
