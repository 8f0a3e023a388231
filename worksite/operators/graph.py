"""Iterative graph algorithms over the subproject dependency edges.

Each algorithm is a loop of DataFrame joins that only carries the rows that
changed in the previous round (semi-naive evaluation), so a round costs what
the frontier costs, and the number of rounds is the longest chain, not the
number of subprojects.  The state is written every round to the shared
storage folder and read back, which cuts the lineage, lets a lost executor
recompute only the last round, and gives the optimizer real sizes (a
checkpoint would carry the join estimates forward, and they compound from
round to round).
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksite.session import new_run_dir
from worksite.sources.store import Scratch

_scratch: dict[int, str] = {}
_counter = itertools.count()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in this process's scratch folder under
    the shared storage root and return it read back."""
    spark = df.sparkSession
    key = id(spark)
    if key not in _scratch:
        _scratch[key] = new_run_dir(spark, "iterations")
    path = f"{_scratch[key]}/step-{next(_counter):06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _thins_out(step: int) -> bool:
    """Whether a loop should store anew what later steps still need: in steps
    2, 4, 8 and so on, so that few steps read rows which are done."""
    return step > 1 and step & (step - 1) == 0


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (node, ancestor, min_hops) reachable over edges (dependant ->
    prerequisite).  Breadth-first: a pair is first found at its shortest
    distance, so later rounds only keep pairs not yet known.

    A node that found nothing new is done, and so is an edge that no new pair
    leads to.  Both are left out of later rounds, or long chains of a few nodes
    would have all pairs compared again in every round."""
    e = edges.select(F.col("dependant_id").alias("via"),
                     F.col("prerequisite_id").alias("ancestor_id")).distinct()
    e = _cut(e)
    frontier = _cut(e.select(F.col("via").alias("subproject_id"), "ancestor_id",
                             F.lit(1).cast("bigint").alias("min_hops")))
    rounds = [frontier]
    known = frontier.select("subproject_id", "ancestor_id")
    for hops in itertools.count(2):
        step = (frontier.select("subproject_id", F.col("ancestor_id").alias("via"))
                .join(e, "via").select("subproject_id", "ancestor_id").distinct())
        frontier = _cut(step.join(known, ["subproject_id", "ancestor_id"], "left_anti")
                        .withColumn("min_hops", F.lit(hops).cast("bigint")))
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(frontier)
        known = known.unionByName(frontier.select("subproject_id", "ancestor_id"))
        if _thins_out(hops):
            known = _cut(known.join(frontier.select("subproject_id").distinct(), "subproject_id", "left_semi"))
            e = _cut(e.join(frontier.select(F.col("ancestor_id").alias("via")).distinct(), "via", "left_semi"))


def trim_acyclic(edges: DataFrame) -> DataFrame:
    """Drop, repeatedly, edges touching a node with no incoming or no
    outgoing edge: such nodes lie on no cycle.  What is left is the cyclic
    cores plus paths between them, usually a small part of the graph."""
    cur = _cut(edges.select("dependant_id", "prerequisite_id").distinct())
    n = cur.count()
    while True:
        has_out = cur.select(F.col("dependant_id").alias("node")).distinct()
        has_in = cur.select(F.col("prerequisite_id").alias("node")).distinct()
        keep = has_out.join(has_in, "node")
        nxt = (cur.join(keep.withColumnRenamed("node", "dependant_id"), "dependant_id", "left_semi")
               .join(keep.withColumnRenamed("node", "prerequisite_id"), "prerequisite_id",
                     "left_semi"))
        nxt = _cut(nxt)
        m = nxt.count()
        if m == n:
            return nxt
        cur, n = nxt, m


def strongly_connected(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle with their component: (subproject_id,
    cycle_group = smallest id of the strongly connected component,
    group_size).  Self edges count as cycles of one."""
    e = edges.select("dependant_id", "prerequisite_id").distinct()
    self_loops = e.filter(F.col("dependant_id") == F.col("prerequisite_id")).select(
        F.col("dependant_id").alias("subproject_id"))
    core = trim_acyclic(e.filter(F.col("dependant_id") != F.col("prerequisite_id")))
    closure = transitive_closure(core)
    fwd = closure.select("subproject_id", F.col("ancestor_id").alias("other"))
    back = closure.select(F.col("ancestor_id").alias("subproject_id"),
                          F.col("subproject_id").alias("other"))
    mutual = fwd.join(back, ["subproject_id", "other"])  # includes (v, v) for v on a cycle
    on_cycle = mutual.select("subproject_id").unionByName(self_loops).distinct()
    members = (mutual.unionByName(on_cycle.select("subproject_id",
                                                  F.col("subproject_id").alias("other")))
               .distinct())
    return members.groupBy("subproject_id").agg(
        F.min("other").alias("cycle_group"), F.count(F.lit(1)).alias("group_size"))


def smallest_reachable(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``, where component is
    the smallest node that edges lead to in either direction.

    Large-star and small-star steps alternate: every node's larger
    neighbours, then its smaller ones, are tied to the smallest of its
    neighbourhood.  Stars stay stars, and long paths halve, so the steps
    follow the logarithm of the longest path.
    """
    scratch = scratch or Scratch(edges.sparkSession, "components")

    def tied(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        if larger:
            links = links.filter(F.col("b") > F.col("a"))
            return links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))))

    def all_stars(links: DataFrame) -> bool:
        """Whether every node has one smaller neighbour at most, and none if
        it has larger ones."""
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
        return (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
                .filter("smaller > 1 or (smaller = 1 and larger = 1)").isEmpty())

    stored = scratch.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored.filter("a != b")
    while not all_stars(links):
        links = scratch.keep(tied(tied(links, True), False).filter("a != b").distinct())
    centres = links.select("b").unionByName(stored.filter("a = b").select("b"))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(centres.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(subproject_id, component_id = smallest id in its undirected
    component) for every node touching an edge."""
    found = smallest_reachable(edges.select(F.col("dependant_id").alias("a"),
                                            F.col("prerequisite_id").alias("b")))
    return found.select(F.col("node").alias("subproject_id"), F.col("component").alias("component_id"))


def latest_after(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest ``value`` of each node that is at least its own ``least``
    and at least value + length of every node before it.

    nodes: subproject_id, least, length (whole numbers); edges: distinct
    (prerequisite_id, dependant_id) between nodes, no self entries.  A node is
    settled once all nodes before it are, so rounds follow the longest chain,
    and a round writes only the nodes it reaches.  Settled nodes and the edges
    to them are left out of later rounds.  Nodes on a cycle, or after one, are
    never settled and get no row.
    """
    e = _cut(edges)
    awaited = e.groupBy(F.col("dependant_id").alias("subproject_id")).agg(F.count(F.lit(1)).alias("awaited"))
    state = _cut(nodes.select("subproject_id", F.col("least").cast("long"), F.col("length").cast("long"))
                 .join(awaited, "subproject_id", "left"))
    waiting = state.filter(F.col("awaited").isNotNull())
    settled = state.filter(F.col("awaited").isNull()).select(
        "subproject_id", "least", "length", F.col("least").alias("value"))
    rounds, partly, stored = [settled], None, 1
    for step in itertools.count(1):
        if settled.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        if _thins_out(step):
            done = reduce(DataFrame.unionByName, rounds[stored:]).select("subproject_id")
            waiting, stored = _cut(waiting.join(done, "subproject_id", "left_anti")), len(rounds)
            e = _cut(e.join(waiting.select(F.col("subproject_id").alias("dependant_id")), "dependant_id", "left_semi"))
        reached = (settled.select(F.col("subproject_id").alias("prerequisite_id"), (F.col("value") + F.col("length")).alias("after"))
                   .join(e, "prerequisite_id")
                   .select(F.col("dependant_id").alias("subproject_id"), F.lit(1).cast("long").alias("done"), "after"))
        if partly is not None:
            reached = reached.unionByName(partly)
        reached = _cut(reached.groupBy("subproject_id").agg(F.sum("done").alias("done"), F.max("after").alias("after"))
                       .join(waiting, "subproject_id"))
        partly = reached.filter("done < awaited").select("subproject_id", "done", "after")
        settled = reached.filter("done = awaited").select(
            "subproject_id", "least", "length", F.greatest("least", "after").alias("value"))
        rounds.append(settled)


def peel_schedule(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Forward schedule of nodes (subproject_id, start, end): each starts at
    its old start or when its last prerequisite ends, whichever is later, and
    keeps its duration.  See :func:`latest_after` for edges and cycles."""
    found = latest_after(nodes.select("subproject_id", F.unix_date("start").alias("least"),
                                      F.datediff("end", "start").alias("length")), edges)
    start = F.date_from_unix_date(F.col("value").cast("int"))
    return found.select("subproject_id", start.alias("new_start"),
                        F.date_add(start, F.col("length").cast("int")).alias("new_end"),
                        (F.col("value") - F.col("least")).alias("shift_days"))


def greatest_upstream(amounts: DataFrame, edges: DataFrame) -> DataFrame:
    """For each node after one of ``amounts(subproject_id, amount)``, the
    greatest amount among all nodes that it waits for, directly or through
    chains; its own counts where a cycle leads back to it.  Only nodes whose
    amount grew pass it on, so pairs of nodes are never listed."""
    e = _cut(edges.select(F.col("prerequisite_id").alias("subproject_id"), "dependant_id").distinct())
    grown = amounts.select("subproject_id", "amount")
    received = _cut(grown.limit(0))
    while True:
        passed = (grown.join(e, "subproject_id").groupBy(F.col("dependant_id").alias("subproject_id"))
                  .agg(F.max("amount").alias("amount")))
        known = received.withColumnRenamed("amount", "known")
        grown = _cut(passed.join(known, "subproject_id", "left").filter("known is null or amount > known").drop("known"))
        if grown.isEmpty():
            return received
        received = _cut(received.unionByName(grown).groupBy("subproject_id").agg(F.max("amount").alias("amount")))
