"""Reachability in large graphs: the end of each chain of parents, and connected components.

Both work in few rounds over tables of links, each stored before the next
round reads it; no group of nodes is gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.session import Steps


def chain_ends(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``parents (node, parent)`` from every node to a parent that has none itself.

    Returns ``(node, root, steps)`` for the nodes that get there, and ``(node,
    parent)`` for those that run into a cycle. Each round doubles the distance
    looked ahead, so a chain of n links takes about log2(n) rounds. A node that
    is as far from its root as a round looks ahead has ancestors at all smaller
    distances; hence, once a round brings no node to its root, none is left but
    those that run into cycles.
    """
    steps = Steps(parents.sparkSession, "chain-ends")
    inner = parents.select(F.col("node").alias("root"), F.lit(True).alias("_inner"))
    state = steps.store(parents.select("node", F.col("parent").alias("root"), F.lit(1).cast("long").alias("steps"))
                        .join(inner, "root", "left").select("node", "root", "steps", F.col("_inner").isNull().alias("ended")))
    open_before = state.where("not ended").count()
    while open_before:
        ahead = state.select(F.col("node").alias("root"), F.col("root").alias("_root"), F.col("steps").alias("_steps"),
                             F.col("ended").alias("_ended"))
        moved = (state.where("not ended").join(ahead, "root")
                 .select("node", F.col("_root").alias("root"), (F.col("steps") + F.col("_steps")).alias("steps"),
                         F.col("_ended").alias("ended")))
        state = steps.store(state.where("ended").unionByName(moved))
        open_now = state.where("not ended").count()
        if open_now == open_before:
            break
        open_before = open_now
    ended = state.where("ended").select("node", "root", "steps")
    return ended, parents.join(state.where("not ended").select("node"), "node", "left_semi")


def cycle_minima(parents: DataFrame) -> DataFrame:
    """The least node, ``(node)``, of every cycle of ``parents``, where each parent has a parent too.

    Looking ever further ahead, all nodes end up on cycles; once their number
    stops falling, they are exactly the nodes of the cycles. There the least
    node met on the way is the least of the cycle as soon as looking twice as
    far finds no smaller one.
    """
    steps = Steps(parents.sparkSession, "cycles")
    jump = steps.store(parents.select("node", F.col("parent").alias("to")))
    reached = jump.select("to").distinct().count()
    while True:
        jump = steps.store(_twice(jump))
        now = jump.select("to").distinct().count()
        if now == reached:
            break
        reached = now
    on_cycle = jump.select(F.col("to").alias("node")).distinct()
    around = steps.store(parents.join(on_cycle, "node", "left_semi")
                         .select("node", F.col("parent").alias("to"), F.col("node").alias("least"), F.lit(True).alias("fell")))
    while not around.where("fell").isEmpty():
        ahead = around.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("least").alias("_least"))
        around = steps.store(around.join(ahead, "to").select(
            "node", F.col("_to").alias("to"), F.least("least", "_least").alias("least"), (F.col("_least") < F.col("least")).alias("fell")))
    return around.select(F.col("least").alias("node")).distinct()


def _twice(jump: DataFrame) -> DataFrame:
    """Jumps of twice the length."""
    ahead = jump.select(F.col("node").alias("to"), F.col("to").alias("_to"))
    return jump.join(ahead, "to").select("node", F.col("_to").alias("to"))


def roots(parents: DataFrame) -> DataFrame:
    """``(node, root, steps)`` for every node of ``parents (node, parent)``, one row per node.

    The root is the first node on the way that has no parent; a cycle's root is
    its least node, where the way ends. ``steps`` counts the links to it.
    """
    ended, looping = chain_ends(parents)
    if looping.isEmpty():
        return ended
    least = cycle_minima(looping)
    cut, _ = chain_ends(looping.join(least, "node", "left_anti"))
    return ended.unionByName(cut).unionByName(
        least.select("node", F.col("node").alias("root"), F.lit(0).cast("long").alias("steps")))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the least node reachable from each node of ``links (a, b)``.

    Nodes may be of any type with an order. Every round takes the least label
    among the neighbours, then the label's own label, which shortens long paths.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = Steps(links.sparkSession, "links").store(both)
    steps = Steps(links.sparkSession, "labels")
    labels = steps.store(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
                         .select("node", "component", F.lit(True).alias("fell")))
    while not labels.where("fell").isEmpty():
        near = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("_far"))
        found = labels.select("node", "component").join(jump, "component").join(near, "node")
        lower = F.least("component", "_far", "_near")
        labels = steps.store(found.select("node", lower.alias("component"), (lower < F.col("component")).alias("fell")))
    return labels.select("node", "component")
