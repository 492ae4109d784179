"""Algorithms on a bipartite graph given as *links*: an edge list of distinct (``node``, ``member``) rows.

Nodes are connected through shared members. The algorithms traverse from nodes to members and back,
so a member with a million nodes costs a million rows rather than a row per node pair. Each iteration is
checkpointed to shared scratch storage until the next one replaces it, and every algorithm runs to
convergence. The input links should be cheap to read.
"""

import math
from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.sources.scratch import ScratchTables, materialize, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    Null members create no edges. Adjacent nodes are contracted until no edges remain. Each iteration
    shrinks the graph by a constant factor, so even a long path converges in O(log n) iterations.
    """
    hubs = (
        links.dropna(subset=["member"])
        .groupBy("member")
        .agg(F.min("node").alias("hub"))
    )
    with ScratchTables() as scratch:
        edges = scratch.store(
            "edges",
            _distinct_edges(join_skewed(links, hubs, ["member"]), "node", "hub"),
        )
        leader_maps = []
        while not edges.isEmpty():
            leader_maps.append(
                scratch.store(
                    f"leaders {len(leader_maps)}",
                    _elect_leaders(edges, seed=len(leader_maps)),
                )
            )
            for endpoint in ("a", "b"):
                edges = join_skewed(
                    edges,
                    leader_maps[-1].toDF(endpoint, f"leader_{endpoint}"),
                    [endpoint],
                )
            edges = scratch.store(
                "edges", _distinct_edges(edges, "leader_a", "leader_b")
            )

        *earlier_maps, labels = [
            links.select("node", F.col("node").alias("leader")).distinct(),
            *leader_maps,
        ]
        for leader_map in reversed(earlier_maps):
            resolved = join_skewed(
                leader_map, labels.toDF("leader", "final"), ["leader"], "left"
            )
            labels = resolved.select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
        labels = materialize(labels, "labels")
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return join_skewed(labels, component_ids, ["leader"]).drop("leader")


def hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its ``distance``, one hop per shared member.

    Runs a breadth-first search. Each iteration traverses the frontier's members and drops their links,
    so the table shrinks as the search progresses.
    """
    spark = links.sparkSession
    path = scratch_path(links.sparkSession, "rings")
    shared_members = links.groupBy("member").count().filter(F.col("count") > 1)
    unvisited = join_skewed(
        links.select("node", "member"), shared_members, ["member"], "left_semi"
    )
    frontier = sources
    with ScratchTables() as scratch:
        for distance in count():
            frontier = frontier.select("node", F.lit(distance).alias("distance"))
            frontier.write.parquet(f"{path}/{distance}")
            frontier = spark.read.schema(frontier.schema).parquet(f"{path}/{distance}")
            if frontier.isEmpty():
                return (
                    spark.read.schema(frontier.schema)
                    .option("recursiveFileLookup", True)
                    .parquet(path)
                )
            visited = join_skewed(unvisited, frontier, ["node"], "left_semi").select(
                "member", F.lit(True).alias("crossed")
            )
            flagged = scratch.store(
                "links", join_skewed(unvisited, visited.distinct(), ["member"], "left")
            )
            frontier = (
                flagged.filter("crossed")
                .select("node")
                .subtract(frontier.select("node"))
            )
            unvisited = flagged.filter(F.isnull("crossed")).drop("crossed")


def bipartite_core(links: DataFrame, min_members: int, min_nodes: int) -> DataFrame:
    """Return the links of the maximal subgraph with node degree >= ``min_members`` and member degree >= ``min_nodes``.

    Degrees are computed once, then decremented using only the links of the vertices just pruned from the other side.
    """
    has_min_degree = {
        "node": F.col("count") >= min_members,
        "member": F.col("count") >= min_nodes,
    }
    degrees: dict[str, DataFrame] = {}

    def filter_by_degree(df: DataFrame, side: str) -> DataFrame:
        return join_skewed(
            df, degrees[side].filter(has_min_degree[side]), [side], "left_semi"
        )

    with ScratchTables() as scratch:
        degrees["member"] = scratch.store("member", links.groupBy("member").count())
        links = scratch.store("links", filter_by_degree(links, "member"))
        degrees["node"] = scratch.store("node", links.groupBy("node").count())
        for side, other_side in cycle((("node", "member"), ("member", "node"))):
            pruned = degrees[side].filter(~has_min_degree[side])
            if pruned.isEmpty():
                return materialize(
                    filter_by_degree(filter_by_degree(links, "node"), "member"), "core"
                )
            deltas = join_skewed(links, pruned, [side], "left_semi").select(
                other_side, F.lit(-1).alias("count")
            )
            updated = union_by_name(
                [degrees[other_side].filter(has_min_degree[other_side]), deltas]
            ).groupBy(other_side)
            updated = updated.agg(
                F.sum("count").alias("count"), (F.max("count") > 0).alias("was_strong")
            )
            degrees[other_side] = scratch.store(
                other_side, updated.filter("was_strong").drop("was_strong")
            )


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, scaled to a mean of 1, with relative error within ``tolerance``.

    The random walk follows links in proportion to their ``weight``, or restarts at a random node. A
    node-to-node transition takes two steps, so the scores solve ``score = restart + damping**2 * inflow``.
    Every score is within ``tolerance`` once no residual exceeds ``tolerance * restart``. The walk
    is reversible, which allows Polyak momentum and saves about two thirds of the iterations.
    """
    two_step_damping = damping**2
    restart = 1 - two_step_damping
    step_size = 4 / (1 + math.sqrt(restart)) ** 2
    momentum = ((1 - math.sqrt(restart)) / (1 + math.sqrt(restart))) ** 2

    transitions = links
    for side in ("node", "member"):
        transitions = join_skewed(
            transitions,
            links.groupBy(side).agg(F.sum("weight").alias(f"{side}_weight")),
            [side],
        )
    transitions = materialize(transitions, "moves")

    def propagate(source_scores: DataFrame, source: str, target: str) -> DataFrame:
        contribution = F.col("score") * F.col("weight") / F.col(f"{source}_weight")
        return (
            join_skewed(transitions, source_scores, [source])
            .groupBy(target)
            .agg(F.sum(contribution).alias("score"))
        )

    scores = transitions.select(
        "node", F.lit(1.0).alias("score"), F.lit(0.0).alias("velocity")
    ).distinct()
    with ScratchTables() as scratch:
        while True:
            inflow = propagate(
                propagate(scores, "node", "member"), "member", "node"
            ).toDF("node", "inflow")
            residual = restart + two_step_damping * F.col("inflow") - F.col("score")
            state = scratch.store(
                "scores", scores.join(inflow, "node").withColumn("miss", residual)
            )
            if state.filter(F.abs("miss") > tolerance * restart).isEmpty():
                return materialize(
                    state.select(
                        "node", (F.col("score") + F.col("miss")).alias("score")
                    ),
                    "scores",
                )
            velocity = step_size * F.col("miss") + momentum * F.col("velocity")
            scores = state.select(
                "node",
                (F.col("score") + velocity).alias("score"),
                velocity.alias("velocity"),
            )


def _distinct_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: its min-hash neighbour or that neighbour's own, whichever hashes lower."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    neighbours = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "pick")
    )
    candidates = neighbours.groupBy("node").agg(
        F.min_by("pick", hash_node("pick")).alias("pick")
    )
    leader = F.when(
        hash_node("pick") <= hash_node("second_pick"), F.col("pick")
    ).otherwise(F.col("second_pick"))
    return join_skewed(
        candidates, candidates.toDF("pick", "second_pick"), ["pick"]
    ).select("node", leader.alias("leader"))
