"""Traverse chains of directed edges using pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed, union_by_name
from forgelens.sources.scratch import ScratchTables, materialize


def find_chain_roots(
    edges: DataFrame, partition_cols: Sequence[str], source_col: str, target_col: str
) -> DataFrame:
    """Add the ``root`` of each edge's chain and its ``depth``, the number of hops to that root.

    Within each ``partition_cols`` group, a source has one target; a root is a target that is never a source.
    Pointer jumping doubles the distance covered in each iteration, so n hops take log n iterations.
    The shortest unfinished chain always resolves in the next iteration. If none does, all remaining
    chains lead into a cycle and are dropped.
    """
    initial_cols = {"root": F.col(target_col), "depth": F.lit(1), "ended": F.lit(False)}
    state = materialize(edges.withColumns(initial_cols), "chains")
    finished = []
    while True:
        unfinished = state.filter(~F.col("ended"))
        jumps = union_by_name([unfinished, *finished]).select(
            *partition_cols,
            F.struct("root", "depth", "ended").alias("jump"),
            F.col(source_col).alias("root"),
        )
        next_state = join_skewed(
            unfinished, jumps, [*partition_cols, "root"], "left"
        ).select(
            *edges.columns,
            F.coalesce("jump.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("jump.depth", F.lit(0))).alias("depth"),
            F.coalesce("jump.ended", F.lit(True)).alias("ended"),
        )
        state = materialize(next_state, "chains")
        finished.append(state.filter("ended"))
        if not state.agg(F.bool_or("ended") & ~F.bool_and("ended")).first()[0]:
            return union_by_name(finished).drop("ended")


def walk_chains(
    start_nodes: DataFrame,
    edges: DataFrame,
    partition_cols: Sequence[str],
    source_col: str,
    target_col: str,
) -> DataFrame:
    """Expand each distinct row of ``start_nodes`` to one row per visited node (``source_col``), with a 1-based ``step``.

    A chain that enters a cycle ends at the first repeated node, which is flagged with ``is_revisit``.
    Each iteration doubles both the traversed path length and the jump length, so n steps take log n iterations.
    """

    def advance(df: DataFrame, jumps: DataFrame, jump_length: int) -> DataFrame:
        joined_df = join_skewed(df, jumps, [*partition_cols, source_col])
        return joined_df.withColumns(
            {source_col: F.col(target_col), "step": F.col("step") + jump_length}
        ).drop(target_col)

    edges = edges.select(*partition_cols, source_col, target_col)
    with ScratchTables() as tables:
        visited, jumps, jump_length = start_nodes.withColumn("step", F.lit(1)), edges, 1
        while True:
            expanded = visited.union(advance(visited, jumps, jump_length))
            visited = tables.store(
                "walked",
                expanded.groupBy(start_nodes.columns).agg(F.min("step").alias("step")),
            )
            jump_length *= 2
            if visited.filter(F.col("step") == jump_length).isEmpty():
                break
            join_sides = jumps.toDF(*partition_cols, source_col, "_via"), jumps.toDF(
                *partition_cols, "_via", target_col
            )
            jumps = tables.store(
                "jumps",
                join_skewed(*join_sides, [*partition_cols, "_via"]).drop("_via"),
            )
        visited = materialize(visited, "chains")

    chain_keys = [name for name in start_nodes.columns if name != source_col]
    end_nodes = visited.groupBy(chain_keys).agg(
        F.max_by(source_col, "step").alias(source_col), F.max("step").alias("step")
    )
    revisits = advance(end_nodes, edges, 1).withColumn("is_revisit", F.lit(True))
    return visited.withColumn("is_revisit", F.lit(False)).unionByName(revisits)
