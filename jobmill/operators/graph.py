"""Iterative join-based graph algorithms for paths, cycles and connected components of any size.

Each pointer-jumping iteration quadruples the distance a pointer spans, so the number of iterations is
logarithmic in the length of the longest path. Each iteration is checkpointed, which keeps query plans short
and limits recomputation after executor loss to one iteration. A checkpoint is deleted once the next is written.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from jobmill.operators.keyed import skew_join
from jobmill.staging import Scratch

# All hops in an iteration join the same staged table, so Spark reuses its shuffle.
_HOPS_PER_PASS = 3


class _IterationCheckpointer:
    """Checkpoints successive DataFrames, retaining only the most recent one."""

    def __init__(self) -> None:
        self._current: Scratch | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        previous, self._current = self._current, Scratch(df.sparkSession)
        staged = self._current.stage(df)
        if previous:
            previous.release()
        return staged


def _jump_pointers_until_converged(
    pointers: DataFrame, build_extra_columns: Callable[[], dict[str, Column]]
) -> DataFrame:
    """Advance each ``node``'s ``ahead`` pointer to its target's pointer until no row is ``moving``.

    ``build_extra_columns`` returns the additional columns to update after each hop, including ``moving``.
    They can reference the target's row as the struct ``onward``, which is null at the end of a path.
    """
    hop_updates = {
        "ahead": coalesce("onward.ahead", "ahead"),
        "steps": col("steps") + coalesce("onward.steps", lit(0)),
        **build_extra_columns(),
    }
    checkpointer = _IterationCheckpointer()
    pointers = checkpointer.stage(pointers)
    while True:
        next_hops = pointers.select(
            col("node").alias("ahead"),
            struct(*pointers.drop("node").columns).alias("onward"),
        )
        for _ in range(_HOPS_PER_PASS):
            pointers = (
                skew_join(pointers, next_hops, ["ahead"])
                .withColumns(hop_updates)
                .drop("onward")
            )
        pointers = checkpointer.stage(pointers)
        if pointers.filter("moving").isEmpty():
            return pointers.drop("moving")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point every node of a forest (``node``, ``ahead``, ``steps``) directly at its root, summing the steps."""
    return _jump_pointers_until_converged(
        pointers, lambda: {"moving": col("onward").isNotNull()}
    )


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of every ``node`` that has a ``parent``. The input must be acyclic."""
    pointers = parents.select(
        "node", col("parent").alias("ahead"), lit(0).alias("steps")
    )
    return _compress_paths(pointers).select("node", col("ahead").alias("root"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``root`` and ``depth`` for every ``node`` that has a ``parent``, excluding the roots themselves.

    A path either ends at a node without a parent or enters a cycle, whose minimum node becomes the root.
    First, the minimum reachable node is computed for every node. Only a cycle's minimum node maps to itself,
    so the shortcut edges to those minimums form a forest with the correct roots.
    """

    def update_min_reachable() -> dict[str, Column]:
        has_new_min = col("onward.lowest") < col("lowest")
        return {
            "lowest": least("lowest", "onward.lowest"),
            "to_lowest": when(
                has_new_min, col("steps") + col("onward.to_lowest")
            ).otherwise(col("to_lowest")),
            "moving": has_new_min,
        }

    one_step = lit(1).cast("bigint")
    initial_columns = {
        "ahead": col("parent"),
        "steps": one_step,
        "lowest": col("parent"),
        "to_lowest": one_step,
    }
    min_reachable = _jump_pointers_until_converged(
        parents.withColumns(initial_columns).drop("parent"), update_min_reachable
    )
    shortcuts = min_reachable.filter("lowest != node").selectExpr(
        "node", "lowest AS ahead", "to_lowest AS steps"
    )
    return _compress_paths(shortcuts).selectExpr(
        "node", "ahead AS root", "steps AS depth"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a`` > ``b``, and deduplicate."""
    return (
        edges.filter("a != b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, the component's minimum node.

    The minimum nodes themselves are omitted. Each node is linked to its minimum neighbour, and the resulting
    trees are contracted to their roots. This at least halves the node count every two iterations, and only
    edges between trees carry over.
    """
    contractions = []
    checkpointer = _IterationCheckpointer()
    edges = checkpointer.stage(_canonicalize_edges(edges))
    while not edges.isEmpty():
        min_neighbours = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("ahead"), lit(0).alias("steps")
        )
        roots = _compress_paths(min_neighbours)
        contractions.append(roots)
        for endpoint in ("a", "b"):
            with_roots = skew_join(
                edges, roots.select(col("node").alias(endpoint), "ahead"), [endpoint]
            )
            edges = with_roots.withColumn(endpoint, coalesce("ahead", endpoint)).drop(
                "ahead"
            )
        edges = checkpointer.stage(_canonicalize_edges(edges))
    if not contractions:
        return edges.toDF("node", "component")
    roots = (
        contractions[0]
        if len(contractions) == 1
        else _compress_paths(reduce(DataFrame.union, contractions))
    )
    return roots.select("node", col("ahead").alias("component"))
