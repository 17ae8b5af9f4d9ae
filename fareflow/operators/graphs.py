"""Graph algorithms as iterative joins and aggregations over an edge table (``src``, ``dst``).

Intermediate results are materialized to keep query plans short and limit recomputation after
executor loss to one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from fareflow.operators.combine import summarize_groups, join_null_safe, union_all
from fareflow.scratch import Scratch, materialize

CHECKPOINT_INTERVAL = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over ``edges``."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *other_cols)


def connected_components(
    nodes: DataFrame, edges: DataFrame, output_scratch: Scratch | None = None
) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest ``node`` reachable over undirected edges.

    Edges are rewired until every component is a star centred on its smallest node, which takes a
    logarithmic number of iterations even for long chains (Kiveris et al., "Connected Components
    in MapReduce and Beyond", SoCC 2014). The result is stored in ``output_scratch``, if given.
    """
    with Scratch(nodes.sparkSession) as scratch:
        current_edges = scratch.materialize(_canonicalize_edges(edges))
        while not _is_star_forest(current_edges):
            current_edges = scratch.materialize(_small_star(_large_star(current_edges)))
        components = current_edges.select(
            col("src").alias("node"), col("dst").alias("component")
        )
        labelled = nodes.join(components, "node", "left")
        materialize_fn = output_scratch.materialize if output_scratch else materialize
        return materialize_fn(
            labelled.withColumn("component", coalesce("component", "node"))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    endpoints = greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = summarize_groups(
        edges, ["src"], F.min(least("src", "dst")).alias("lowest")
    )
    return edges.join(min_neighbours, "src")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(symmetrize_edges(edges)).filter(
        col("dst") > col("src")
    )
    return larger_neighbours.select(col("dst").alias("src"), col("lowest").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = when(col("dst") == col("lowest"), col("src")).otherwise(col("dst"))
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(
            new_src.alias("src"), col("lowest").alias("dst")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = symmetrize_edges(edges).groupBy("src")
    is_unconverged = (F.min("dst") < col("src")) & (count("*") > 1)
    return (
        edges_by_node.agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node``; ``weight`` must be positive.

    Dangling nodes distribute their score evenly to all nodes through a virtual hub, the null node.
    The hub's only other effect is a common scale factor, which the final normalization removes.
    Iteration stops when the L1 error of the scores is provably below ``tolerance``.
    """
    with Scratch(edges.sparkSession) as scratch:
        transitions = scratch.materialize(_compute_transition_probabilities(edges))
        scores = transitions.select("node").distinct().withColumn("score", lit(1.0))
        score = col("score")
        is_real_node = col("node").isNotNull()
        incoming_score = F.sum(score * col("share"))
        previous_score = F.max(when(col("node").eqNullSafe(col("dst")), score))
        while True:
            for _ in range(CHECKPOINT_INTERVAL):
                scores = (
                    join_null_safe(transitions, scores, ["node"])
                    .groupBy("dst")
                    .agg(
                        (1 - damping + damping * incoming_score).alias("score"),
                        previous_score.alias("last"),
                    )
                    .withColumnRenamed("dst", "node")
                )
            scores = scratch.materialize(scores)
            sums = scores.agg(
                F.sum(when(is_real_node, score)), F.sum(F.abs(score - col("last")))
            )
            total, residual = sums.first()
            if (
                total is None
                or 2 * residual * damping / (1 - damping) <= tolerance * total
            ):
                normalized = (score / total).alias("score")
                return materialize(
                    scores.filter(is_real_node).select("node", normalized)
                )


def _compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the ``node`` to ``dst`` probability (``share``), adding zero-weight self-loops."""
    outgoing = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    nodes = symmetrize_edges(edges).select("src").distinct()
    hub = lit(None)
    transition_dfs = [
        edges.join(outgoing, "src").select(
            "src", "dst", col("weight") / col("outgoing")
        ),
        nodes.join(outgoing, "src", "anti").select("src", hub, lit(1.0)),
        nodes.select(hub, "src", lit(1 / max(nodes.count(), 1))),
        nodes.union(nodes.select(hub).distinct()).select("src", "src", lit(0.0)),
    ]
    return union_all(df.toDF("node", "dst", "share") for df in transition_dfs)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` for every reachable pair of distinct nodes.

    ``legs`` is the minimum hop count among paths of that length. ``edges`` must have one row per
    pair and no negative ``length``. Each iteration extends only the paths that the previous one
    improved, until none improve.
    """
    with Scratch(edges.sparkSession) as scratch:
        paths = scratch.materialize(
            edges.filter(col("src") != col("dst"))
            .select("src", "dst", "length")
            .withColumn("legs", lit(1))
        )
        hops = paths.drop("legs").toDF("via", "dst", "hop")
        num_legs = 1
        while not (frontier := paths.filter(col("legs") == num_legs)).isEmpty():
            num_legs += 1
            extended_paths = (
                frontier.withColumnRenamed("dst", "via")
                .join(hops, "via")
                .filter(col("src") != col("dst"))
                .select("src", "dst", col("length") + col("hop"), lit(num_legs))
            )
            previous_length = F.min(when(col("legs") < num_legs, col("length")))
            min_legs = when(
                F.min("length") == previous_length, F.min("legs")
            ).otherwise(num_legs)
            paths_by_pair = paths.union(extended_paths).groupBy("src", "dst")
            paths = scratch.materialize(
                paths_by_pair.agg(
                    F.min("length").alias("length"), min_legs.alias("legs")
                )
            )
        return materialize(paths)
