"""Community detection on a weighted, undirected graph using local modularity optimization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    first,
    lit,
    row_number,
    struct,
    when,
)

from fareflow.operators.dedup import keep_first
from fareflow.operators.graphs import symmetrize_edges, connected_components
from fareflow.scratch import Scratch

# Gains below this are floating-point noise.
GAIN_TOLERANCE = 1e-12


def refine_communities(
    edges: DataFrame, initial_membership: DataFrame, min_gain: float = 5e-4
) -> DataFrame:
    """Refine the membership (``node``, ``community``) of a graph (``src``, ``dst``, ``weight``).

    Modularity never decreases. In the result, every community is connected and labelled by its
    smallest node, merging two communities cannot increase modularity, and moving a single node
    cannot increase it by more than ``min_gain``. The graph must have no self-loops.
    """
    with Scratch(edges.sparkSession) as scratch:
        symmetric_edges = scratch.materialize(symmetrize_edges(edges))
        total_weight = symmetric_edges.agg(F.sum("weight")).first()[0] or 1
        membership, is_connected = (
            _split_disconnected(symmetric_edges, initial_membership),
            True,
        )
        while True:
            moves = _select_best_moves(
                _build_candidate_moves(
                    _sum_community_weights(symmetric_edges, membership), total_weight
                ),
                min_gain,
            )
            updated = scratch.materialize(
                _apply_moves(membership, _select_compatible_moves(moves))
            )
            if not updated.filter("moved").isEmpty():
                membership, is_connected = updated, False
            elif is_connected:
                return membership
            else:
                membership, is_connected = (
                    _split_disconnected(symmetric_edges, membership),
                    True,
                )


def _with_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Add the ``source`` and ``target`` community of each edge."""
    membership = membership.select("node", "community")
    return edges.join(membership.toDF("src", "source"), "src").join(
        membership.toDF("dst", "target"), "dst"
    )


def _split_disconnected(edges: DataFrame, membership: DataFrame) -> DataFrame:
    internal_edges = _with_communities(edges, membership).filter(
        col("source").eqNullSafe(col("target"))
    )
    components = connected_components(membership.select("node"), internal_edges)
    return components.withColumnRenamed("component", "community")


def _sum_community_weights(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Sum the edge ``weight`` between each node and each adjacent community."""
    grouped = _with_communities(edges, membership).groupBy("src", "source", "target")
    return grouped.agg(F.sum("weight").alias("weight"))


def _build_candidate_moves(
    community_weights: DataFrame, total_weight: float
) -> DataFrame:
    """Compute the modularity gain terms for moving each node to each other adjacent community.

    All terms are normalized by ``total_weight``. Non-adjacent communities are omitted because a
    node's best community always contains one of its neighbours.
    """
    is_internal = col("source") == col("target")
    volumes = community_weights.groupBy("source").agg(F.sum("weight") / total_weight)
    node_window = Window.partitionBy("src")
    weight = col("weight")
    normalized_weights = {
        "tie": weight / total_weight,
        "degree": F.sum(weight).over(node_window) / total_weight,
        "home_tie": F.sum(when(is_internal, weight).otherwise(0)).over(node_window)
        / total_weight,
    }
    return (
        community_weights.withColumns(normalized_weights)
        .filter(~is_internal)
        .join(volumes.toDF("source", "source_volume"), "source")
        .join(volumes.toDF("target", "target_volume"), "target")
    )


def _select_best_moves(candidates: DataFrame, min_gain: float) -> DataFrame:
    """Select the best ``source`` to ``target`` move per ``mover``, if its gain is large enough.

    A null ``mover`` represents a whole community merging into a larger one. It is scored as a
    single supernode with no remaining edges to its source community.
    """
    pair_cols = ["source", "source_volume", "target", "target_volume"]
    is_merge = col("mover").isNull()
    volume = when(is_merge, col("source_volume")).otherwise(col("degree"))
    weight_delta = col("tie") - when(is_merge, 0).otherwise(col("home_tie"))
    expected_delta = volume * (col("target_volume") - col("source_volume") + volume)
    is_target_larger = struct("source_volume", "source") < struct(
        "target_volume", "target"
    )
    gain = col("gain")
    moves = (
        candidates.withColumnRenamed("src", "mover")
        .groupingSets([[*pair_cols, "mover"], pair_cols], *pair_cols, "mover")
        .agg(*[F.sum(name).alias(name) for name in ("tie", "home_tie", "degree")])
        .withColumns({"volume": volume, "gain": 2 * (weight_delta - expected_delta)})
        .filter(
            when(is_merge, is_target_larger & (gain > GAIN_TOLERANCE)).otherwise(
                gain > min_gain
            )
        )
    )
    return keep_first(moves, ["source", "mover"], gain.desc(), "target")


def _select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Select moves that are guaranteed to increase modularity when applied together.

    The highest-gain move is always included. Each community acts only as a source or only as a
    target, as determined by its best move, and a community that merges into another takes part in
    no other move. Moves then interfere only by shifting volume out of, or into, the same
    community, so each must still have a positive gain after all higher-ranked moves there.
    """
    endpoints = explode(create_map(lit(True), "source", lit(False), "target"))
    gain_window = Window.partitionBy("community").orderBy(
        desc("gain"), "source", "target", "mover"
    )
    is_same_direction = col("gives") == first("gives").over(gain_window)
    is_merge = col("mover").isNull()
    has_merge_conflict = col("gives") & (is_merge | first(is_merge).over(gain_window))
    is_allowed = (row_number().over(gain_window) == 1) | (
        is_same_direction & ~has_merge_conflict
    )
    preceding_volume = F.sum(when(col("allowed"), col("volume"))).over(
        gain_window
    ) - col("volume")
    return (
        moves.select("*", endpoints.alias("gives", "community"))
        .withColumn("allowed", is_allowed)
        .withColumn("harm", 2 * col("volume") * preceding_volume)
        .groupBy("source", "target", "mover")
        .agg(
            (
                bool_and("allowed") & (F.max("gain") - F.sum("harm") > GAIN_TOLERANCE)
            ).alias("safe")
        )
        .filter("safe")
    )


def _apply_moves(membership: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the updated membership with a ``moved`` flag. Each node matches at most one move."""
    applies_to_node = col("mover").isNull() | (col("mover") == col("node"))
    return membership.join(
        moves, (col("community") == col("source")) & applies_to_node, "left"
    ).select(
        "node",
        coalesce("target", "community").alias("community"),
        col("target").isNotNull().alias("moved"),
    )
