"""Distributed graph algorithms that process many graphs at once.

Edges are directed from ``node`` to ``next_node``, and the ``graph_keys`` columns identify each graph. The algorithms
use iterative joins: no graph has to fit in one task, paths may have any length, and every iteration is checkpointed
to the shared directory.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from lanewise.operators.joins import prefilter_by_keys, lookup_join, lookup_join_many
from lanewise.storage.scratch import Checkpoint, checkpoint

# Number of per-iteration checkpoints to compact into one, which keeps query plans small.
_SHORTCUT_STEP = 8
# Pruning repeats while a pass retains at most this fraction of the edges, so the total cost is a few times the first pass.
_PRUNE_THRESHOLD = 0.75


def propagate_min_labels(
    labels: DataFrame,
    edges: DataFrame,
    graph_keys: Sequence[str],
    edge_updates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each node the minimum label that can reach it from the initial ``labels``.

    A label consists of the columns of ``labels`` other than ``graph_keys`` and ``node``, compared lexicographically.
    ``edge_updates`` defines how they change across an edge and must never decrease them. Only the frontier (nodes
    whose label just decreased) propagates, so an iteration shuffles and checkpoints only the rows related to those
    nodes, regardless of graph size. ``edges`` is scanned once per iteration, so it should be cheap to read.
    """
    keys = [*graph_keys, "node"]
    label_columns = [column for column in labels.columns if column not in keys]

    def select_min_labels(df: DataFrame, *tiebreakers: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.min(struct(*label_columns, *tiebreakers)).alias("best"))
            .select(*keys, "best.*")
        )

    frontier = checkpoint(select_min_labels(labels))
    compacted, deltas = [frontier.rows], []
    while frontier.count:
        propagated = lookup_join(
            prefilter_by_keys(edges, frontier, keys), frontier, keys
        ).withColumns(dict(edge_updates or {}))
        messages = checkpoint(
            propagated.select(
                *graph_keys, col("next_node").alias("node"), *label_columns
            )
        )
        if not messages.count:
            break
        current_labels = prefilter_by_keys(
            reduce(DataFrame.unionByName, compacted + deltas), messages, keys
        )
        # Ties keep the current label, since false sorts before true.
        candidates = current_labels.withColumn("fresh", lit(False)).unionByName(
            messages.rows.withColumn("fresh", lit(True))
        )
        frontier = checkpoint(
            select_min_labels(candidates, "fresh").filter("fresh").drop("fresh")
        )
        deltas.append(frontier.rows)
        if len(deltas) == _SHORTCUT_STEP:
            compacted = [
                *compacted,
                checkpoint(
                    select_min_labels(reduce(DataFrame.unionByName, deltas))
                ).rows,
            ]
            deltas = []
    return select_min_labels(reduce(DataFrame.unionByName, compacted + deltas))


def strongly_connected_components(
    edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Return the ``component`` (its minimum node) of every node on a cycle. Some singleton components are included.

    Forward and backward label propagation find each node's minimum ancestor and minimum descendant. Where the two
    are equal, that value is the component ID. Nodes in one component always share both labels, so an edge whose
    endpoints differ is on no cycle. Such edges are dropped along with dead ends, and the search repeats on the rest.
    """
    keys = [*graph_keys, "node"]
    reversed_edge = {
        "node": col("next_node"),
        "next_node": col("node"),
        "forward": lit(False),
    }
    components = [edges.select(*keys, col("node").alias("component")).limit(0)]
    remaining_edges = _prune_dead_ends(edges.select(*keys, "next_node"), graph_keys)
    while remaining_edges.count:
        bidirectional_edges = remaining_edges.rows.withColumn(
            "forward", lit(True)
        ).unionByName(remaining_edges.rows.withColumns(reversed_edge))
        endpoints = bidirectional_edges.select(
            *graph_keys, "forward", explode(array("node", "next_node")).alias("node")
        )
        min_labels = propagate_min_labels(
            endpoints.withColumn("least", col("node")),
            bidirectional_edges,
            [*graph_keys, "forward"],
        )
        node_labels = checkpoint(
            min_labels.groupBy(*keys).agg(
                F.min(when(col("forward"), col("least"))).alias("source"),
                F.min(when(~col("forward"), col("least"))).alias("sink"),
            )
        )
        is_resolved = col("source") == col("sink")
        components.append(
            node_labels.rows.filter(is_resolved).select(
                *keys, col("source").alias("component")
            )
        )
        unresolved_nodes = node_labels.rows.filter(~is_resolved)
        unresolved_edges = lookup_join(
            remaining_edges.rows, node_labels.narrowed(unresolved_nodes), keys
        )
        target_labels = node_labels.narrowed(
            unresolved_nodes.withColumnRenamed("node", "next_node")
        )
        same_label_edges = lookup_join(
            unresolved_edges,
            target_labels,
            [*graph_keys, "next_node", "source", "sink"],
            "left_semi",
        )
        remaining_edges = _prune_dead_ends(
            same_label_edges.select(*keys, "next_node"), graph_keys
        )
    return reduce(DataFrame.unionByName, components)


def _prune_dead_ends(edges: DataFrame, graph_keys: Sequence[str]) -> Checkpoint:
    """Drop edges with an endpoint of zero in-degree or out-degree, since no cycle passes through such a node.

    Nodes are compared by hash. A collision can only retain an edge that could have been pruned.
    """
    endpoint_hashes = {
        "_to": xxhash64(*graph_keys, "next_node"),
        "_from": xxhash64(*graph_keys, "node"),
    }
    endpoint_roles = array(
        *[
            struct(node_hash.alias("end"), lit(role).alias("role"))
            for role, node_hash in enumerate(endpoint_hashes.values())
        ]
    )
    remaining_edges = checkpoint(edges)
    while previous_count := remaining_edges.count:
        nodes = (
            remaining_edges.rows.select(inline(endpoint_roles))
            .groupBy("end")
            .agg((F.min("role") < F.max("role")).alias("both"))
        )
        internal_nodes = checkpoint(nodes.filter("both").select("end"))
        tables = [
            (internal_nodes.narrowed(internal_nodes.rows.toDF(hash_col)), [hash_col])
            for hash_col in endpoint_hashes
        ]
        candidate_edges = remaining_edges.rows.withColumns(endpoint_hashes)
        for table, keys in tables:
            candidate_edges = prefilter_by_keys(candidate_edges, table, keys)
        remaining_edges = checkpoint(
            lookup_join_many(candidate_edges, tables, "left_semi").select(
                *edges.columns
            )
        )
        if remaining_edges.count > previous_count * _PRUNE_THRESHOLD:
            break
    return remaining_edges
