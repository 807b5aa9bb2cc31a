"""Connected components of graphs of any shape, and of the client-to-partner-ID graph.

Each round hooks every node to its smallest neighbour, follows those hooks to their
ends by repeated doubling, and shrinks every tree of hooks to one node; the edges left
between different trees form the next, smaller graph. A chain of any length and order
shrinks by a constant factor per round, so rounds grow with the logarithm of the graph,
not with its diameter, and the loop ends only when no edge is left. Every table is
checkpointed to the shared folder, so a lost executor recomputes one step at most.
Lookups by a node that very many rows share (a hub, a giant component) meet one row per
node, so adaptive execution can split them over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingsmith.operators.rollup import salted_join
from pingsmith.session import work_root


def _follow(rows: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``column`` replaced by the node it is hooked to; nodes without a hook stay."""
    targets = hooks.select(F.col("node").alias("_from"), F.col("parent").alias("_to"))
    joined = rows.join(targets, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(*rows.columns)


def _can_move(hooks: DataFrame) -> bool:
    """Whether some node is hooked to a node that is hooked itself."""
    parents = hooks.select(F.col("parent").alias("node")).distinct()
    return not parents.join(hooks, "node", "left_semi").isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest reachable node.

    Edges with a null end are ignored; an edge from a node to itself only names the node.
    """
    work_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = pairs.distinct().checkpoint()
    labels = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    pairs = pairs.where("a != b")
    while not pairs.isEmpty():
        ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        hooks = smallest.where("parent < node").checkpoint()
        while _can_move(hooks):
            hooks = _follow(hooks, "parent", hooks).checkpoint()
        labels = _follow(labels, "component", hooks).checkpoint()
        pairs = _follow(_follow(pairs, "a", hooks), "b", hooks).where("a != b").distinct().checkpoint()
    return labels


def client_components(links: DataFrame) -> DataFrame:
    """(client_id, component) where component is the smallest client ID in its component.

    ``links`` has one row per (client_id, partner_client_id) link. Clients sharing a
    partner ID are tied to the smallest of them, which connects the same clients.
    """
    firsts = links.groupBy("partner_client_id").agg(F.min("client_id").alias("first_client"))
    tied = salted_join(links, firsts, "partner_client_id", F.xxhash64("client_id"))
    found = connected_components(tied, "client_id", "first_client")
    return found.select(F.col("node").alias("client_id"), "component")


def partner_identity_components(id_map: DataFrame) -> DataFrame:
    """Per client: its component (smallest client ID) and the component's client and partner counts."""
    comps = client_components(id_map)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_clients"))
    partners = (
        id_map.select("client_id", "partner_client_id")
        .join(comps, "client_id")
        .groupBy("component")
        .agg(F.count_distinct("partner_client_id").alias("component_partners"))
    )
    counts = sizes.join(partners, "component")
    return salted_join(comps, counts, "component", F.xxhash64("client_id")).select(
        "client_id", "component", "component_clients", "component_partners"
    )
