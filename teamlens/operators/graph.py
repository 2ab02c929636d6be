"""Connected clusters of teams linked by memberships answering other teams' events.

Components are found by label propagation: every node starts with its own id
as label, each round takes the least label among itself and its neighbours
and then the label of that label (pointer jumping), until no label changes.
The least id of a component is a fixed point that spreads to every member,
and pointer jumping keeps the number of rounds near the logarithm of the
component's diameter.  Each round's labels are checkpointed to the cluster's
checkpoint folder, so lineage stays short and a lost executor only costs the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, computing it once (cached while written)."""
    cached = df.persist()
    written = cached.checkpoint()
    cached.unpersist()
    return written


class NoConvergence(RuntimeError):
    """Labels still changed after the safety limit of rounds."""


def team_links(
    stg_teams: DataFrame,
    stg_memberships: DataFrame,
    stg_events: DataFrame,
    stg_rsvps: DataFrame,
) -> DataFrame:
    """Undirected links ``(src, dst)``, both directions, between distinct staged teams.

    A link joins the team of an RSVP's membership and the team hosting its
    event.  RSVPs are reduced to distinct ``(event_id, membership_id)`` pairs
    before the joins.
    """
    nodes = stg_teams.select(F.col("team_id").alias("node")).distinct()
    pairs = stg_rsvps.select("event_id", "membership_id").distinct()
    member_team = stg_memberships.select("membership_id", F.col("team_id").alias("src")).distinct()
    host_team = stg_events.select("event_id", F.col("team_id").alias("dst")).distinct()
    links = (
        pairs.join(member_team, "membership_id")
        .join(host_team, "event_id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
        .join(nodes.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi")
    )
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(node, component)``: the least node id reachable from each node.

    ``nodes`` has one column ``node``; ``links`` has ``src`` and ``dst`` in
    both directions.  The links are materialized once; each round then reads
    them and the previous round's labels only.  The session needs a
    checkpoint folder.
    """
    links = _materialize(links.select("src", "dst"))
    labels = _materialize(nodes.select("node", F.col("node").alias("label")).distinct())
    for _ in range(max_rounds):
        neighbour = (
            links.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("neighbour_label"))
        )
        stepped = labels.join(neighbour, "node", "left").select(
            "node",
            F.col("label").alias("previous"),
            F.least("label", F.coalesce("neighbour_label", "label")).alias("label"),
        ).persist()
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        jumped = _materialize(
            stepped.join(hop, "label").select(
                "node", "previous", F.least("label", "label_of_label").alias("label")
            )
        )
        stepped.unpersist()
        changed = jumped.where(F.col("label") != F.col("previous")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise NoConvergence(f"labels still changing after {max_rounds} rounds")


def cross_team_components(
    stg_teams: DataFrame,
    stg_memberships: DataFrame,
    stg_events: DataFrame,
    stg_rsvps: DataFrame,
) -> DataFrame:
    """Per staged team: its cluster's least team id and the cluster's number of teams."""
    nodes = stg_teams.select(F.col("team_id").alias("node")).distinct()
    links = team_links(stg_teams, stg_memberships, stg_events, stg_rsvps)
    components = connected_components(nodes, links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("team_id"), F.col("component").alias("component_id"), "component_size"
    )
