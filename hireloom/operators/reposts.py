"""Group job links that belong to the same retitled or reposted vacancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.keys import content_digest, seeded_draw
from hireloom.operators.listings import filter_listing_scrapes
from hireloom.support.scratch import materialize, stores_only_result
from hireloom.support.skew import Lookup

SIGNATURE_COLUMNS = ("title", "company", "location")


def _select_representatives(edges: DataFrame, iteration: int) -> Lookup:
    """Map each node to itself or a neighbour, whichever has the lowest hash in this iteration."""
    priorities = (
        F.struct(
            seeded_draw("leader", iteration, endpoint).alias("draw"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    representatives = edges.groupBy("node").agg(
        F.min(F.least(*priorities))["name"].alias("leader"),
        F.count("*").alias("degree"),
    )
    return Lookup(representatives, "node", "degree")


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    """Map both endpoints to their representatives, then drop self-loops and duplicate edges.

    Each pass maps one endpoint and swaps the columns, so two passes cover both.
    """
    for _ in range(2):
        edges = representatives.join(edges).select(
            F.col("other").alias("node"), F.col("leader").alias("other")
        )
    return edges.filter(F.col("node") != F.col("other")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected (``node``, ``other``) edge list with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into
    representatives and shrinks the graph by a constant factor, so a chain of n nodes takes about
    log n progressively smaller iterations. Every iteration is materialized, and the labels are
    then propagated back through them in reverse order.
    """
    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    edges = materialize(symmetric_edges.distinct())
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_select_representatives(edges, len(mappings)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop().table.select("node", F.col("leader").alias("component"))
    for mapping in reversed(mappings):
        representative_labels = (
            mapping.table.groupBy("leader")
            .count()
            .join(labels.withColumnRenamed("node", "leader"), "leader", "left")
        )
        labeled_nodes = Lookup(representative_labels, "leader", "count").join(
            mapping.table
        )
        labels = labeled_nodes.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


@stores_only_result
def repost_groups(records: DataFrame) -> DataFrame:
    """Return each ``job_link`` with its group's smallest link (``group_link``) and ``group_size``.

    Two links are connected when their staged records share a title, company and location,
    ignoring case. Groups are the connected components of that graph. Links with the same signature
    are connected in a star rather than pairwise, so the edge count is linear in the group size.
    """
    is_complete = F.least(*map(F.length, SIGNATURE_COLUMNS)) > 0
    signature = F.when(is_complete, content_digest(*map(F.lower, SIGNATURE_COLUMNS)))
    links = materialize(
        filter_listing_scrapes(records)
        .select(F.col("job_link").alias("node"), signature.alias("signature"))
        .distinct()
    )
    shared_signatures = (
        links.dropna()
        .groupBy("signature")
        .agg(F.min("node").alias("other"), F.count("*").alias("links"))
        .filter(F.col("links") > 1)
    )
    components = connected_components(
        Lookup(shared_signatures, "signature", "links").join(links)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_link"), F.count("*").alias("group_size")
    )
    grouped_links = Lookup(groups, "component", "group_size").join(components)
    return (
        links.select("node")
        .distinct()
        .join(grouped_links, "node", "left")
        .select(
            F.col("node").alias("job_link"),
            F.coalesce("group_link", "node").alias("group_link"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
