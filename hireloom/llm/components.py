"""Connected components of a graph of integer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.tables import salted_join
from hireloom.support.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable id.

    Each iteration runs a small-star step (Kiveris et al., 2014), which connects a node's smaller
    neighbours to the minimum among them, followed by pointer jumping to that node's own minimum
    neighbour. It converges when every component is a star. The edge count never grows, and a chain
    of n nodes takes about log n iterations.
    """
    high = F.greatest(*edge_list.columns)
    low = F.least(*edge_list.columns)
    edges = materialize(
        edge_list.filter(high != low)
        .select(high.alias("high"), low.alias("low"))
        .distinct()
    )
    while True:
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        node_stats = materialize(
            endpoints.groupBy("node").agg(
                F.min("low").alias("least"), F.count("*").alias("count")
            )
        )
        parents = node_stats.select("node", "least")
        if node_stats.filter("least < node AND count > 1").isEmpty():
            return parents.toDF("node", "component")
        new_high = F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(
            F.col("low")
        )
        star_edges = salted_join(
            edges.toDF("node", "low"), parents, "node", ["low"], node_stats
        )
        star_edges = star_edges.select(new_high, "least").toDF("high", "node")
        jump_edges = salted_join(star_edges, parents, "node", ["high"], node_stats)
        edges = materialize(
            jump_edges.select("high", F.col("least").alias("low")).distinct()
        )
