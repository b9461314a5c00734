"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, least

from kerbflow.operators.checkpoints import materialize, materialize_with_metrics
from kerbflow.operators.skew import join_lookup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`node`, `other`) with its component's minimum, as `root`.

    Large-star and small-star steps alternate until every component is a star centred on its
    smallest node (Kiveris et al., 2014). Path lengths halve in each iteration, and neighbours are
    only ever aggregated, so no task holds all edges of a high-degree node.
    """
    while True:
        both_directions = expr("stack(2, node, other, other, node) AS (node, other)")
        edges_df = materialize(
            edges_df.filter("node != other").select(both_directions).distinct()
        )
        min_node = least("node", F.min("other")).alias("root")
        roots_df, metrics = materialize_with_metrics(
            edges_df.groupBy("node").agg(min_node, count("*").alias("degree")),
            unsettled=count_if(expr("root < node AND degree > 1")),
        )
        roots_df = roots_df.drop("degree")
        if not metrics["unsettled"]:
            return roots_df

        larger_neighbours_df = join_lookup(
            edges_df.filter("other > node"), roots_df, ["node"], ["other"]
        )
        large_star_df = larger_neighbours_df.selectExpr(
            "other AS node", "root AS other"
        )
        min_neighbour_df = large_star_df.groupBy("node").agg(
            F.min("other").alias("root")
        )
        smaller_neighbours_df = join_lookup(
            large_star_df, min_neighbour_df, ["node"], ["other"]
        )
        edges_df = smaller_neighbours_df.selectExpr(
            "explode(array(node, other)) AS node", "root AS other"
        )
