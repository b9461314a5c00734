"""Stationary distribution of a damped random walk on a weighted graph (PageRank)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kerbflow.operators.checkpoints import materialize_with_metrics, broadcast_if_small

_STEPS_PER_CHECKPOINT = 8
_TOLERANCE = 1e-10


def compute_stationary_distribution(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float
) -> DataFrame:
    """Return each `node` with its `weight_out` and stationary probability `share` (summing to 1).

    `edges_df` has one row per `source` and `target`, with a positive integer `weight`, and should
    be cheap to read repeatedly. With probability `damping`, a step follows an edge chosen by
    weight. Otherwise, or if the node has no outgoing edges, it teleports to a random node.

    Teleports are uniform in both cases, so the shares are proportional to the solution of
    `visits = jumps + damping * inflow(visits)`. Setting `jumps` to the current teleport mass per
    node keeps the total stable, which greatly reduces the number of iterations.
    """
    out_weights_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("weight_out")
    )
    weighted_nodes_df = nodes_df.join(out_weights_df, "node", "left").fillna(
        0, ["weight_out"]
    )
    metric_exprs = {
        "total": F.sum("visits"),
        "change": expr("sum(abs(visits - before)) / sum(visits)"),
        "jumps": expr(f"avg(visits * if(weight_out > 0, {1 - damping}D, 1))"),
    }
    initial_df = weighted_nodes_df.selectExpr("*", "1D AS visits", "0D AS before")
    current_df, metrics = materialize_with_metrics(initial_df, **metric_exprs)
    transitions_df = broadcast_if_small(
        edges_df.join(
            current_df.withColumnRenamed("node", "source"), "source"
        ).selectExpr(
            "source AS node",
            "target",
            f"{float(damping)}D * weight / weight_out AS chance",
        )
    )

    while (metrics["change"] or 0) > _TOLERANCE:
        teleport_df = current_df.select("node", lit(metrics["jumps"]).alias("visits"))
        visits_df = current_df.select("node", "visits")
        for _ in range(_STEPS_PER_CHECKPOINT):
            inflow_df = visits_df.join(transitions_df, "node").selectExpr(
                "target", "visits * chance"
            )
            visits_df = (
                teleport_df.union(inflow_df)
                .groupBy("node")
                .agg(F.sum("visits").alias("visits"))
            )
        previous_df = current_df.selectExpr("node", "weight_out", "visits AS before")
        current_df, metrics = materialize_with_metrics(
            previous_df.join(visits_df, "node"), **metric_exprs
        )
    share = col("visits") / (metrics["total"] or 1)
    return current_df.select("node", "weight_out", share.alias("share"))
