"""Detection of contiguous areas with a high density of available vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.operators.components import label_components
from kerbflow.operators.filters import filter_enabled

# Cells per degree of (longitude, latitude). A cell is about 74 m by 54 m in the city.
CELLS_PER_DEGREE = (1024, 2048)


def find_parking_hotspots(
    vehicle_log: DataFrame,
    density_factor: int = 3,
    cells_per_degree: tuple[int, int] = CELLS_PER_DEGREE,
) -> DataFrame:
    """Cluster adjacent cells with at least `density_factor` times the mean sighting count.

    The mean is over non-empty cells. Each hotspot is identified by its minimum (cell_x, cell_y)
    and located at the centroid of its sightings.
    """
    cell_stats = (
        filter_enabled(vehicle_log)
        .groupBy(
            expr(f"floor(lon * {cells_per_degree[0]}) AS cell_x"),
            expr(f"floor(lat * {cells_per_degree[1]}) AS cell_y"),
        )
        .agg(
            count("*").alias("sightings"),
            F.sum("lat").alias("lats"),
            F.sum("lon").alias("lons"),
        )
    )
    cells, metrics = materialize_with_metrics(
        cell_stats, cells=count("*"), sightings=F.sum("sightings")
    )
    total_sightings = metrics["sightings"] or 0
    dense_cells = cells.filter(
        col("sightings") * metrics["cells"] >= density_factor * total_sightings
    )

    # Edges are undirected, so only four of the eight neighbours need to be checked.
    neighbours = dense_cells.selectExpr(
        "*", "stack(4, 1, -1, 1, 0, 1, 1, 0, 1) AS (east, north)"
    )
    edges = neighbours.selectExpr(
        "cell_x", "cell_y", "cell_x + east AS to_x", "cell_y + north AS to_y"
    ).join(
        dense_cells.selectExpr("cell_x AS to_x", "cell_y AS to_y"),
        ["to_x", "to_y"],
        "left_semi",
    )
    hotspots = (
        label_components(dense_cells, edges)
        .groupBy("component")
        .agg(
            expr("min(struct(cell_x, cell_y)) AS least_cell"),
            expr("count(*) AS cells"),
            expr("sum(sightings) AS sightings"),
            expr("sum(lats) / sum(sightings) AS lat"),
            expr("sum(lons) / sum(sightings) AS lon"),
        )
    )
    return hotspots.select("least_cell.*", "cells", "sightings", "lat", "lon")
