"""Point-in-polygon as an equi-join on grid cells.

Uses ray casting: a point is inside a ring if an eastward ray crosses the ring an odd number of
times. For each cell, the index precomputes the crossings with all edges entirely east of the cell.
A point is then tested only against the few edges that overlap its own cell, and against none if
the cell is entirely inside a zone, however detailed the boundaries are.

The index has one row per cell, so the join never duplicates or merges points, needs no
aggregation afterwards and also works on streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count_if, expr, sort_array

from kerbflow.functions.geometry import WGS84_EPSG, parse_polygon
from kerbflow.functions.values import evaluate_once
from kerbflow.operators.checkpoints import broadcast_if_small
from kerbflow.settings import CITY_BBOX, Box

# Gives cells of about 110 m at city scale, so most fall entirely inside one neighbourhood.
CELLS_ACROSS = 128

_RING_COLUMNS = ("feature_idx", "qname", "qnr", "part_idx", "ring_idx")

# Cross product: positive if the point is west of northward edge `e`, zero if collinear with it.
_SIDE = "((e.x2 - e.x1) * (lat - e.y1) - (e.y2 - e.y1) * (lon - e.x1))"

# Crossing count for ring `r`, or null if the point is on it. `east_y` marks where the ring passes
# from this cell's edges to those further east; whether that part crosses the ray depends on `lat`.
_CROSSINGS = f"""aggregate(r.edges, r.settled, (n, e) -> n + if(e.east_y > lat, 1, 0) + CASE
    WHEN lat < e.y1 OR lat > e.y2 THEN 0
    WHEN {_SIDE} > 0 THEN if(lat < e.y2, 1, 0)
    WHEN {_SIDE} < 0 OR lon < least(e.x1, e.x2) OR lon > greatest(e.x1, e.x2) THEN 0
END)"""

# The rings that contain the point (`inside` is true) or pass through it (`inside` is null).
_HITS = f"""filter(
    transform(rings, r -> struct(r.ring AS ring, {_CROSSINGS} % 2 = 1 AS inside)),
    hit -> coalesce(hit.inside, true))"""

# Rings are sorted by descending `feature_idx`, so take the first matching exterior ring.
_FIRST_CONTAINING_ZONE = """get(filter(hits, hit -> hit.ring.ring_idx = 0 AND NOT exists(hits, other ->
    other.ring.feature_idx = hit.ring.feature_idx AND (other.inside IS NULL
        OR other.ring.part_idx = hit.ring.part_idx AND other.ring.ring_idx > 0))), 0).ring"""

# True if the cell's highest-index feature covers it entirely, so its points need no edge tests.
_IS_COVERED = """forall(rings, r -> r.ring.feature_idx < rings[0].ring.feature_idx
    OR r.ring.ring_idx = 0 AND size(r.edges) = 0)"""


def city_zones(features: DataFrame) -> DataFrame:
    """Return the WGS84 features with their geometry parsed into a `polygon` column."""
    return features.filter(col("epsg") == WGS84_EPSG).withColumn(
        "polygon", parse_polygon("geometry")
    )


@dataclass(frozen=True)
class Grid:
    """A uniform grid over `box`, surrounded by a border of unbounded overflow cells.

    Every position maps to a cell, so results do not depend on the grid, and the grid size caps a
    zone's cell count regardless of its extent. Lookups are only fast for points inside `box`.
    """

    box: Box = CITY_BBOX
    cells_across: int = CELLS_ACROSS

    def column(self, lon: str) -> str:
        return self._cell(lon, self.box.min_lon, self.box.max_lon)

    def row(self, lat: str) -> str:
        return self._cell(lat, self.box.min_lat, self.box.max_lat)

    def _cell(self, degrees: str, low: float, high: float) -> str:
        scaled = f"({degrees} - {float(low)}D) * {self.cells_across / (high - low)}D"
        return f"int(floor(least(greatest({scaled}, -1D), {self.cells_across}D)))"


@dataclass(frozen=True)
class ZoneIndex:
    """A grid-based spatial index of zones. Build it once and reuse it across point sets."""

    cells: DataFrame
    grid: Grid

    @classmethod
    def of_features(cls, features: DataFrame, grid: Grid = Grid()) -> "ZoneIndex":
        """Build an index of the city's zones from the boundary features."""
        # Every later step groups within a grid row, so this is the only shuffle.
        parallelism = features.sparkSession.sparkContext.defaultParallelism
        edges = _edges_by_cell(city_zones(features), grid)
        edges_by_row = edges.repartition(min(parallelism, grid.cells_across), "cell_y")
        return cls(broadcast_if_small(_rings_by_cell(edges_by_row)), grid)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the `feature_idx`, `qname` and `qnr` of each point's zone, or nulls if it has none.

        Containment is strict: boundaries and holes count as outside. Where zones overlap, the one
        with the highest `feature_idx` takes precedence.
        """
        with_cell = points.selectExpr(
            "*",
            f"{self.grid.column('lon')} AS cell_x",
            f"{self.grid.row('lat')} AS cell_y",
        )
        zone_sql = f"if(rings IS NULL, covering, transform(array({_HITS}), hits -> {_FIRST_CONTAINING_ZONE})[0])"
        joined = with_cell.join(self.cells, ["cell_x", "cell_y"], "left")
        with_zone = joined.select(*points.columns, expr(zone_sql).alias("zone"))
        return with_zone.select(*points.columns, evaluate_once(col("zone"))).drop(
            "part_idx", "ring_idx"
        )


def _edges_by_cell(zones: DataFrame, grid: Grid) -> DataFrame:
    """Orient each edge northwards and emit one row per cell that its bounding box overlaps."""
    rings = zones.selectExpr(
        "*", "posexplode_outer(polygon) AS (part_idx, part)"
    ).selectExpr(*_RING_COLUMNS[:-1], "posexplode(part) AS (ring_idx, vertices)")
    next_vertex = "get(vertices, (i + 1) % size(vertices))"
    endpoints = rings.selectExpr(
        f"struct({', '.join(_RING_COLUMNS)}) AS ring",
        f"""explode(transform(vertices, (v, i) ->
            if(v[1] <= {next_vertex}[1], array(v, {next_vertex}), array({next_vertex}, v)))) AS ends""",
    )
    edges = endpoints.selectExpr(
        "ring",
        "ends[0][0] AS x1",
        "ends[0][1] AS y1",
        "ends[1][0] AS x2",
        "ends[1][1] AS y2",
    ).selectExpr(
        "*",
        *(f"{grid.column(x)} AS cell_{x}" for x in ("x1", "x2")),
        *(f"{grid.row(y)} AS cell_{y}" for y in ("y1", "y2")),
    )
    return (
        edges.selectExpr("*", "explode(sequence(cell_y1, cell_y2)) AS cell_y")
        .selectExpr("*", "explode(sequence(cell_x1, cell_x2)) AS cell_x")
        .selectExpr(
            "ring",
            "cell_y",
            "cell_x",
            "cell_y2 > cell_y AND cell_x = least(cell_x1, cell_x2) AS leaves_north",
            """struct(x1, y1, x2, y2, CASE
                WHEN cell_y1 = cell_y AND cell_x1 > cell_x THEN y1
                WHEN cell_y2 = cell_y AND cell_x2 > cell_x THEN y2
            END AS east_y) AS edge""",
        )
    )


def _rings_by_cell(edges: DataFrame) -> DataFrame:
    """Collect the rings for each cell with an east-to-west scanline over each grid row.

    The scan counts the edges that exit the row northwards. An odd count means it is inside the
    ring, so the cells up to the next boundary cell belong to the ring as well. The result is exact
    because only integer comparisons are used.
    """
    window = "OVER (PARTITION BY cell_y, ring ORDER BY cell_x DESC)"
    boundary_cells = (
        edges.groupBy("cell_y", "ring", "cell_x")
        .agg(
            collect_list("edge").alias("edges"),
            count_if("leaves_north").alias("leaving"),
        )
        .selectExpr(
            "*",
            f"sum(leaving) {window} AS passed",
            f"lead(cell_x) {window} AS next_border",
        )
        .withColumnRenamed("cell_x", "border")
    )
    entries = boundary_cells.selectExpr(
        "*",
        "explode(sequence(if(passed % 2 = 1, next_border + 1, border), border)) AS cell_x",
    ).selectExpr(
        "cell_y",
        "cell_x",
        """struct(ring,
            int(if(cell_x = border, passed - leaving, passed) % 2) AS settled,
            if(cell_x = border, edges, array()) AS edges) AS entry""",
    )
    rings = sort_array(collect_list("entry"), asc=False)
    cells = entries.groupBy("cell_x", "cell_y").agg(rings.alias("rings"))
    return cells.selectExpr("*", f"{_IS_COVERED} AS is_covered").selectExpr(
        "cell_x",
        "cell_y",
        "if(is_covered, rings[0].ring, NULL) AS covering",
        "if(is_covered, NULL, rings) AS rings",
    )
