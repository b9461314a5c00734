"""Read and write zone boundaries as GeoJSON FeatureCollection files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, struct, to_json, when
from pyspark.sql.types import ArrayType

from kerbflow.functions.geometry import WGS84_EPSG, parse_polygon
from kerbflow.schemas import TEXT, ZONE_FEATURES, ZONE_PROPERTIES, columns

# Keep the geometry as a string because Polygon and MultiPolygon have different nesting depths.
FEATURE_COLLECTION = columns(
    features=ArrayType(columns(properties=ZONE_PROPERTIES, geometry=TEXT))
)


def read_zones(spark: SparkSession, path: str, epsg: int = WGS84_EPSG) -> DataFrame:
    """Read the FeatureCollection at `path` as one row per zone feature, indexed in file order.

    Missing properties are null. A file that is not a FeatureCollection fails the job.
    """
    reader = spark.read.schema(FEATURE_COLLECTION).options(
        multiLine=True, mode="FAILFAST"
    )
    features = reader.json(path).selectExpr(
        "posexplode(features) AS (feature_idx, feature)"
    )
    return features.selectExpr(
        "feature_idx",
        "feature.properties.*",
        f"{int(epsg)} AS epsg",
        "feature.geometry",
    ).to(ZONE_FEATURES)


def write_zones(features: DataFrame, output_dir: str) -> None:
    """Write the WGS84 features to a new directory as one ordered FeatureCollection.

    Null properties are omitted and coordinates are copied verbatim. GeoJSON requires a single
    file, so one task writes it, one feature at a time.
    """
    zones = features.filter(col("epsg") == WGS84_EPSG)
    is_first = col("feature_idx") == zones.select(F.min("feature_idx")).scalar()
    line = format_string(
        '%s{"type":"Feature","properties":%s,"geometry":%s}',
        when(is_first, "").otherwise(","),
        to_json(struct(*ZONE_PROPERTIES.names), {"ignoreNullFields": "true"}),
        when(parse_polygon("geometry").isNotNull(), col("geometry")).otherwise("null"),
    )
    header_footer = features.sparkSession.sql(
        """VALUES (0, 0L, '{"type":"FeatureCollection","features":['), (2, 0L, ']}')"""
    )
    lines = zones.select(
        lit(1).alias("section"), "feature_idx", line.alias("line")
    ).union(header_footer)
    ordered = lines.repartition(1).sortWithinPartitions("section", "feature_idx")
    ordered.select("line").write.text(output_dir)
