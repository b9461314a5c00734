"""Explicit schemas for stored tables. Nothing is inferred and columns always resolve by name.

A zone is a neighbourhood: `qname` and `qnr` are its name and number, and `kname` and `knr` are
its district's name and number.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Nesting order: parts, rings, vertices, [x, y].
POLYGON = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by the named nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


# Schema of Spark's `binaryFile` data source.
BINARY_FILES = columns(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)

# Landing area.
DOCUMENTS = columns(doc_id=LONG, fetched_at=TIMESTAMP_NTZ, body=TEXT)
STATION_DOCUMENTS = columns(doc_id=LONG, feed=TEXT, fetched_at=TIMESTAMP_NTZ, body=TEXT)
ZONE_PROPERTIES = columns(qname=TEXT, qnr=LONG, kname=TEXT, knr=LONG)
ZONE_FEATURES = columns(
    columns(feature_idx=LONG), ZONE_PROPERTIES, epsg=INT, geometry=TEXT
)

# Lake.
LEGACY_LOG = columns(
    vehicle_id=TEXT,
    provider_id=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    is_disabled=BOOLEAN,
    is_reserved=BOOLEAN,
    last_updated=TIMESTAMP_NTZ,
)
VEHICLE_LOG = columns(LEGACY_LOG, qname=TEXT, qnr=LONG)
# Hourly rollup of expired sightings: the total count and the count for enabled vehicles.
VEHICLE_HOURS = columns(
    provider_id=TEXT, nearest_hour=TIMESTAMP_NTZ, qnr=LONG, sightings=LONG, enabled=LONG
)
EBIKE_LOG = columns(
    id=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    is_disabled=BOOLEAN,
    is_reserved=BOOLEAN,
    provider_id=TEXT,
    last_updated=TIMESTAMP_NTZ,
)
STATION_STATUS = columns(
    station_id=TEXT,
    is_installed=BOOLEAN,
    is_renting=BOOLEAN,
    is_returning=BOOLEAN,
    number_vehicles_available=INT,
    last_updated=TIMESTAMP_NTZ,
)
STATION_LOC = columns(
    station_id=TEXT,
    name=TEXT,
    provider_id=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    qname=TEXT,
    qnr=LONG,
)
PROVIDERS = columns(provider_id=TEXT, name=TEXT, vehicle_type=TEXT, operator=TEXT)
# In the lake `weather_id` is the condition code. The `temp_fees_like` typo matches existing lakes.
WEATHER_LOG = columns(
    id=LONG,
    temperature=TEXT,
    weather_id=TEXT,
    lat=TEXT,
    lon=TEXT,
    temp_fees_like=TEXT,
    time_request=TIMESTAMP_NTZ,
)
WEATHER_INFO = columns(weather_id=TEXT, description=TEXT, main=TEXT)

# Warehouse. Here `weather_id` is the serial id of an observation and `location_id` a zone number.
FACT = columns(
    provider_id=TEXT,
    nearest_hour=TIMESTAMP_NTZ,
    weather_id=LONG,
    location_id=LONG,
    no_of_vehicles=LONG,
)
DIM_WEATHER = columns(
    weather_id=LONG,
    description=TEXT,
    main=TEXT,
    temperature=DOUBLE,
    temp_feels_like=DOUBLE,
)
DIM_TIME = columns(
    nearest_hour=TIMESTAMP_NTZ,
    weekday=TEXT,
    week=INT,
    hour=INT,
    day=INT,
    month=INT,
    year=INT,
)
DIM_LOCATION = columns(ZONE_PROPERTIES, polygon=POLYGON)
DIM_PROVIDER = columns(provider_id=TEXT, name=TEXT, vehicle_type=TEXT)
