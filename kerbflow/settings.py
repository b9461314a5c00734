"""Business defaults. Every job takes these as parameters, so another city needs no code change."""

from typing import NamedTuple


class Box(NamedTuple):
    """A bounding box in degrees. Bounds are exclusive, so a point on an edge is outside."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Only vehicles and stations inside this area are loaded.
CITY_BBOX = Box(
    47.31460345103779, 47.43742324709611, 8.440539921109622, 8.634235720318037
)

# Free-floating providers to load.
SCOOTER_PROVIDERS = ("glyvo", "larkel-city-escooter", "zippa.example")

# Vehicle types as they appear in the provider list; matching is case- and whitespace-sensitive.
LIGHT_VEHICLE_TYPES = ("E-Scooter", "Bike", "E-Bike", "E-CargoBike")
BIKE_TYPES = ("Bike", "E-Bike", "E-CargoBike")
EBIKE_TYPES = ("E-Bike",)

# Weather condition groups that classify an hour as wet.
WET_CONDITIONS = ("Rain", "Drizzle", "Thunderstorm", "Snow")

# Fixed UTC offsets (no DST) of timestamps in the lake and in the legacy loads without zones.
LAKE_OFFSET_HOURS = 1
LEGACY_OFFSET_HOURS = 2

# A response is late if it arrives more than this many seconds after its poll.
LATE_AFTER_SECONDS = 7200
