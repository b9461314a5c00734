"""A small test city whose synthetic API responses land as both Parquet rows and raw JSON files."""

import json

from kerbflow import schemas
from kerbflow.cli import main
from kerbflow.sources.landing import RAW_FOLDERS
from tests.samples import hour, poll, ring, weather_response, write_parquet

LOCATION = {"lat": 47.37, "lon": 8.53}
PROVIDERS = [
    {"provider_id": "glyvo", "vehicle_type": "E-Scooter"},
    {"provider_id": "pedal", "vehicle_type": "Bike"},
]
VEHICLE = LOCATION | {"provider_id": "glyvo", "is_disabled": False}
STATION = {"station_id": "s", "provider_id": "pedal"}


class Site:
    """Test environment with a landing zone for feed polls and working directories for CLI commands."""

    def __init__(self, root):
        self.root = root
        self.landed = 0

    @classmethod
    def with_one_poll(cls, root):
        site = cls(root)
        site.import_zone(1)
        site.land("provider_feed", hour(0), poll("providers", PROVIDERS))
        site.land(
            "station_feed",
            hour(0),
            poll("stations", [STATION | LOCATION]),
            "information",
        )
        site.poll(hour(7))
        return site

    def folder(self, name):
        return str(self.root / name)

    def run(self, command, path_options):
        main(
            command.split()
            + [f"--{name}={self.folder(name)}" for name in path_options.split()]
        )

    def land(self, table, time, body, feed=None):
        self.landed += 1
        schema = schemas.STATION_DOCUMENTS if feed else schemas.DOCUMENTS
        row = (self.landed, feed, time, body) if feed else (self.landed, time, body)
        write_parquet(
            self.root / f"landing/{table}.parquet/{self.landed}.parquet", schema, [row]
        )
        raw_path = (
            self.root
            / "landing"
            / (feed or RAW_FOLDERS[table][0])
            / f"{self.landed}.json"
        )
        raw_path.parent.mkdir(exist_ok=True)
        raw_path.write_text(body)

    def import_zone(self, qnr):
        geometry = {"type": "Polygon", "coordinates": [ring(8.5, 47.35, 8.6, 47.4)]}
        properties = {"qname": "Centre", "qnr": qnr}
        zone = {"type": "Feature", "properties": properties, "geometry": geometry}
        collection = {"type": "FeatureCollection", "features": [zone]}
        (self.root / "zones").write_text(json.dumps(collection))
        self.run(f"import-zones {self.folder('zones')}", "landing")

    def poll(self, time):
        vehicles = [VEHICLE | provider for provider in PROVIDERS]
        status = STATION | {"is_renting": True, "num_bikes_available": 4}
        self.land("vehicle_feed", time, poll("bikes", vehicles, time))
        self.land("station_feed", time, poll("stations", [status], time), "status")
        self.land("weather_feed", time, weather_response(time))


def expected_facts_at(time, weather_id):
    return [("glyvo", time, weather_id, 1, 1), ("pedal", time, weather_id, 1, 4)]
