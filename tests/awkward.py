"""A small randomized test dataset with frequent edge cases. All data is synthetic."""

import datetime as dt
import json
import random

from kerbflow.settings import CITY_BBOX
from tests.samples import to_epoch_seconds, feature, ring

# The days around New Year 2025 span two ISO years.
_FIRST_HOUR = dt.datetime(2024, 12, 24)
_HOURS = 240
_OFFSET_SECONDS = [0, 300, 300, 300, 300.5, 1799.999999, 1800]

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_IDS = ["a", "A", "a ", "", "12", "d'or", "～", "\U0001f6f4"]
_PROVIDERS = ["glyvo", "zippa.example", "Glyvo", "pedal", "volt", "cars"]
_TYPES = ["E-Scooter", "Bike", "E-Bike", "E-CargoBike", "Bike ", "Car", None]
_FLAGS = [True, False, None]
_WRONG_TYPE_VALUES = [
    None,
    "n/a",
    "7",
    "true",
    "NaN",
    7,
    2.5,
    3.0,
    True,
    [],
    [1],
    {"lat": 47.4},
]
_WEATHER_CODES = ["800", "500", "600", "701", "999", None]
_WEATHER_GROUPS = ["Clear", "Rain", "Snow", "rain", "unknown", None]
_TEMPERATURES = [
    "-0.1",
    "0",
    " 4.99 ",
    "5",
    "-7.25",
    "1e1",
    "12.",
    "NaN",
    "None",
    "",
    "inf",
    None,
]
_MALFORMED_BODIES = [
    None,
    "",
    " \n\t",
    "<html>503</html>",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    "{'a': 1}",
]


class _EdgeCaseGenerator(random.Random):
    def time(self, hour: int) -> dt.datetime:
        return _FIRST_HOUR + dt.timedelta(
            hours=hour, seconds=self.choice(_OFFSET_SECONDS)
        )

    def position(self) -> tuple[float, float]:
        """Return a (lat, lon) point, usually grid-aligned so that many fall on zone boundaries."""
        if self.random() < 0.3:
            return self.uniform(47.374, 47.384), self.uniform(8.499, 8.509)
        return (
            47.375 + self.randrange(-1, 10) / 1024,
            8.5 + self.randrange(-1, 10) / 1024,
        )

    def zone(self) -> tuple:
        return self.choice(
            [("One", 1), ("Two", 2), ("two", 2), ("Lost", 77), ("Unnumbered", None)]
        )

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def spoilt(self, fields: dict):
        sampled_fields = [pair for pair in fields.items() if self.random() < 0.97]
        self.shuffle(sampled_fields)
        record = {
            k: v if self.random() < 0.94 else self.choice(_WRONG_TYPE_VALUES)
            for k, v in sampled_fields
        }
        return record if self.random() < 0.97 else self.choice(_WRONG_TYPE_VALUES)

    def landed(self, responses: list[tuple[dt.datetime, dict]]) -> list[tuple]:
        bodies = []
        for time, response in responses:
            body = json.dumps(self.spoilt(response), indent=self.choice([None, 1]))
            malformed_body = self.choice(
                [body[:-1], body + "}", body + body, self.choice(_MALFORMED_BODIES)]
            )
            bodies.append((time, body if self.random() < 0.92 else malformed_body))
        delays = [-30.5, 60, 60, 7200, 7200.5, 7201, 100_000]
        return [
            (
                doc_id,
                time.replace(microsecond=0) + dt.timedelta(seconds=self.choice(delays)),
                body,
            )
            for doc_id, (time, body) in enumerate(self.repeated(bodies))
        ]

    def polls(
        self, array_key: str, hours, make_record, pages_per_poll: int = 3
    ) -> list[tuple]:
        page_times = [
            time for hour in hours for time in [self.time(hour)] * pages_per_poll
        ]
        payloads = (
            {array_key: [self.spoilt(make_record()) for _ in range(self.randrange(8))]}
            for _ in page_times
        )
        responses = [
            (t, {"last_updated": to_epoch_seconds(t), "data": d})
            for t, d in zip(page_times, payloads)
        ]
        return self.landed(responses)

    def placed(self, id_key: str) -> dict:
        lat, lon = self.mostly(
            self.position(), (CITY_BBOX.min_lat, 8.5), (0, 0), (8.5, 47.38)
        )
        provider_id = self.choice(_PROVIDERS)
        return {
            id_key: self.choice(_IDS),
            "provider_id": provider_id,
            "lat": lat,
            "lon": lon,
        }

    def vehicle(self) -> dict:
        flags = {
            "is_disabled": self.mostly(False, True),
            "is_reserved": self.mostly(False, True),
        }
        return self.placed("bike_id") | flags

    def listing(self) -> dict:
        return self.placed("station_id") | {"name": self.choice(_IDS)}

    def status(self) -> dict:
        names = ("is_installed", "is_renting", "is_returning")
        flags = {name: self.mostly(True, False) for name in names}
        return (
            self.placed("station_id")
            | flags
            | {"num_bikes_available": self.randrange(-1, 5)}
        )

    def provider(self) -> dict:
        return {
            "provider_id": self.choice(_PROVIDERS),
            "name": self.choice(_IDS[:3]),
            "vehicle_type": self.choice(_TYPES),
            "operator": self.choice(["One", None]),
        }

    def weather(self, hour: int) -> tuple[dt.datetime, dict]:
        time = self.time(hour)
        conditions = [
            {
                "id": code,
                "main": self.choice(_WEATHER_GROUPS),
                "description": self.choice(_IDS[:2]),
            }
            for code in self.sample([800, 500, 701], self.mostly(1, 0, 2))
        ]
        return time, {
            "dt": to_epoch_seconds(time),
            "coord": self.spoilt({"lat": 47.38, "lon": 8.54}),
            "main": self.spoilt(
                {"temp": -1.25, "feels_like": -4, "pressure": 990, "humidity": 80}
            ),
            "weather": [self.spoilt(condition) for condition in conditions],
        }

    def track(self, vehicle_id: str | None) -> list[tuple]:
        rows = []
        position = self.position()
        zone = self.zone()
        provider_id = self.choice(_PROVIDERS)
        for hour in range(self.randrange(50), _HOURS):
            if self.random() < 0.04:
                position, zone = self.position(), self.zone()
            if hour % 61 < 2 or self.random() < 0.12:
                continue
            state = (
                self.mostly(False, *_FLAGS),
                self.mostly(False, *_FLAGS),
                self.time(hour),
            )
            rows.append((vehicle_id, provider_id, *position, *state, *zone))
            if self.random() < 0.03:
                other_position = self.choice([position, self.position()])
                rows.append(
                    (
                        vehicle_id,
                        self.choice(_PROVIDERS),
                        *other_position,
                        *state,
                        *self.zone(),
                    )
                )
        return rows

    def stock_series(self, station_id: str) -> list[tuple]:
        rows, num_available = [], 0
        for hour in range(_HOURS):
            num_available = self.mostly(num_available, 0, 0, 1, 2, 9)
            for _ in range(self.mostly(1, 0, 2)):
                flags = (
                    self.choice(_FLAGS),
                    self.mostly(True, *_FLAGS),
                    self.choice(_FLAGS),
                )
                rows.append(
                    (
                        station_id,
                        *flags,
                        self.mostly(num_available, -1, 255, None),
                        self.time(hour),
                    )
                )
        return rows


def _zone_features() -> list[tuple]:
    def make_square(*grid_bounds: int) -> list:
        return ring(
            *(
                (8.5, 47.375)[i % 2] + offset / 1024
                for i, offset in enumerate(grid_bounds)
            )
        )

    corners = make_square(4, 0, 8, 4)
    triangle = json.dumps(
        {"coordinates": [corners[:3] + corners[:1]], "type": "Polygon"}, indent=1
    )
    return [
        feature(1, [make_square(0, 0, 8, 8), make_square(1, 1, 3, 3)[::-1]]),
        feature(2, [make_square(4, 4, 7, 7)[::-1]], [make_square(5, 5, 9, 9)]),
        (30, 'Tri"angle', 2, None, None, 4326, triangle),
        (4, None, 4, "District", 1, 4326, feature(4, [make_square(0, 6, 2, 8)])[-1]),
        (
            5,
            "Unnumbered",
            None,
            "District",
            2,
            4326,
            feature(5, [make_square(2, 6, 4, 8)])[-1],
        ),
        (6, "No geometry", 6, "District", 2, 4326, None),
        (7, "Cut off", 7, "District", 2, 4326, triangle[:40]),
        feature(77, [ring(2_683_000, 1_248_000, 2_684_000, 1_249_000)], epsg=2056),
        feature(78, [make_square(0, 0, 9, 9)], epsg=3857),
    ]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    generator = _EdgeCaseGenerator(seed)
    feed_hours = range(_HOURS - 10, _HOURS + 20)
    status_docs = generator.polls("stations", feed_hours, generator.status)
    info_docs = generator.polls(
        "stations", [150, 235, 236, 250], generator.listing, pages_per_poll=4
    )
    station_docs = [("status", *r[1:]) for r in status_docs] + [
        ("information", *r[1:]) for r in info_docs
    ]
    stations = [
        (station_id, generator.choice([*_IDS, None]), generator.choice(_PROVIDERS))
        + generator.position()
        + generator.zone()
        for station_id in generator.choices([*_IDS[1:], "silent", None], k=16)
    ]
    weather_hours = [
        hour
        for hour in generator.choices(range(_HOURS), k=_HOURS)
        if not 100 < hour < 112
    ]
    return {
        "vehicle_feed": generator.polls("bikes", feed_hours, generator.vehicle),
        "station_feed": [(doc_id, *row) for doc_id, row in enumerate(station_docs)],
        "provider_feed": generator.polls(
            "providers", [230, 240], generator.provider, pages_per_poll=8
        ),
        "weather_feed": generator.landed(
            [generator.weather(hour) for hour in [*feed_hours] * 2]
        ),
        "zone_features": _zone_features(),
        "vehicle_log": generator.repeated(
            [row for v in [*_IDS, None] for row in generator.track(v)]
        ),
        "legacy_log": generator.repeated(
            [row[:7] for v in ["a", "old", None] for row in generator.track(v)]
        ),
        "station_status": generator.repeated(
            [row for s in _IDS for row in generator.stock_series(s)]
        ),
        "station_loc": generator.repeated(stations),
        "providers": [(None, None, "Bike", None)]
        + [tuple(generator.provider().values()) for _ in range(14)],
        "weather_log": [
            (
                3 * i,
                generator.choice(_TEMPERATURES),
                generator.choice(_WEATHER_CODES),
                "47",
                "8",
                "1",
                generator.time(hour),
            )
            for i, hour in enumerate(weather_hours)
        ],
        "weather_info": generator.repeated(
            [
                (
                    code,
                    generator.choice(["x", "X", None]),
                    generator.choice(_WEATHER_GROUPS),
                )
                for code in _WEATHER_CODES[:4] * 2
            ]
            + [(None, "x", "Rain"), ("500", "x", "Rain")]
        ),
    }
