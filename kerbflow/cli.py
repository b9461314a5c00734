"""Run a load, a stream, a maintenance job or a query."""

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.catalog import all_queries
from kerbflow.functions.clock import TimeZoneSpec
from kerbflow.functions.geometry import WGS84_EPSG, SUPPORTED_EPSG
from kerbflow.plans.lake.jobs import LakeLoader, Lookups
from kerbflow.plans.lake.raw_files import load_new_files
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules, build_vehicle_log
from kerbflow.plans.places import boundaries
from kerbflow.plans.quality.quarantine import Quarantine
from kerbflow.plans.reports.stored import REPORTS
from kerbflow.plans.upkeep import history, merges, retention
from kerbflow.plans.upkeep.rezoning import Rezoning
from kerbflow.plans.warehouse import jobs
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.plans.warehouse.transfer import Databases
from kerbflow.session import build_session
from kerbflow.settings import Box
from kerbflow.sources import feeds, geojson
from kerbflow.sources.landing import Landing, RawLanding
from kerbflow.sources.namespace import Namespace
from kerbflow.sources.tables import Days
from kerbflow.streaming import availability, ingest, runner
from kerbflow.streaming.alerts import EmptyStationAlerts
from kerbflow.streaming.closed_hours import ClosedHours
from kerbflow.streaming.following import start_change_stream
from kerbflow.streaming.live_lake import LiveLake
from kerbflow.streaming.live_star import LiveStar
from kerbflow.streaming.sightings import UniqueSightings

_LOADS = {
    "vehicles": LakeLoader.vehicles,
    "unzoned-vehicles": LakeLoader.unzoned_vehicles,
    "ebikes": LakeLoader.ebikes,
    "station-status": LakeLoader.station_status,
    "stations": LakeLoader.stations,
    "providers": LakeLoader.providers,
    "weather": LakeLoader.weather,
    "weather-conditions": LakeLoader.weather_conditions,
    "everything": LakeLoader.everything,
}
_MERGES = {
    "stations": merges.merge_stations,
    "vehicle-states": merges.merge_vehicle_states,
    "conditions": merges.merge_conditions,
}
_LOCATIONS = {
    "landing": "folder of landed replies and zone boundaries",
    "lake": "folder of the lake",
    "warehouse": "folder of the warehouse",
    "output": "folder that receives the result",
    "checkpoint": "folder in which the stream records its progress",
    "data": "folder that holds the landed and lake tables to query",
}


def _build_load_rules(args: Namespace) -> LoadRules:
    return LoadRules(
        box=Box(*args.box),
        providers=tuple(args.providers),
        station_types=tuple(args.station_types),
        status_types=tuple(args.status_types),
        offset=args.offset,
        legacy_offset=args.legacy_offset,
        arrival=args.arrival,
        strict=args.strict,
        json_keys=dict(args.json_keys),
    )


def _build_landing(spark: SparkSession, args: Namespace) -> Landing:
    kind = RawLanding if args.raw else Landing
    return kind(spark, args.landing, args.fetched_from, args.fetched_before)


def _build_loader(spark: SparkSession, args: Namespace) -> LakeLoader:
    return LakeLoader(
        _build_landing(spark, args), Lake(spark, args.lake), _build_load_rules(args)
    )


def _resolve_days(args: Namespace) -> Days:
    return [jobs.previous_day(args.run_date)] if args.run_date else args.days


def _build_databases(spark: SparkSession, args: Namespace) -> Databases:
    return Databases.from_environment(spark, table_names=dict(args.table_names))


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the lake's and the warehouse's tables, empty but typed, unless they exist."""
    Lake(spark, args.lake, args.traced).create()
    Warehouse(spark, args.warehouse).create()


def load(spark: SparkSession, args: Namespace) -> None:
    """Append landed replies to the lake."""
    print(_LOADS[args.table](_build_loader(spark, args), args.load_id))


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load the raw reply files that the lake's register does not list yet."""
    load_new_files(
        RawLanding(spark, args.landing),
        args.lake,
        _build_load_rules(args),
        args.all_days,
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Load all feeds into the lake and rebuild the whole star schema."""
    jobs.build_from_feeds(
        _build_loader(spark, args), Warehouse(spark, args.warehouse), args.load_id
    )


def late_polls(spark: SparkSession, args: Namespace) -> None:
    """Add the polls that `--arrival punctual` left out, and reload the days they touch."""
    jobs.load_late_polls(
        _build_loader(spark, args), Warehouse(spark, args.warehouse), args.load_id
    )


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Replace days in the fact, weather and time tables."""
    jobs.load_days(
        Lake(spark, args.lake), Warehouse(spark, args.warehouse), _resolve_days(args)
    )


def apply_load(spark: SparkSession, args: Namespace) -> None:
    """Replace just those days of the warehouse that one load of the lake has changed."""
    jobs.apply_load(
        Lake(spark, args.lake), Warehouse(spark, args.warehouse), args.load_id
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load every day that the warehouse has not recorded as loaded."""
    jobs.catch_up(Lake(spark, args.lake), Warehouse(spark, args.warehouse), args.before)


def load_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Replace the provider and location dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    jobs.load_providers(Lake(spark, args.lake), warehouse)
    jobs.load_locations(Landing(spark, args.landing).zone_features(), warehouse)


def transfer(spark: SparkSession, args: Namespace) -> None:
    """Load a warehouse database from two lake databases, all named in the environment."""
    databases = _build_databases(spark, args)
    databases.load_providers()
    if args.zones:
        databases.load_locations(geojson.read_zones(spark, args.zones))
    databases.load_days(_resolve_days(args))


def export_lake(spark: SparkSession, args: Namespace) -> None:
    """Replace days in the two lake databases, and add the lookup rows that they lack."""
    _build_databases(spark, args).export_lake(
        Lake(spark, args.lake).rows(_resolve_days(args)), _resolve_days(args)
    )


def import_zones(spark: SparkSession, args: Namespace) -> None:
    """Make a GeoJSON file the zone boundaries of a landing area, in place of any earlier ones."""
    features = boundaries.convert_geojson_to_degrees(
        geojson.read_zones(spark, args.file, args.epsg)
    )
    if features.filter("geometry IS NOT NULL").isEmpty():
        raise ValueError(f"{args.file} holds no polygon.")
    Landing(spark, args.landing).import_zones(features)


def rezone(spark: SparkSession, args: Namespace) -> None:
    """Copy sightings and stations to another lake, with their zones under today's boundaries."""
    zones = Lookups(Landing(spark, args.landing)).zones
    Rezoning(spark, args.output).restate(
        Lake(spark, args.lake), zones, _resolve_days(args)
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Sort landed replies into an accepted and a rejected table."""
    Quarantine(spark, args.output).sort(_build_landing(spark, args), args.load_id)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge landed replies into a maintained table, which starts from the lake."""
    _MERGES[args.table](
        Landing(spark, args.landing), Lake(spark, args.lake), args.output
    )


def station_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the history of station names, providers and positions."""
    merges.rebuild_station_history(Landing(spark, args.landing), args.output)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Move the older loader's sightings into the zoned vehicle table."""
    lake = Lake(spark, args.lake)
    lookups = Lookups(Landing(spark, args.landing))
    history.migrate_legacy(lake.legacy_log.read(), lookups.zones, lake.vehicle_log)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy both poll histories to another lake, without doubled rows and in few files."""
    source = Lake(spark, args.lake)
    target = Lake(spark, args.output)
    history.compact(source.vehicle_log, target.vehicle_log, _resolve_days(args))
    history.compact(source.station_status, target.station_status, _resolve_days(args))


def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace old sightings with hourly summaries, and move them to the lake's folder `expired`."""
    retention.expire_sightings(Lake(spark, args.lake), args.keep_from)


def _build_streaming_landing(spark: SparkSession, args: Namespace) -> Landing:
    if args.raw:
        return RawLanding(spark, args.landing, first_day=args.first_day or dt.date.min)
    if args.first_day:
        raise ValueError(
            "Only raw replies lie in a folder per day; --first-day needs --raw."
        )
    return Landing(spark, args.landing)


def stream_star(spark: SparkSession, args: Namespace) -> None:
    """Load raw reply files as they land, and keep the lake and the star schema current."""
    job = LiveStar(
        _build_streaming_landing(spark, args),
        args.lake,
        args.warehouse,
        _build_load_rules(args),
    )
    job.start(args.checkpoint, args.every, args.max_files).awaitTermination()


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append replies to the lake as they land."""
    landing = _build_streaming_landing(spark, args)
    lake = Lake(spark, args.lake)
    rules = _build_load_rules(args)
    lookups = Lookups(landing, rules.box, lake)
    replies = partial(runner.read_replies, landing, max_files=args.max_files)
    if args.feed == "vehicles":
        job = ingest.make_vehicle_ingest_job(lake.vehicle_log, lookups, rules)
        documents = replies("vehicle_feed")
    elif args.feed == "station-status":
        job = ingest.make_station_ingest_job(lake.station_status, lookups, rules)
        documents = replies("station_feed").filter("feed = 'status'")
    elif args.feed == "live":
        job = LiveLake(spark, args.lake, lookups.zones, rules)
        documents = job.combine(
            *map(replies, ("vehicle_feed", "station_feed", "provider_feed"))
        )
    else:
        job = ingest.make_weather_ingest_job(lake.weather_log, lake.weather_info, rules)
        documents = replies("weather_feed")
    runner.start(documents, job, args.checkpoint, args.every).awaitTermination()


def follow_feed(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from vehicle replies as they land."""
    landing = _build_streaming_landing(spark, args)
    documents = runner.read_replies(landing, "vehicle_feed", args.max_files)
    if args.table == "hourly-availability":
        polls = feeds.parse_records(documents, feeds.VEHICLES)
        sightings = build_vehicle_log(polls, *Lookups(landing).providers_and_zones())
        counts = availability.RunningCounts(spark, args.output)
        running = counts.start(sightings, args.checkpoint, args.every)
    else:
        kinds = {
            "unique-sightings": UniqueSightings,
            "daily-cutoff": availability.DailyCutoff,
        }
        job = kinds[args.table](spark, args.output)
        running = runner.start(documents, job, args.checkpoint, args.every)
    running.awaitTermination()


def follow_lake(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as loads reach the lake or are replaced there."""
    lake = Lake(spark, args.lake)
    options = {"every": args.every, "max_files": args.max_files}
    if args.table == "station-availability":
        sums = availability.LiveStationAvailability(lake, args.output)
        sums.start(args.checkpoint, **options).awaitTermination()
        return
    if args.table == "closed-hours":
        job = ClosedHours(spark, args.output)
        tables = [lake.vehicle_log]
    elif args.table == "hourly-availability":
        job = availability.HourlyAvailability(spark, args.output)
        tables = [lake.vehicle_log]
    elif args.table == "weather-join":
        job = availability.WeatherJoin(spark, args.output)
        tables, options["combine"] = [lake.vehicle_log, lake.weather_log], job.combine
    else:
        job = EmptyStationAlerts(spark, args.output)
        tables = [lake.station_status]
    start_change_stream(tables, job, args.checkpoint, **options).awaitTermination()


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on days of the stored warehouse, and show its first rows or write them all."""
    _write_or_show(
        REPORTS[args.name](Warehouse(spark, args.warehouse), _resolve_days(args)), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the databases `lake` and `warehouse`, and show or write its rows."""
    for name in ("lake", "warehouse"):
        Namespace(spark, getattr(args, name), name).publish()
    _write_or_show(spark.sql(args.statement), args)


def _clock(text: str) -> TimeZoneSpec:
    return int(text) if text.lstrip("+-").isdigit() else text


def _renaming(text: str) -> tuple[str, str]:
    usual, actual = text.split("=", 1)
    return usual, actual


_NAME_MAPPING_OPTIONS = {
    "nargs": "+",
    "type": _renaming,
    "default": [],
    "metavar": "USUAL=ACTUAL",
}


def _add_rules(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("what to load").add_argument
    defaults = DEFAULT_RULES
    add("--box", nargs=4, type=float, default=defaults.box, metavar=Box._fields)
    add(
        "--providers",
        nargs="+",
        default=defaults.providers,
        help="free-floating fleets",
    )
    add(
        "--station-types",
        nargs="+",
        default=defaults.station_types,
        help="for station lists",
    )
    add(
        "--status-types",
        nargs="+",
        default=defaults.status_types,
        help="for station status",
    )
    add(
        "--offset",
        type=_clock,
        default=defaults.offset,
        help="hours ahead of UTC, or a time zone",
    )
    add(
        "--legacy-offset",
        type=_clock,
        default=defaults.legacy_offset,
        help="for unzoned loads",
    )
    add("--json-keys", **_NAME_MAPPING_OPTIONS, help="such as bike_id=vehicle_id")
    add("--arrival", choices=("any", "punctual", "late"), default=defaults.arrival)
    add(
        "--strict",
        action="store_true",
        help="fail on an invalid reply instead of skipping it",
    )


def _add_raw(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--raw", action="store_true", help="replies are JSON files, one each"
    )


def _add_fetch_times(parser: ArgumentParser) -> None:
    for option in ("--fetched-from", "--fetched-before"):
        parser.add_argument(option, type=dt.datetime.fromisoformat, metavar="UTC_TIME")
    _add_raw(parser)


def _add_days(parser: ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--run-date", type=dt.date.fromisoformat, help="take the day before this date")
    add("--days", type=dt.date.fromisoformat, nargs="+")
    add("--all-days", action="store_true")


def _add_streaming(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    parser.add_argument("--max-files", type=int, help="most files in one batch")


def _add_reply_stream(parser: ArgumentParser) -> None:
    _add_streaming(parser)
    parser.add_argument(
        "--first-day",
        type=dt.date.fromisoformat,
        help="list no raw folder of an earlier day",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, locations: str, *extras) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for location in locations.split():
            added.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        for add_options in extras:
            add_options(added)
        return added

    command(create_tables, "lake warehouse").add_argument(
        "--traced",
        action="store_true",
        help="with the doc_id that loads of raw files record",
    )
    loading = command(load, "landing lake", _add_rules, _add_fetch_times)
    loading.add_argument("table", choices=_LOADS)
    building = command(build, "landing lake warehouse", _add_rules, _add_fetch_times)
    late = command(late_polls, "landing lake warehouse", _add_rules, _add_fetch_times)
    sorting = command(quarantine, "landing output", _add_fetch_times)
    for named in (loading, building, late, sorting):
        named.add_argument(
            "--load-id", required=named is late, help="a repeat replaces this load"
        )

    command(load_files, "landing lake", _add_rules).add_argument(
        "--all-days",
        action="store_true",
        help="also list the folders of days loaded long ago",
    )
    command(apply_load, "lake warehouse").add_argument("load_id")
    command(load_warehouse, "lake warehouse", _add_days)
    command(catch_up, "lake warehouse").add_argument(
        "--before",
        type=dt.date.fromisoformat,
        required=True,
        help="the first day still open",
    )
    command(load_dimensions, "landing lake warehouse")
    between_databases = command(transfer, "", _add_days)
    between_databases.add_argument(
        "--zones", help="GeoJSON file for the location dimension"
    )
    for renaming in (between_databases, command(export_lake, "lake", _add_days)):
        renaming.add_argument("--table-names", **_NAME_MAPPING_OPTIONS)

    importing = command(import_zones, "landing")
    importing.add_argument("file")
    importing.add_argument(
        "--epsg", type=int, choices=SUPPORTED_EPSG, default=WGS84_EPSG
    )
    command(rezone, "landing lake output", _add_days)
    command(merge, "landing lake output").add_argument("table", choices=_MERGES)
    command(station_history, "landing output")
    command(migrate, "landing lake")
    command(compact, "lake output", _add_days)
    command(expire, "lake").add_argument(
        "--keep-from",
        type=dt.date.fromisoformat,
        required=True,
        help="the first day to keep whole",
    )

    whole = command(
        stream_star, "landing lake warehouse checkpoint", _add_rules, _add_reply_stream
    )
    whole.set_defaults(raw=True)
    ingesting = command(
        stream_ingest, "landing lake checkpoint", _add_rules, _add_reply_stream
    )
    ingesting.add_argument(
        "feed", choices=("vehicles", "station-status", "live", "weather")
    )
    _add_raw(ingesting)
    command(
        follow_feed, "landing output checkpoint", _add_reply_stream, _add_raw
    ).add_argument(
        "table", choices=("hourly-availability", "unique-sightings", "daily-cutoff")
    )
    followers = (
        "hourly-availability",
        "closed-hours",
        "station-availability",
        "weather-join",
    )
    command(follow_lake, "lake output checkpoint", _add_streaming).add_argument(
        "table", choices=(*followers, "empty-station-alerts")
    )

    reporting = command(report, "warehouse", _add_days)
    querying = command(query, "data")
    for reading, names in ((reporting, REPORTS), (querying, all_queries())):
        reading.add_argument(
            "name", choices=names, metavar="name", help="one of: %(choices)s"
        )
    asking = command(sql, "lake warehouse")
    asking.add_argument("statement")
    for reading in (reporting, querying, asking):
        reading.add_argument(
            "--output", help="new folder that receives the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
