"""Incremental ingestion of raw response files, with a manifest of the rows loaded per file."""

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from kerbflow.operators.checkpoints import materialize_with_metrics, broadcast_if_small
from kerbflow.plans.lake.jobs import LakeLoader, Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules
from kerbflow.schemas import LONG, TEXT, columns
from kerbflow.sources.landing import RawLanding
from kerbflow.sources.tables import Bookmarks, LoadTable

MANIFEST_SCHEMA = columns(feed=TEXT, doc_id=LONG, size_bytes=LONG, rows_loaded=LONG)

_FILE_KEY = ["feed", "doc_id"]
# How long a daily partition may still receive late files after the next day's first file arrives.
_GRACE_PERIOD = dt.timedelta(days=1)


def load_new_files(
    landing: RawLanding,
    root: str,
    rules: LoadRules = DEFAULT_RULES,
    all_days: bool = False,
) -> LoadTable:
    """Load the files not yet in the manifest of the lake at `root`, and return the manifest.

    Lake rows include the `doc_id` of their source file. The manifest is written last and the load
    id is derived from the number of files already loaded, so the next run overwrites a failed one.

    Only daily partitions from the day before the latest loaded file onwards are listed. Set
    `all_days` after backfilling files into older partitions.
    """
    lake = Lake(landing.spark, root, traced=True)
    manifest = LoadTable(landing.spark, f"{root}/loaded_files.parquet", MANIFEST_SCHEMA)
    manifest.create()
    bookmarks = Bookmarks(
        landing.spark, f"{root}/files_loaded_until/{landing.identity()}"
    )
    if not all_days and (watermark := bookmarks.latest()):
        landing = replace(landing, first_day=(watermark - _GRACE_PERIOD).date())
    new_files_df, metrics = materialize_with_metrics(
        landing.files().join(manifest.read().hint("merge"), _FILE_KEY, "left_anti"),
        first=F.min("fetched_at"),
        last=F.max("fetched_at"),
    )
    if metrics["first"]:
        load_id = f"files-after-{manifest.read().count()}"
        new_keys_df = broadcast_if_small(new_files_df.select(_FILE_KEY))
        pending_landing = replace(
            landing, only=new_keys_df, fetched_from=metrics["first"]
        )
        LakeLoader(
            pending_landing, lake, rules, Lookups(landing, rules.box, lake)
        ).everything(load_id)
        entries_df = new_files_df.join(
            _count_rows_per_file(lake, load_id), _FILE_KEY, "left"
        )
        manifest.append(entries_df.fillna(0, ["rows_loaded"]), load_id)
        bookmarks.add(
            min(metrics["last"], dt.datetime.now(dt.UTC).replace(tzinfo=None))
        )
    return manifest


def _count_rows_per_file(lake: Lake, load_id: str) -> DataFrame:
    feed_tables = (
        ("vehicles", lake.vehicle_log),
        ("status", lake.station_status),
        ("information", lake.station_loc),
        ("providers", lake.providers),
        ("weather", lake.weather_log),
        ("weather", lake.weather_info),
    )
    dfs = (
        table.read_load(load_id).select(lit(feed), "doc_id")
        for feed, table in feed_tables
    )
    combined_df = reduce(lambda a, b: a.union(b), dfs).toDF(*_FILE_KEY)
    return combined_df.groupBy(_FILE_KEY).agg(count("*").alias("rows_loaded"))
