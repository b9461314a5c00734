"""End-to-end streaming pipeline from raw responses through the lake to the star schema."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.plans.lake.jobs import LakeLoader, Lookups
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules
from kerbflow.plans.warehouse import jobs
from kerbflow.plans.warehouse.store import Warehouse
from kerbflow.session import run_concurrently, new_scratch_path
from kerbflow.sources import storage
from kerbflow.sources.landing import RAW_FOLDERS, Landing, RawLanding
from kerbflow.streaming import runner

# The loaders to run on each feed's responses.
_LOADERS_BY_FEED = {
    "vehicles": (LakeLoader.vehicles,),
    "status": (LakeLoader.station_status,),
    "information": (LakeLoader.stations,),
    "providers": (LakeLoader.providers,),
    "weather": (LakeLoader.weather, LakeLoader.weather_conditions),
}


class LiveStar:
    """Job that loads each raw response once, then rebuilds the affected warehouse partitions.

    Late polls, observations and weather descriptions are always included, and an hour's facts
    appear once it has weather data. Polls are joined to the latest landed reference data and to the
    boundaries in effect when the job was created. Lake rows carry their source file's `doc_id`.
    """

    def __init__(
        self,
        landing: RawLanding,
        lake: str,
        warehouse: str,
        rules: LoadRules = DEFAULT_RULES,
    ):
        spark = landing.spark
        self.landing, self.rules = landing, rules
        self.lake = Lake(spark, lake, traced=True)
        self.warehouse = Warehouse(spark, warehouse)
        self.lake.create()
        self.warehouse.create()
        jobs.load_locations(landing.zone_features(), self.warehouse)
        self._lookups = Lookups(landing, rules.box, self.lake)
        self._batch = _Batch(spark, new_scratch_path(spark))

    def start(
        self, checkpoint: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Stream new files from all feed directories, resuming from `checkpoint`."""
        return runner.start_raw_stream(
            self.landing, list(_LOADERS_BY_FEED), self, checkpoint, every, max_files
        )

    def __call__(self, responses: DataFrame, load_id: str) -> None:
        if not (batch_feeds := self._batch.take(responses)):
            return
        if batch_feeds & {"providers", "information"}:
            self._lookups = self._lookups.with_newest_lists()
        self._lookups.build_all()
        loader = LakeLoader(self._batch, self.lake, self.rules, self._lookups)
        tasks = (
            partial(load, loader, load_id)
            for feed in batch_feeds
            for load in _LOADERS_BY_FEED[feed]
        )
        run_concurrently(self.lake.spark, *tasks)
        jobs.apply_load(self.lake, self.warehouse, load_id)


@dataclass(frozen=True)
class _Batch(Landing):
    """The current batch's responses, staged by feed so that each raw file is read only once."""

    def take(self, responses: DataFrame) -> set[str]:
        """Overwrite the staged batch with `responses` and return the feeds present."""
        writer = responses.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("feed").parquet(self.root)
        return {
            feed
            for feed in _LOADERS_BY_FEED
            if storage.exists(self.spark, f"{self.root}/feed={feed}")
        }

    def _replies(self, table: str, schema: StructType) -> DataFrame:
        staged = self.spark.read.schema(schemas.STATION_DOCUMENTS).parquet(
            storage.literal(self.root)
        )
        return staged.filter(col("feed").isin(*RAW_FOLDERS[table])).select(schema.names)
