"""Validation of landed documents and quarantine of those that cannot be loaded."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from kerbflow.operators.checkpoints import materialize, broadcast_if_small
from kerbflow.schemas import DOCUMENTS, TEXT, columns
from kerbflow.session import run_concurrently
from kerbflow.sources import feeds, weather
from kerbflow.sources.landing import Landing
from kerbflow.sources.tables import LoadTable, new_load_id

ACCEPTED_SCHEMA = columns(columns(source=TEXT), DOCUMENTS, feed=TEXT)
REJECTED_SCHEMA = columns(ACCEPTED_SCHEMA, reason=TEXT)

_DOCUMENT_KEY = ["source", "doc_id"]


def _union_with_source(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.withColumn("source", lit(source)) for source, df in dfs_by_source.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def read_landed_documents(landing: Landing) -> DataFrame:
    """Union the documents from all four feed tables, adding the table name as `source`."""
    return _union_with_source(
        {
            "vehicle_feed": landing.vehicles(),
            "station_feed": landing.stations(),
            "provider_feed": landing.providers(),
            "weather_feed": landing.weather(),
        }
    )


def validate_documents(landing: Landing) -> DataFrame:
    """Return every landed document with a rejection `reason`, which is null if it is valid.

    Any integer timestamp is valid here. The loads report timestamps that the lake cannot store.
    """
    parsed = _union_with_source(
        {
            "vehicle_feed": feeds.parse_envelopes(landing.vehicles(), feeds.VEHICLES),
            "station_feed": feeds.parse_envelopes(
                landing.stations(), feeds.STATION_STATUS
            ),
            "provider_feed": feeds.parse_envelopes(
                landing.providers(), feeds.PROVIDERS
            ),
            "weather_feed": weather.parse_weather(landing.weather()),
        }
    )
    reason = nullif("defect", lit(feeds.UNSTORABLE_TIME))
    return parsed.withColumn("reason", reason).to(REJECTED_SCHEMA)


class Quarantine:
    """Tables of accepted and rejected documents under a common root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.accepted = LoadTable(spark, f"{root}/accepted", ACCEPTED_SCHEMA)
        self.rejected = LoadTable(spark, f"{root}/rejected", REJECTED_SCHEMA)

    def sort(self, landing: Landing, load_id: str | None = None) -> str:
        """Route each landed document to the accepted or rejected table and return the load ID.

        Rerunning with the same ID overwrites that load. Documents written by other loads are
        skipped. After writing, verify that each landed document appears exactly once across the
        two tables.
        """
        load_id = load_id or new_load_id()
        other_load_keys = (
            self._held(landing).filter(col("load_id") != load_id).select(_DOCUMENT_KEY)
        )
        pending = validate_documents(landing).join(
            broadcast_if_small(other_load_keys), _DOCUMENT_KEY, "left_anti"
        )
        validated = materialize(pending)
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(validated.filter("reason IS NULL"), load_id),
            lambda: self.rejected.append(
                validated.filter("reason IS NOT NULL"), load_id
            ),
        )
        landed = read_landed_documents(landing)
        check_exactly_once(
            landed, self._held(landing).join(landed, _DOCUMENT_KEY, "left_semi")
        )
        return load_id

    def _held(self, landing: Landing) -> DataFrame:
        """Read the accepted and rejected documents within the landing area's fetch window."""
        self.accepted.create()
        self.rejected.create()
        stored = self.accepted.read_loads().unionByName(
            self.rejected.read_loads().drop("reason")
        )
        return landing.in_fetch_window(stored)


def check_exactly_once(landed: DataFrame, stored: DataFrame) -> None:
    """Raise unless `stored` contains each landed document exactly once and no others."""
    expected = landed.selectExpr("source", "doc_id", "1 AS balance")
    actual = stored.selectExpr("source", "doc_id", "-1 AS balance")
    count_diffs = (
        expected.union(actual)
        .groupBy("source", "doc_id")
        .agg(F.sum("balance").alias("balance"))
    )
    if mismatch_count := count_diffs.filter("balance != 0").count():
        raise RuntimeError(
            f"{mismatch_count} document(s) are not in exactly one of the two tables."
        )
