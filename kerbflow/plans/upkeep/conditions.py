"""A catalog with one canonical description per weather condition code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from kerbflow.schemas import LONG, WEATHER_INFO, columns
from kerbflow.sources.tables import SnapshotTable
from kerbflow.sources.weather import scan_condition_descriptions

CATALOG_SCHEMA = columns(WEATHER_INFO, mentions=LONG, wordings=LONG)
_MENTION_COUNTS_SCHEMA = columns(WEATHER_INFO, doc_id=LONG, mentions=LONG)


class ConditionCatalog:
    """The catalog table, backed by per-document mention counts that make merges idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, f"{root}/catalog", CATALOG_SCHEMA)
        self._tally = SnapshotTable(spark, f"{root}/tally", _MENTION_COUNTS_SCHEMA)

    def rebuild(self, weather_info: DataFrame) -> None:
        """Rebuild the catalog from the descriptions stored in the lake."""
        self._store(
            _count(weather_info.dropna().withColumn("doc_id", lit(None).cast(LONG)))
        )

    def merge(self, documents: DataFrame) -> None:
        """Add counts for all conditions in weather responses that have not been merged yet."""
        existing_counts = self._tally.read()
        new_mentions = scan_condition_descriptions(documents).join(
            existing_counts, "doc_id", "left_anti"
        )
        self._store(existing_counts.unionByName(_count(new_mentions)))

    def _store(self, mention_counts: DataFrame) -> None:
        self._tally.replace(mention_counts)
        self.table.replace(_get_most_frequent_descriptions(self._tally.read()))


def _count(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy(*WEATHER_INFO.names, "doc_id").agg(
        count("*").alias("mentions")
    )


def _get_most_frequent_descriptions(mention_counts: DataFrame) -> DataFrame:
    description_counts = mention_counts.groupBy(*WEATHER_INFO.names).agg(
        F.sum("mentions").alias("mentions")
    )
    conditions = description_counts.groupBy("weather_id").agg(
        expr("min(struct(-mentions, description, main)) AS commonest"),
        F.sum("mentions").alias("mentions"),
        count("*").alias("wordings"),
    )
    return conditions.select(
        "weather_id", "commonest.description", "commonest.main", "mentions", "wordings"
    )
