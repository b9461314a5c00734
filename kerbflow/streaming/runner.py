"""Helpers for reading streams and running jobs on their micro-batches."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.session import run_concurrently
from kerbflow.sources import storage
from kerbflow.sources.file_trees import resolve_local_path, with_content
from kerbflow.sources.landing import (
    RAW_FOLDERS,
    Landing,
    RawLanding,
    files_to_responses,
    build_glob_from_date,
)
from kerbflow.streaming.journal import ENTRY_SCHEMA, Journal

# A job takes a micro-batch and its load ID. It must be idempotent for the same arguments.
BatchJob = Callable[[DataFrame, str], object]

# By default Spark ignores files over a week older than the newest, which could skip restored files.
_UNLIMITED_FILE_AGE = "36500d"


def _build_stream_reader(
    spark: SparkSession, schema: StructType, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `path`, at most `max_files` per micro-batch."""
    return _build_stream_reader(spark, schema, max_files).parquet(storage.literal(path))


def read_raw_stream(
    landing: RawLanding,
    feeds: Sequence[str],
    max_files: int | None = None,
    journal: Journal | None = None,
) -> DataFrame:
    """Stream raw responses for the given feeds, one row per file, tagged with its `feed`.

    A feed's directory need not exist yet, and files are read regardless of age. Files must appear
    atomically: write them under a dot-prefixed name, then rename them.

    Date directories before the landing area's `first_day` are neither listed nor read. A stream may
    resume from its checkpoint with a later `first_day`, or with an earlier one to backfill skipped
    dates; no file is read twice in either case.

    With a `journal`, files are read as they are recorded in it. Without one, Spark lists the
    directories itself and keeps all file names in driver memory.
    """

    def read_files(feed: str, path: str) -> DataFrame:
        if journal:
            max_pages = 1 if max_files else None
            return with_content(
                read_stream(
                    landing.spark, journal.folder(feed), ENTRY_SCHEMA, max_pages
                )
            )
        reader = _build_stream_reader(
            landing.spark, schemas.BINARY_FILES, max_files
        ).format("binaryFile")
        return reader.option("maxFileAge", _UNLIMITED_FILE_AGE).load(
            build_glob_from_date(path, landing.first_day)
        )

    def read_feed(feed: str) -> DataFrame:
        path = f"{landing.root}/{feed}"
        return files_to_responses(read_files(feed, path), path).withColumn(
            "feed", lit(feed)
        )

    responses_df = reduce(lambda a, b: a.union(b), map(read_feed, feeds))
    return responses_df.select(schemas.STATION_DOCUMENTS.names)


def read_replies(
    landing: Landing, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table of responses from either a Parquet or a raw-file landing area."""
    schema = schemas.STATION_DOCUMENTS if table == "station_feed" else schemas.DOCUMENTS
    if isinstance(landing, RawLanding):
        return read_raw_stream(landing, RAW_FOLDERS[table], max_files).select(
            schema.names
        )
    return read_stream(landing.spark, landing.path(table), schema, max_files)


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that resumes from `checkpoint`.

    If `every` is a trigger interval such as "5 minutes", the query keeps running. Otherwise it
    processes the available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint
    )


def start(
    stream: DataFrame,
    job: BatchJob,
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `job` on each micro-batch of `stream`, or on the changed aggregates in "update" mode.

    Load IDs include the query ID, which is tied to the checkpoint, so a query with a new
    checkpoint cannot overwrite an earlier query's loads.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        job(batch_df, f"stream-{query_id}-{batch_id}")

    return (
        build_stream_writer(stream, checkpoint, every)
        .outputMode(mode)
        .foreachBatch(process_batch)
        .start()
    )


def start_raw_stream(
    landing: RawLanding,
    feeds: Sequence[str],
    job: BatchJob,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Run `job` on each micro-batch of `read_raw_stream`, keeping a journal under `checkpoint`.

    File discovery runs at startup and, given a trigger interval, after each micro-batch. No journal
    is used if the landing area is not mounted locally or the checkpoint was created without one.
    """
    spark = landing.spark
    journal = Journal(landing, f"{checkpoint}/journal")
    is_first_run = not storage.exists(spark, f"{checkpoint}/offsets")
    if not (
        resolve_local_path(spark, landing.root)
        and (is_first_run or storage.exists(spark, journal.root))
    ):
        return start(read_raw_stream(landing, feeds, max_files), job, checkpoint, every)

    def discover_files() -> None:
        run_concurrently(
            spark, *(partial(journal.note_new_files, feed, max_files) for feed in feeds)
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        job(batch_df, load_id)
        if every:
            discover_files()

    discover_files()
    # The heartbeat adds no rows, but triggers a micro-batch even when the journal has no new entries.
    heartbeat_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    responses_df = read_raw_stream(landing, feeds, max_files, journal)
    combined_df = responses_df.unionByName(
        heartbeat_df.filter("value < 0").select(), allowMissingColumns=True
    )
    return start(combined_df, process_batch, checkpoint, every)
