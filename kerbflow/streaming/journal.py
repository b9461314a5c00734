"""Track the raw files a stream has discovered in a table rather than in session memory."""

import uuid
from dataclasses import dataclass

from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.sources import storage
from kerbflow.sources.landing import RawLanding, get_response_file_tree

ENTRY_SCHEMA = StructType(
    [field for field in schemas.BINARY_FILES if field.name != "content"]
)


@dataclass(frozen=True)
class Journal:
    """Per-feed Parquet manifests that list each file in a mounted landing area exactly once."""

    landing: RawLanding
    root: str

    def folder(self, feed: str) -> str:
        return f"{self.root}/{feed}"

    def note_new_files(self, feed: str, page_size: int | None = None) -> None:
        """Atomically record the files that have landed since the last call.

        If set, `page_size` caps the entries per manifest, and the oldest files are written first.
        """
        spark = self.landing.spark
        manifest_dir = self.folder(feed)
        storage.make_folder(spark, manifest_dir)
        tree = get_response_file_tree(
            spark, f"{self.landing.root}/{feed}", self.landing.first_day
        )
        reader = spark.read.schema(ENTRY_SCHEMA).option("recursiveFileLookup", "true")
        known_files = reader.parquet(storage.literal(manifest_dir)).hint("merge")
        new_files, metrics = materialize_with_metrics(
            tree.listing(spark).join(known_files, "path", "left_anti"), files=count("*")
        )
        if not metrics["files"]:
            return
        if page_size:
            new_files = new_files.repartition(1).sortWithinPartitions(
                "modificationTime"
            )
        with storage.staging_folder(spark, self.root) as staging:
            new_files.write.option("maxRecordsPerFile", page_size or 0).parquet(
                f"{staging}/pages"
            )
            storage.publish(
                spark, f"{staging}/pages", f"{manifest_dir}/{uuid.uuid4().hex}"
            )
