"""Read corpus tables and join annotations back to their source documents.

A document is a row with `doc_id` and `text`. Operators produce compact annotations keyed by
`doc_key` to minimize shuffling of document text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64

from kerbflow.operators.checkpoints import broadcast_if_small
from kerbflow.sources import storage

_SAMPLE_HASH_RANGE = 1 << 52


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(storage.literal(f"{data_dir}/{name}.parquet"))


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest hashes of `key_cols`.

    Prefilters to about twice that many rows, so the data collected does not grow with task count.
    """
    sample_hash = pmod(xxhash64(*key_cols), _SAMPLE_HASH_RANGE)
    candidates = df.filter(
        sample_hash < _SAMPLE_HASH_RANGE * 2 * max_rows / max(df.count(), 1)
    )
    return candidates.orderBy(sample_hash, *key_cols).limit(max_rows)


def or_empty(text: Column | str = "text") -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce(text, lit(""))


def doc_key() -> Column:
    """Build a join key that distinguishes documents even if `doc_id` is null or shared by two texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_key")


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `docs` with `annotations`, which must have at most one row per `doc_key`.

    Annotation columns are null for unmatched documents and replace columns of the same name.
    """
    annotation_cols = [name for name in annotations.columns if name != "doc_key"]
    return _join_on_doc_key(docs.drop(*annotation_cols), annotations, "left").select(
        "docs.*", *annotation_cols
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_key` is not in `excluded`."""
    return _join_on_doc_key(docs, excluded.select("doc_key"), "left_anti")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("long"))


def _join_on_doc_key(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    right = broadcast_if_small(annotations).alias("found")
    return docs.alias("docs").join(right, doc_key() == col("found.doc_key"), how)
