"""Corpus queries over the documents, labels, benchmark and embeddings in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from kerbflow.llm import quality
from kerbflow.llm.decontamination import find_overlaps
from kerbflow.llm.documents import read_table
from kerbflow.llm.exact_search import quantize, top_inner_products
from kerbflow.llm.jaccard_join import cluster_by_jaccard
from kerbflow.llm.lexical_search import rank_documents
from kerbflow.llm.license_scan import fit_license_model, scan_licenses
from kerbflow.llm.line_dedup import drop_recurring_lines
from kerbflow.llm.secret_scan import DETECTORS, scan_secrets
from kerbflow.llm.tokenizer import Tokenizer

# Minimum score at which a report classifies a document as high quality.
GOOD_SCORE_THRESHOLD = 0.3
# Quantization steps per unit. Vectors whose id is a multiple of `QUERY_SPACING` serve as queries.
EMBEDDING_SCALE = 1024
QUERY_SPACING = 100


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of strong matches.

    Spans from strong (high-confidence) detectors cover the whole match, so the span of an
    assignment starts at its keyword.
    """
    all_kinds = lit([detector.kind for detector in DETECTORS])
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.is_weak]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        start = when(span["kind"].isin(*strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        name = concat_ws(":", span["kind"], start, span["end"])
        return struct(
            start, array_position(all_kinds, span["kind"]), name.alias("name")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["name"], ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_secrets(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        size("credentials").cast("long").alias("n_credentials"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and with which items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("spans").alias("removal_spans"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document."""
    cleaned = drop_recurring_lines(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    tokenized = docs.select(
        "doc_id", Tokenizer(spark).round_trip("text").alias("coded")
    )
    joined_ids = array_join(col("coded.ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document and the paragraphs mentioning them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "licenses", "notices"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, along with its link count."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents")).drop(
        "original_id"
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score `docs` with a ranker trained on the labels outside the holdout split."""
    preferences = quality.preferences_from_labels(labels.filter(~is_held_out()))
    return quality.score_documents(docs, quality.fit_ranker(docs, preferences))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it is in the holdout split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return rate_documents(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "is_rejected",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    queries = benchmark.select(col("item_id").alias("query_id"), "text")
    return rank_documents(docs, queries, k=20).withColumnRenamed("query_id", "item_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        quantize("embedding", EMBEDDING_SCALE).alias("weights"),
    )
    queries = vectors.filter(col("id") % QUERY_SPACING == 0)
    neighbours = top_inner_products(queries, vectors, k=10, skip_own=True)
    return neighbours.withColumnRenamed("id", "vec_id")
