"""From raw documents to training tokens: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing
`labels` and `benchmark`. All stages but the last preserve the input columns. Every stage accepts
nulls in any column, empty and very long texts, duplicate rows, extra columns and an empty table.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from kerbflow.llm.decontamination import drop_contaminated, find_overlaps
from kerbflow.llm.documents import read_table
from kerbflow.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from kerbflow.llm.line_sparing import drop_unprotected_recurring_lines
from kerbflow.llm.quality import drop_rejected
from kerbflow.llm.queries import rate_documents
from kerbflow.llm.tokenizer import Tokenizer
from kerbflow.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranker rejects.

    Null text is scored as an empty string, and identical texts are kept or dropped together.
    Training requires both positive and negative labels; without them, all documents are kept.
    """
    return drop_rejected(
        docs, rate_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines from all but the first document that contains them.

    Verified near-duplicates of that document and documents that overlap the benchmark are exempt,
    because later stages would not detect them once stripped. No rows are dropped, even if all their
    lines are removed. Null texts remain null, and duplicates remain duplicates.
    """
    return drop_unprotected_recurring_lines(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near-duplicates.

    Null and empty texts count as duplicates of each other. Rows with a null ID are not clustered
    and are always kept. Ties on ID are broken by keeping one row with the smallest text value.
    """
    return drop_near_duplicates(docs, cluster_by_jaccard(docs, count_links=False))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, along with all their duplicates.

    The whole document is dropped because the text around a leaked question often contains the
    answer. Texts without words are kept, and nothing is dropped if the benchmark is empty.
    """
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting those columns if they exist.

    Null and empty texts have no tokens.
    """
    encoded_df = docs.withColumn("token_ids", Tokenizer(spark).encode("text")).drop(
        "text"
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared scratch storage."""
    scratch_dir = new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder that receives the tokens as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
