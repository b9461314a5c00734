"""Small synthetic corpora and reference implementations of tokenization and clustering."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri po de an el or ü é".split()
_STOP_WORDS = "the of and to in a is".split()


def prose(seed: int, length: int = 120) -> str:
    """Generate a single line of `length` synthetic words, grouped into sentences."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if position % 3 == 2 else random_word
        return {0: word.capitalize(), 9: f"{word}."}.get(position % 10, word)

    return " ".join(map(generate_word, range(length)))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return `text` with `mark` appended to the words at the given positions."""
    return " ".join(
        word + mark if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable, *extra_cols: str) -> DataFrame:
    """Build a DataFrame from texts or (`doc_id`, `text`) pairs, with `extra_cols` set to "mine"."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)
    return df.select("*", *(lit("mine").alias(name) for name in extra_cols))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def word_matches(text: str | None) -> list[re.Match]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def windows(text: str | None, ngram_size: int) -> set[tuple]:
    words = [match[0] for match in word_matches(text)]
    return {
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size, 0) + 1)
    } - {()}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
