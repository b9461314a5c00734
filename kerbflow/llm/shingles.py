"""Compare texts by their word shingles, using only built-in Spark functions.

Tokenization and shingling match `words.Words`, so a pair accepted here is also accepted by the
Jaccard join, and a text flagged here is also flagged by decontamination. Text DataFrames have
`text_hash` and `text` columns.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    col,
    collect_set,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from kerbflow.functions.values import let
from kerbflow.llm.words import WORD
from kerbflow.operators.checkpoints import (
    materialize,
    materialize_with_metrics,
    broadcast_if_small,
)
from kerbflow.operators.skew import SALT_COLUMN, join_lookup, salt_hot_keys

# Number of bins in a MinHash sketch. Each bin holds its minimum shingle hash.
_SKETCH_BINS = 24
# A text that is the `other` side of more pairs than this is salted across multiple tasks.
_PAIRS_PER_TASK = 256


def split_words(text: Column | str) -> Column:
    """Split a text into words, lowercasing only A-Z."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD), 0)


def filter_referenced_texts(
    texts: DataFrame, references: DataFrame, *columns: str
) -> DataFrame:
    """Keep the `texts` whose hash appears in any of the given columns of `references`."""
    hashes = references.select(explode(array(*columns)).alias("text_hash")).distinct()
    return texts.join(broadcast_if_small(hashes), "text_hash", "left_semi")


def find_texts_with_windows(
    texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return the `text_hash` of each text that contains `window` consecutive words of an item.

    Items shorter than `window` must match in full.
    """
    tokenized = _with_words(items).withColumn(
        "size", least(F.size("words"), lit(window))
    )
    item_shingles, metrics = materialize_with_metrics(
        _hash_shingles(tokenized, col("size")).select("run", "size").distinct(),
        sizes=collect_set("size"),
    )
    sizes = explode(lit(metrics["sizes"]).cast("array<int>"))
    text_shingles = _hash_shingles(
        _with_words(texts, "text_hash").withColumn("size", sizes), col("size")
    )
    matches = join_lookup(
        text_shingles, item_shingles, ["run"], ["text_hash"], "left_semi"
    )
    return matches.select("text_hash").distinct()


def filter_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Keep the `pairs` (`one`, `other`) whose MinHash similarity is at least `threshold / 2`.

    This does not shuffle any text. At a similarity of 0.8, the false negative rate is 1 in 100,000.
    """
    bin_id = pmod("run", _SKETCH_BINS)
    min_hashes = (F.min(when(bin_id == i, F.hash("run"))) for i in range(_SKETCH_BINS))
    shingles = _hash_shingles(
        _with_words(filter_referenced_texts(texts, pairs, "one", "other"), "text_hash"),
        lit(size),
    )
    sketches = materialize(shingles.groupBy("text_hash").agg(array(*min_hashes)))
    n_equal_bins = F.size(array_remove(zip_with("own", "theirs", equal_null), False))
    candidates = _join_pair_values(pairs, sketches).filter(
        n_equal_bins >= _SKETCH_BINS * threshold / 2
    )
    return materialize(candidates.select("one", "other"))


def filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Keep the `pairs` (`one`, `other`) whose Jaccard similarity is at least `threshold`.

    Similarity is computed over shingles of `size` words. The `other` column may be heavily skewed.
    Texts with no words never match.
    """

    def build_shingle_set(words: Column) -> Column:
        starts = _firsts(words, lit(size))
        hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, size)))
        return when(F.size(words) > 0, array_distinct(hashes))

    def compute_jaccard(sets: Column) -> Column:
        total = array_size(sets[0]) + array_size(sets[1])
        return let(
            F.size(array_intersect(sets[0], sets[1])),
            lambda overlap: overlap / (total - overlap),
        )

    referenced = filter_referenced_texts(texts, pairs, "one", "other").select(
        "text_hash", "text"
    )
    text_pairs = _join_pair_values(pairs, referenced.dropDuplicates(["text_hash"]))
    sets = transform(
        array(split_words("own"), split_words("theirs")), build_shingle_set
    )
    return materialize(
        text_pairs.filter(let(sets, compute_jaccard) >= threshold).select(
            "one", "other"
        )
    )


def _with_words(texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Tokenize texts into a `words` column and drop those with no words.

    Wrapping the expression in a generator (`explode`) makes Spark evaluate it only once.
    """
    tokenized = texts.select(
        *keep_columns, explode(array(split_words("text"))).alias("words")
    )
    return tokenized.filter(F.size("words") > 0)


def _firsts(words: Column, size: Column) -> Column:
    return sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))


def _hash_shingles(tokenized: DataFrame, size: Column) -> DataFrame:
    """Return one row per `size`-word shingle, hashed in `run`. A shorter text is one shingle."""
    exploded = tokenized.withColumn("first", explode(_firsts(col("words"), size)))
    return exploded.withColumn("run", xxhash64(F.slice("words", "first", size))).drop(
        "words"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join (text hash, value) rows to both sides of each pair, as `own` and `theirs`."""
    other_values = values.toDF("other", "theirs")
    salted_pairs, salted_values = salt_hot_keys(
        pairs, other_values, ["other"], ["one"], _PAIRS_PER_TASK
    )
    return salted_pairs.join(values.toDF("one", "own"), "one").join(
        salted_values, ["other", SALT_COLUMN]
    )
