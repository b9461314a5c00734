"""Remove recurring lines without breaking downstream deduplication and decontamination.

A near duplicate is no longer detected once the lines it shares with its original are removed, and
a document that loses a leaked benchmark question looks clean while still containing the answer.
Both should be dropped as whole documents, so their lines are preserved here. All steps use built-in
Spark functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    octet_length,
    struct,
)

from kerbflow.llm.components import connected_components
from kerbflow.llm.documents import doc_key
from kerbflow.llm.line_dedup import TemplateTree, find_recurring_lines, remove_lines
from kerbflow.llm.shingles import (
    find_texts_with_windows,
    filter_candidate_pairs,
    filter_referenced_texts,
    filter_similar_pairs,
)
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.skew import join_lookup


def drop_unprotected_recurring_lines(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Remove recurring lines that already appear in an earlier text, with these exceptions:

    - A text sharing `window` consecutive words with a `benchmark` item keeps all its lines.
    - Texts in a near-duplicate cluster, linked by Jaccard similarity of at least `threshold`, keep
      lines that first appear in that cluster. If removing the other lines would break a link, all
      of these texts are left unchanged.
    - Cluster protection does not apply to a text that mostly first appears outside the cluster,
      since its similarity comes only from boilerplate. Nor does it apply to a text without its
      own id.

    Null texts stay null and exact duplicates stay identical. Other columns pass through unchanged,
    except for `n_chars`. Either input may be empty.
    """
    recurring_lines = materialize(
        find_recurring_lines(docs, tree).selectExpr(
            "doc_key",
            "doc_key.text_hash",
            "line_no",
            "first",
            "xxhash64(template) AS template",
        )
    )
    texts = docs.select("doc_id", "text", doc_key()["text_hash"].alias("text_hash"))
    dup_lines = recurring_lines.withColumn("source", col("first.text_hash")).filter(
        "source != text_hash"
    )
    contaminated = find_texts_with_windows(
        filter_referenced_texts(texts, dup_lines, "text_hash"), benchmark, window
    )
    dup_lines = join_lookup(
        dup_lines, contaminated, ["text_hash"], ["doc_key"], "left_anti"
    )

    candidates = filter_candidate_pairs(
        _shared_template_pairs(recurring_lines), texts, threshold, shingle_words
    )
    links = filter_similar_pairs(candidates, texts, threshold, shingle_words)
    clusters = connected_components(links.toDF("node", "other")).toDF(
        "text_hash", "class"
    )
    for lookup in (clusters, clusters.toDF("source", "source_class")):
        dup_lines = join_lookup(
            dup_lines, lookup, lookup.columns[:1], ["doc_key"], "left"
        )
    is_external = expr("coalesce(class != source_class, true) AS is_foreign")
    dup_lines = materialize(
        dup_lines.select("doc_key", "text_hash", "line_no", "class", is_external)
    )

    members = filter_referenced_texts(texts, clusters, "text_hash").withColumn(
        "whole", octet_length("text")
    )
    cleaned = materialize(
        remove_lines(members, dup_lines.filter("is_foreign AND class IS NOT NULL"))
    )
    unprotected = cleaned.filter("2 * octet_length(text) < whole").select("text_hash")
    near_dups = materialize(clusters.join(unprotected, "text_hash", "left_anti"))
    broken_clusters = _find_clusters_with_lost_links(
        links, near_dups, cleaned, threshold, shingle_words
    )
    protected = join_lookup(
        near_dups, broken_clusters, ["class"], ["text_hash"], "left"
    ).selectExpr("text_hash", "is_fragile IS NOT NULL AS keeps_all")
    flagged = join_lookup(dup_lines, protected, ["text_hash"], ["doc_key"], "left")
    return remove_lines(
        docs, flagged.filter("keeps_all IS NULL OR (is_foreign AND NOT keeps_all)")
    )


def _shared_template_pairs(recurring_lines: DataFrame) -> DataFrame:
    """Pair each text containing a template with that template's first text and its hub.

    The hub is the text with the most recurring lines. In a group of variants, it is the original
    from which the others were derived.
    """
    line_counts = recurring_lines.groupBy("doc_key").agg(
        count_distinct("line_no").alias("lines")
    )
    doc_templates = (
        recurring_lines.select("doc_key", "template", "first")
        .distinct()
        .join(line_counts, "doc_key")
    )
    hub = F.max(struct("lines", "doc_key"))["doc_key"].alias("hub")
    with_hub = join_lookup(
        doc_templates,
        doc_templates.groupBy("template").agg(hub),
        ["template"],
        ["doc_key"],
    )
    return materialize(
        with_hub.filter("doc_key.text_hash != first.text_hash")
        .withColumn("partner", explode(array("first", "hub")))
        .filter(
            "doc_key.doc_id != partner.doc_id AND doc_key.text_hash != partner.text_hash"
        )
        .selectExpr("doc_key.text_hash AS one", "partner.text_hash AS other")
        .distinct()
    )


def _find_clusters_with_lost_links(
    links: DataFrame,
    near_dups: DataFrame,
    cleaned: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Return each cluster (`class`) where cleaning takes a linked pair below `threshold`."""
    modified_flags = cleaned.selectExpr(
        "text_hash", "octet_length(text) < whole"
    ).distinct()
    nodes = near_dups.join(modified_flags, "text_hash")
    links_with_left = links.join(nodes.toDF("one", "class", "is_cut"), "one")
    right_nodes = nodes.drop("class").toDF("other", "is_other_cut")
    joined = join_lookup(links_with_left, right_nodes, ["other"], ["one"]).filter(
        "is_cut OR is_other_cut"
    )
    affected_links = materialize(joined.select("one", "other", "class"))
    intact_links = filter_similar_pairs(
        affected_links, cleaned, threshold, shingle_words
    )
    lost_links = affected_links.join(intact_links, ["one", "other"], "left_anti")
    return lost_links.selectExpr("class", "true AS is_fragile").distinct()
