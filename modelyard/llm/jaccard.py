"""Exact Jaccard similarity self-join on the word n-grams of documents, using prefix trees.

Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct n-grams, or its
whole word sequence if it has fewer than ``ngram_size`` words. Two documents match if their sets have a similarity
of at least ``threshold_pct`` percent. A document with no words, null text or a null id matches nothing.

Elements are sorted by ascending frequency (see ``shingles``). The overlap of two sets is at most the remaining
weight from their first common element onwards, so each element gives an upper bound on the size of a matching
set (the ``reach`` column). Only a set's first few elements, its *prefix*, can start a match. Those whose bound is
at least the set's own size form its *core*, and a match's first common element is always in the smaller set's core.

Each set is indexed in one size-bounded tree, grouped with similar sets by the ``family`` key, and probes trees in
which its prefix intersects a core. Candidate pairs are never materialized as rows; only verified matches are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import ragged
from modelyard.llm.components import connected_components
from modelyard.llm.corpus import filter_by_keys
from modelyard.llm.prefix_tree import OrderedSet, PrefixTree
from modelyard.llm.shingles import build_shingle_sets
from modelyard.operators.joins import LookupTable
from modelyard.session import checkpoint

# Target number of elements per tree, and per batch of probes that one task runs against it.
ELEMENTS_PER_TREE = 200_000
_ELEMENTS_PER_SET = 200

# A component with more sets than this gets its own ``family`` key.
LARGE_COMPONENT = 64


def find_near_duplicate_groups(
    docs: DataFrame, ngram_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for each input row.

    The first pass probes only the best candidate tree for each prefix element, which connects most of a
    near-duplicate group in time linear in its size. The second pass runs every probe that could still merge two
    components, so the result equals that of an all-pairs comparison.

    Rows with the same id share a component, a null id gets a null component, and empty input gives empty output.
    """
    _validate_params(ngram_size, threshold_pct)
    documents, sets = build_shingle_sets(docs, ngram_size, threshold_pct)
    duplicate_edges = documents.select("doc_id", "representative")
    trees = _assign_trees(_with_singleton_components(sets))
    edges = _search(
        trees,
        _build_initial_probes(trees, threshold_pct),
        threshold_pct,
        all_links=False,
    )
    components = connected_components(duplicate_edges.union(edges.drop("overlap")))

    trees = _assign_trees(_with_components(sets, components))
    probes = checkpoint(_build_exhaustive_probes(trees, threshold_pct))
    if not probes.isEmpty():
        edges = _search(trees, probes, threshold_pct, all_links=False)
        components = connected_components(components.union(edges.drop("overlap")))
    labelled = LookupTable(components.withColumnRenamed("node", "doc_id")).attach(
        documents, ["doc_id"]
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return labelled.select("doc_id", F.col("size").alias("n_shingles"), component_id)


def find_similar_pairs(
    docs: DataFrame, ngram_size: int = 5, threshold_pct: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its ``representative``, the minimum id among its documents. Each pair has a ``doc_id``,
    a greater ``other_id`` and their ``overlap`` in n-grams. The number of pairs is quadratic in the size of a
    near-duplicate group, so use ``find_near_duplicate_groups`` if only the groups are needed.
    """
    _validate_params(ngram_size, threshold_pct)
    documents, sets = build_shingle_sets(docs, ngram_size, threshold_pct)
    trees = _assign_trees(_with_singleton_components(sets))
    edges = _search(
        trees,
        _build_exhaustive_probes(trees, threshold_pct),
        threshold_pct,
        all_links=True,
    )
    id_cols = F.least("label", "other").alias("doc_id"), F.greatest(
        "label", "other"
    ).alias("other_id")
    pairs = edges.select(*id_cols, "overlap").distinct()
    return pairs, documents.select(
        "doc_id", F.col("size").alias("n_shingles"), "representative"
    )


def drop_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Deduplicate to one row per component, keeping the row with the minimum id and breaking ties by minimum text.

    All columns are preserved, and rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, ngram_size, threshold_pct).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    duplicate_ids = LookupTable(
        id_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    key = {"doc_id": F.col("doc_id").cast("long")}
    unique_docs = filter_by_keys(docs, key, duplicate_ids, "left_anti")
    tied_ids = duplicate_ids.table.filter("stays")
    if tied_ids.isEmpty():
        return unique_docs
    min_text_row = F.min_by(F.struct("*"), F.struct("text")).alias("document")
    deduplicated = (
        filter_by_keys(docs, key, LookupTable(tied_ids), "left_semi")
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _validate_params(ngram_size: int, threshold_pct: int) -> None:
    if ngram_size < 1 or not 1 <= threshold_pct <= 100:
        raise ValueError(
            "An n-gram needs at least one word, and the similarity is 1 to 100 percent."
        )


def _with_singleton_components(sets: DataFrame) -> DataFrame:
    return sets.withColumns(
        {"component": F.col("doc_id"), "members": F.lit(1).cast("long")}
    )


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's ``component`` and ``members``, which is the set count for large components and 1 otherwise."""
    labelled = LookupTable(components.withColumnRenamed("node", "doc_id")).attach(
        sets, ["doc_id"]
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    large_components = (
        labelled.groupBy("component")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > LARGE_COMPONENT)
    )
    return (
        LookupTable(large_components)
        .attach(labelled, ["component"])
        .fillna({"members": 1})
    )


def _assign_trees(sets: DataFrame) -> DataFrame:
    """Add the ``family`` partition key, its number of salt buckets (``trees``) and each set's bucket (``tree``)."""
    partition_key = F.when(F.col("members") > 1, F.xxhash64("component")).otherwise(
        F.col("min_hash")
    )
    keyed_sets = sets.withColumns(
        {"family": partition_key, "load": F.size("items") + _ELEMENTS_PER_SET}
    )
    return checkpoint(
        _assign_salt(
            keyed_sets,
            _compute_salt_counts(keyed_sets, ["family"], "trees"),
            ["family"],
            "trees",
            "tree",
        )
    )


def _compute_salt_counts(
    rows: DataFrame, key: list[str], count_col: str
) -> LookupTable:
    salt_counts = rows.groupBy(*key).agg(
        F.ceil(F.sum("load") / ELEMENTS_PER_TREE).alias(count_col)
    )
    return LookupTable(salt_counts.filter(F.col(count_col) > 1))


def _assign_salt(
    rows: DataFrame, salt_counts: LookupTable, key: list[str], count: str, salt_col: str
) -> DataFrame:
    salt = F.pmod(F.xxhash64(F.lit(salt_col), "row"), F.col(count))
    return salt_counts.attach(rows, key).fillna({count: 1}).withColumn(salt_col, salt)


def _explode_prefixes(trees: DataFrame, threshold_pct: int) -> DataFrame:
    """Explode each set into one row per prefix element, with the maximum size of a matching set as ``reach``."""
    prefix = F.filter(
        "items", lambda item: 100 * item.remaining >= threshold_pct * F.col("size")
    )
    exploded = trees.select(
        "row",
        "size",
        "component",
        "members",
        "family",
        "tree",
        "trees",
        F.inline(prefix),
    )
    return exploded.withColumn(
        "reach",
        F.floor(F.col("remaining") * (100 + threshold_pct) / threshold_pct)
        - F.col("size"),
    )


def _is_core_element() -> Column:
    return F.col("reach") >= F.col("size")


def _build_initial_probes(trees: DataFrame, threshold_pct: int) -> DataFrame:
    """Build probes for each set's own tree and, per prefix element, the tree of the smallest set with it in its core."""
    prefixes = _explode_prefixes(trees, threshold_pct)
    smallest_set = F.min(F.struct("size", "family", "tree")).alias("best")
    smallest_by_element = (
        prefixes.filter(_is_core_element()).groupBy("element").agg(smallest_set)
    )
    candidates = (
        LookupTable(smallest_by_element)
        .attach(prefixes, ["element"], "inner")
        .filter(F.col("best.size") <= F.col("reach"))
    )
    return (
        candidates.select("row", "best.family", "best.tree")
        .union(trees.select("row", "family", "tree"))
        .distinct()
    )


def _build_exhaustive_probes(trees: DataFrame, threshold_pct: int) -> DataFrame:
    """Build probes for all trees of every ``family`` in which a set could match a set from another component."""
    prefixes = _explode_prefixes(trees, threshold_pct).withColumn(
        "standing", F.struct("members", "component")
    )
    inverted_index = (
        prefixes.filter(_is_core_element())
        .groupBy(
            "element",
            F.col("family").alias("target"),
            F.col("trees").alias("target_trees"),
        )
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.min("standing").alias("lowest"),
            F.max("standing").alias("highest"),
        )
    )
    size_filter = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )
    # When two cores intersect, either set could find the match, so only the one in the smaller component probes.
    should_probe = (F.col("standing") < F.col("highest")) | (
        ~_is_core_element() & (F.col("standing") > F.col("lowest"))
    )
    candidates = (
        LookupTable(inverted_index)
        .attach(prefixes, ["element"], "inner")
        .filter(size_filter & should_probe)
    )
    targets = candidates.select(
        "row", F.col("target").alias("family"), "target_trees"
    ).distinct()
    return targets.select("row", "family", _explode_range("target_trees").alias("tree"))


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _search(
    trees: DataFrame, probes: DataFrame, threshold_pct: int, all_links: bool
) -> DataFrame:
    """Run the probes. To handle skew, a heavily probed tree is replicated and its probes are salted by ``portion``."""
    key = ["family", "tree"]
    probes = checkpoint(probes.join(trees.select("row", "load"), "row"))
    salt_counts = _compute_salt_counts(probes, key, "portions")
    set_cols = ["component", "size", "items.frequency", "items.element", "items.weight"]
    probe_side = _assign_salt(probes, salt_counts, key, "portions", "portion").join(
        trees.drop(*key), "row"
    )
    probed_trees = trees.join(probes.select(*key).distinct(), key, "left_semi")
    build_side = salt_counts.attach(probed_trees, key).fillna({"portions": 1})
    combined = build_side.select(
        *key,
        _explode_range("portions").alias("portion"),
        *set_cols,
        F.lit(True).alias("stored"),
    ).union(probe_side.select(*key, "portion", *set_cols, F.lit(False)))
    return combined.groupBy(*key, "portion").applyInArrow(
        lambda table: _search_tree(table, threshold_pct, all_links),
        "label long, other long, overlap long",
    )


def _search_tree(table: pa.Table, threshold_pct: int, all_links: bool) -> pa.Table:
    """Return all edges between distinct labels with their overlaps if ``all_links``, otherwise only spanning edges."""
    sets, weights = _to_ranked_sets(table)
    stored_flags = table["stored"].to_pylist()
    tree = PrefixTree(
        [s for s, is_stored in zip(sets, stored_flags, strict=True) if is_stored],
        weights,
        threshold_pct,
    )
    probes = [
        s for s, is_stored in zip(sets, stored_flags, strict=True) if not is_stored
    ]
    if all_links:
        matches = (
            (probe.label, member.label, overlap)
            for probe in probes
            for member, overlap in tree.similar_to(probe)
        )
        edges = [edge for edge in matches if edge[0] != edge[1]]
    else:
        for probe in probes:
            tree.connect(probe)
        edges = [(label, other, 0) for label, other in tree.connections()]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 3).T), ["label", "other", "overlap"]
    )


def _to_ranked_sets(table: pa.Table) -> tuple[list[OrderedSet], np.ndarray]:
    """Return the sets with elements encoded as dense ranks in the global sort order, and the weight of each rank."""
    list_arrays = [
        table[name].combine_chunks() for name in ("weight", "element", "frequency")
    ]
    sort_keys = [values.flatten().to_numpy() for values in list_arrays]
    order = np.lexsort(sort_keys)
    run_offsets = ragged.run_offsets(*(key[order] for key in sort_keys))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = ragged.segment_ids(run_offsets)
    ranks_per_set = np.split(
        ranks, np.cumsum(list_arrays[0].value_lengths().to_numpy())[:-1]
    )
    sets = list(
        map(
            OrderedSet,
            table["component"].to_pylist(),
            table["size"].to_pylist(),
            ranks_per_set,
        )
    )
    return sets, sort_keys[0][order[run_offsets[:-1]]]
