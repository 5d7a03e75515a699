"""A Merkle manifest of a corpus: one root that vouches for every document, and a short proof for each.

Each source has a tree over its documents, and one more tree joins the sources' roots. A tree is cut into aligned
blocks of a few levels. A block is one row that keeps each of its levels as one string of concatenated digests,
so a parent is the hash of a fixed-width substring, and a node's siblings are the substrings that flank it. The
blocks' roots are the nodes of the next tier of blocks. Everything is SQL, and only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.corpus import filter_by_keys
from modelyard.operators.joins import LookupTable, join_null_safe, salted_join
from modelyard.operators.ordering import with_row_numbers
from modelyard.operators.reshape import alias_columns
from modelyard.session import checkpoint

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64


@dataclass(frozen=True)
class TreeShape:
    """How many nodes share a parent, and how many levels one block spans. Only the former changes the digests."""

    arity: int = 3
    block_levels: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A parent needs at least two children, and a block at least one level."
            )

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_levels


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """The SHA-256 of the fields, each as '-' if null and else as ``<UTF-8 bytes>:<value>``, to keep them apart."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    framed = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return _sha256(F.concat(*framed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It is the manifest's only if the leaf is the recorded one."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _sha256(F.concat(step["left"], node, step["right"])),
    )


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's siblings, level by level and left to right."""
    return _sha256(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        )
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``source``, ``position``, ``leaf``, ``proof``, ``subroot`` and ``root``.

    A source's leaves ascend by id. While a level has several nodes, each run of ``arity`` of them becomes its hash;
    the last run may be shorter, even one node. The sources' subroots, in byte order, give the root likewise. The
    ``proof`` has the ``left`` and ``right`` siblings of each level. ``carry`` names further columns to return.

    A null source is a source of its own that comes first, and so does a null id within its source. Rows with one
    id are ordered by their leaves, and a repeated row is a leaf each time. Null and empty fields differ, a text
    is hashed whole however long it is, other columns are ignored, and no rows give no rows.
    """
    return build_manifest_from_leaves(docs, leaf_digest(fields), shape, carry)


def update_manifest(
    manifest: DataFrame,
    delivered: DataFrame,
    withdrawn: DataFrame | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """What ``build_manifest`` would give for a corpus after a delivery, without reading any text but the new ones.

    The ``delivered`` rows replace all entries with their source and id, or are added. Entries whose ``source`` and
    ``doc_id`` are in ``withdrawn`` go, but a delivered row always stays. The other leaves are taken on trust, and
    must be of the same ``fields``. Null sources and ids are values like any other, unknown withdrawals change
    nothing, other columns are ignored, and any table may be empty. Applying an update twice changes nothing more.
    """
    columns = F.col("source").cast("string").alias("source"), F.col("doc_id").cast(
        "long"
    ).alias("doc_id")
    key = F.struct(*columns).alias("key")
    fresh = checkpoint(delivered.select(*columns, leaf_digest(fields)))
    outdated = (
        fresh.select(key)
        if withdrawn is None
        else fresh.select(key).union(withdrawn.select(key))
    )
    kept = filter_by_keys(
        manifest.select(*columns, "leaf"),
        {"key": key},
        LookupTable(outdated.distinct()),
        "left_anti",
    )
    return build_manifest_from_leaves(kept.union(fresh), F.col("leaf"), shape)


def build_manifest_from_leaves(
    docs: DataFrame,
    leaf: Column,
    shape: TreeShape = TreeShape(),
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``build_manifest`` for rows whose ``leaf`` is given, as 64 hex digits."""
    member = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), *alias_columns(carry or {})
    ).alias("member")
    tree = F.col("source").cast("string").alias("tree")
    copy = F.monotonically_increasing_id().alias("copy")
    leaves = checkpoint(docs.select(tree, member, leaf.alias("node"), copy))
    tiers = _build_tiers(leaves, ["member.doc_id", "node", "copy"], shape)

    subroots = (
        blocks.filter(_fits_in_one_block(shape)).select(
            F.lit("").alias("tree"),
            F.struct(F.col("tree").alias("source"), F.lit(number).alias("tier")).alias(
                "member"
            ),
            _top_level().alias("node"),
        )
        for number, blocks in enumerate(tiers)
    )
    crown = _build_tiers(reduce(DataFrame.union, subroots), ["member.source"], shape)
    summit = "tree", "block", _proof_suffix(F.array(), _top_level(), _top_level())
    sources = _propagate_proofs(
        crown,
        [blocks.filter(_fits_in_one_block(shape)).select(*summit) for blocks in crown],
        shape,
    )

    ending = _proof_suffix(F.col("proof"), F.col("node"), F.col("root"))
    place = F.col("member.source").alias("tree"), F.lit(0).cast("long").alias("block")
    ends = checkpoint(sources.select("member.tier", *place, ending))
    proven = _propagate_proofs(
        tiers,
        [
            ends.filter(F.col("tier") == number).drop("tier")
            for number in range(len(tiers))
        ],
        shape,
    )
    return proven.select(
        "member.doc_id",
        F.col("tree").alias("source"),
        "position",
        F.col("node").alias("leaf"),
        "proof",
        "subroot",
        "root",
        *(F.col("member")[name].alias(name) for name in carry or {}),
    )


def audit_edits(
    docs: DataFrame,
    edited: Mapping[str, str],
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """The manifest of ``docs``, and whether each row still verifies once some fields come from other columns.

    ``edited`` maps a field to the column with its later value. Adds ``folded_root``, which the later row's leaf
    gives with the original siblings, and ``verified``. Odd rows are treated as by ``build_manifest``.
    """
    later = leaf_digest([edited.get(field, field) for field in fields])
    manifest = build_manifest(docs, fields, shape, {"later_leaf": later})
    folded = manifest.withColumn(
        "folded_root", compute_root_from_proof(F.col("later_leaf"), F.col("proof"))
    ).drop("later_leaf")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_copy(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Whether each row of a copy, or of any part of one, is ``verified`` as belonging to the corpus of ``root``.

    Only the root must be trusted: a forged manifest verifies nothing. There is one row per input row, with its
    ``doc_id`` and ``leaf``. A changed or unknown row is false, never null.
    """
    sound = (
        manifest.filter(compute_root_from_proof(F.col("leaf"), F.col("proof")) == root)
        .select("leaf")
        .distinct()
    )
    claimed = checkpoint(
        docs.select(F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf"))
    )
    found = salted_join(
        claimed, sound.withColumn("verified", F.lit(True)), ["leaf"], "left"
    )
    return found.select(
        "doc_id", "leaf", F.col("verified").isNotNull().alias("verified")
    )


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """What happened between two manifests of the same fields, without any text: ``source``, ``doc_id``, ``change``.

    A document is 'added' or 'removed' if only one manifest has its source and id, and 'changed' if both have them,
    but not with the same leaves equally often. So one that moved to another source is removed and added. Others
    have no row. Null sources and ids are values like any other, and either manifest may be empty.
    """
    key = ["source", "doc_id"]
    entries = old.select(*key, "leaf", F.lit(False).alias("is_new")).union(
        new.select(*key, "leaf", F.lit(True))
    )
    sides = F.count_if(~F.col("is_new")).alias("before"), F.count_if("is_new").alias(
        "after"
    )
    change = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(F.some(F.col("before") != F.col("after")), "changed")
    )
    return (
        entries.groupBy(*key, "leaf")
        .agg(*sides)
        .groupBy(*key)
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _slice_level(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` neighbouring digests of a level from number ``first`` on; fewer at the level's end."""
    return F.substring(
        level, first * _DIGEST_HEX_LENGTH + 1, F.lit(count) * _DIGEST_HEX_LENGTH
    )


def _int_div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor))


def _top_level() -> Column:
    return F.element_at("levels", -1)


def _fits_in_one_block(shape: TreeShape) -> Column:
    return F.col("size") <= shape.block_nodes


def _proof_suffix(proof: Column, subroot: Column, root: Column) -> Column:
    """What lies above a block: the rest of its nodes' proofs, and the roots that they lead to."""
    steps = proof.cast("array<struct<left: string, right: string>>")
    return F.struct(
        steps.alias("proof"), subroot.alias("subroot"), root.alias("root")
    ).alias("above")


def _build_tiers(
    leaves: DataFrame, order: Sequence[str], shape: TreeShape
) -> list[DataFrame]:
    """The stored blocks of each ``tree``, lowest tier first. A tree ends in the tier where it is one block."""
    nodes = with_row_numbers(leaves, ["tree"], order, "position", "size").withColumn(
        "position", F.col("position") - 1
    )
    tiers = []
    while True:
        tiers.append(checkpoint(_blocks(nodes, shape)))
        nodes = (
            tiers[-1]
            .filter(~_fits_in_one_block(shape))
            .select(
                "tree",
                F.lit(0).alias("member"),
                _top_level().alias("node"),
                F.col("block").alias("position"),
                (_int_div(F.col("size") - 1, shape.block_nodes) + 1).alias("size"),
            )
        )
        if nodes.isEmpty():
            return tiers


def _blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Gather each aligned run of nodes into a row with its ``members`` and its ``levels``, lowest first."""

    def with_parents(levels: Column, span: Column) -> Column:
        level = F.element_at(levels, -1)
        firsts = F.sequence(
            F.lit(0),
            _int_div(F.octet_length(level), _DIGEST_HEX_LENGTH).cast("int") - 1,
            F.lit(shape.arity),
        )
        parents = F.array_join(
            F.transform(
                firsts, lambda first: _sha256(_slice_level(level, first, shape.arity))
            ),
            "",
        )
        # A lone node at a tree's edge is hashed again, but not once it stands for the whole tree.
        return F.when(F.col("size") > span, F.array_append(levels, parents)).otherwise(
            levels
        )

    in_order = F.sort_array(
        F.collect_list(F.struct("position", "node", "member"))
    ).alias("run")
    runs = nodes.groupBy(
        "tree", _int_div(F.col("position"), shape.block_nodes).alias("block"), "size"
    ).agg(in_order)
    spans = F.lit([shape.arity**level for level in range(shape.block_levels)])
    levels = F.aggregate(spans, F.array(F.array_join("run.node", "")), with_parents)
    return runs.select(
        "tree",
        "block",
        "size",
        F.col("run.member").alias("members"),
        levels.alias("levels"),
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], ends: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """The leaves with their whole proofs. ``ends`` has, for each tier, what lies above the trees that end in it."""
    nodes = None
    for blocks, above in zip(reversed(tiers), reversed(ends), strict=True):
        if nodes is not None:
            ending = _proof_suffix(F.col("proof"), F.col("subroot"), F.col("root"))
            above = above.union(
                nodes.select("tree", F.col("position").alias("block"), ending)
            )
        nodes = _explode_block_proofs(
            join_null_safe(blocks, above.hint("merge"), ["tree", "block"]), shape
        )
    return nodes


def _explode_block_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """One row per node of the blocks' lowest level. Its siblings flank its ancestor in each level but the top."""

    def siblings(height: int) -> Column:
        level = F.get("levels", height)
        ancestor = _int_div(F.col("index"), shape.arity**height).cast("int")
        before = ancestor % shape.arity
        left = _slice_level(level, ancestor - before, before)
        right = _slice_level(level, ancestor + 1, shape.arity - 1 - before)
        return F.struct(left.alias("left"), right.alias("right"))

    steps = F.slice(
        F.array(*map(siblings, range(shape.block_levels))), 1, F.size("levels") - 1
    )
    return blocks.select("*", F.posexplode("members").alias("index", "member")).select(
        "tree",
        "member",
        (F.col("block") * shape.block_nodes + F.col("index")).alias("position"),
        _slice_level(F.col("levels")[0], F.col("index"), 1).alias("node"),
        F.concat(steps, "above.proof").alias("proof"),
        "above.subroot",
        "above.root",
    )
