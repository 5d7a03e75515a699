"""Tests that the manifest matches a reference Merkle tree and that its proofs detect every change."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs, merkle
from modelyard.llm.corpus import TABLE_SCHEMAS
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import add_file, read_arrow_table, collect_records


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    values = (row.get(name) for name in merkle.LEAF_FIELDS)
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root of the nodes and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % arity
            proof.append(
                {
                    "left": "".join(nodes[start:position]),
                    "right": "".join(nodes[position + 1 : start + arity]),
                }
            )
        nodes = [
            digest("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Yield (input row, manifest entry) pairs in manifest order."""

    def sort_key(row):
        source = row.get("source")
        doc_id = row.get("doc_id")
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in itertools.groupby(
            sorted(rows, key=sort_key), lambda row: row.get("source")
        )
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs, strict=True
    ):
        for position, (row, proof) in enumerate(zip(group, proofs, strict=True)):
            key_fields = {
                "doc_id": row.get("doc_id"),
                "source": row.get("source"),
                "position": position,
            }
            yield row, {
                **key_fields,
                "leaf": leaf_of(row),
                "proof": proof + subroot_proof,
                "subroot": subroot,
                "root": root,
            }


def assert_matches_reference_manifest(manifest, rows, arity=3):
    def index_by_position(entries):
        return {(entry["source"], entry["position"]): entry for entry in entries}

    actual = collect_records(manifest)
    assert len(actual) == len(rows)
    assert index_by_position(actual) == index_by_position(
        entry for _, entry in reference_manifest(rows, arity)
    )


def make_edge_case_rows():
    """Build sources with sizes at and around block boundaries. The last two names sort in reverse order in UTF-16."""
    sizes = {
        None: 4,
        "": 1,
        "A": 2,
        "a": 3,
        "b": 9,
        "c": 10,
        "d": 27,
        "e": 28,
        "hot": 82,
        "～": 1,
        "\U0001f695": 5,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        {
            "doc_id": n * 37 % 211 - 50,
            "text": EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
            "source": source,
            "n_chars": n % 5 or None,
        }
        | {"lang": [None, "", "-", "en"][n % 4]}
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[60],
        rows[60],
        {**rows[60], "text": generate_text(2000, 0) * 300},
        {},
        {"source": "A", "text": "x"},
    ]


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 4), (3, 2), (2, 3)])
def test_manifest_matches_reference_for_any_tree_shape(
    spark, as_if_large, arity, block_levels
):
    docs = create_small_dataframe(
        spark, make_edge_case_rows(), TABLE_SCHEMAS["documents"]
    ).coalesce(3)
    docs = with_clashing_columns(
        docs, "tree", "node", "member", "position", "leaf", "root", "copy"
    )
    assert_matches_reference_manifest(
        merkle.build_manifest(docs, shape=merkle.TreeShape(arity, block_levels)),
        make_edge_case_rows(),
        arity,
    )


def test_single_document_leaf_equals_root(spark):
    [entry] = merkle.build_manifest(
        create_small_dataframe(
            spark, [{"doc_id": 7, "text": "é"}], TABLE_SCHEMAS["documents"]
        )
    ).collect()
    assert (
        entry.leaf == entry.subroot == entry.root == digest("1:7---2:é")
        and entry.proof == []
    )


def test_stored_manifest_verifies_only_unchanged_rows(spark, tiny_dir):
    rows = read_arrow_table(tiny_dir, "documents").to_pylist()
    manifest = jobs.document_manifest(spark, tiny_dir)
    assert_matches_reference_manifest(manifest, rows)
    modified_row = {**rows[1], "text": rows[1]["text"] + " "}
    copy_df = create_small_dataframe(
        spark,
        [rows[0], rows[0], modified_row, {**rows[2], "lang": None}, {}],
        TABLE_SCHEMAS["documents"],
    )
    # Forge an entry for the test: it has the modified row's leaf hash, but its proof cannot reproduce the root.
    forged_manifest = manifest.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 1, leaf_of(modified_row)).otherwise(F.col("leaf")),
    )
    results = collect_records(
        merkle.verify_copy(copy_df, forged_manifest, manifest.first().root), "doc_id"
    )
    assert [(row["doc_id"], row["verified"]) for row in results] == [
        (None, False),
        (0, True),
        (0, True),
        (1, False),
        (2, False),
    ]


def test_audit_flags_exactly_the_modified_rows(spark):
    docs = create_small_dataframe(
        spark, make_edge_case_rows(), TABLE_SCHEMAS["documents"]
    ).withColumn("later", F.trim("text"))
    audited_df = merkle.audit_edits(docs, {"text": "later"})
    leaf_text_pairs = [
        (leaf_of(row), row.get("text") or "") for row in make_edge_case_rows()
    ]
    expected = sorted((leaf, text.strip(" ") == text) for leaf, text in leaf_text_pairs)
    assert sorted(audited_df.select("leaf", "verified").collect()) == expected
    assert "Python" not in audited_df._jdf.queryExecution().executedPlan().toString()


def test_incremental_update_matches_full_rebuild(spark, as_if_large):
    def create_df(rows):
        return with_clashing_columns(
            create_small_dataframe(spark, rows, TABLE_SCHEMAS["documents"]).coalesce(2),
            "key",
            "leaf",
        )

    def get_key(row):
        return row.get("source"), row.get("doc_id")

    rows = make_edge_case_rows()
    entries = create_small_dataframe(
        spark,
        [(*get_key(row), leaf_of(row)) for row in rows],
        "source string, doc_id long, leaf string",
    )
    upserts = [
        {**rows[60], "text": "mended"},
        {"text": "no key"},
        *[{"source": "new", "doc_id": 1}] * 2,
        rows[9],
    ]
    deletes = [
        rows[0],
        rows[4],
        rows[4],
        rows[9],
        {"source": "A"},
        {"source": "unknown", "doc_id": 3},
    ]
    unchanged = [
        row for row in rows if get_key(row) not in set(map(get_key, upserts + deletes))
    ]
    assert_matches_reference_manifest(
        merkle.update_manifest(entries, create_df(upserts), create_df(deletes)),
        unchanged + upserts,
    )


def test_incremental_batches_produce_full_corpus_manifest(spark, tiny_dir, tmp_path):
    corpus = read_arrow_table(tiny_dir, "documents")
    previous_dir = None
    for index, batch in enumerate([corpus[:0], corpus[:120], corpus[100:], corpus[:0]]):
        folder = add_file(tmp_path / str(index), "documents", batch)
        manifest = jobs.document_manifest(
            spark, folder, folder, previous_dir=previous_dir
        )
        previous_dir = folder
    assert_matches_reference_manifest(manifest, corpus.to_pylist())
    with pytest.raises(ValueError, match="another output folder"):
        jobs.document_manifest(spark, folder, folder, previous_dir=f"{folder}/")


def test_diff_reports_added_removed_and_changed_documents(spark):
    def make_manifest(rows):
        records = (
            {"source": source, "doc_id": doc_id, "text": text}
            for source, doc_id, text in rows
        )
        return merkle.build_manifest(
            create_small_dataframe(spark, records, TABLE_SCHEMAS["documents"])
        )

    def collect_changes(before, after):
        return [
            tuple(row.values())
            for row in collect_records(
                merkle.diff_manifests(before, after), "source", "doc_id"
            )
        ]

    common_rows = [
        ("a", 1, "kept"),
        ("a", 1, "kept"),
        (None, 7, None),
        ("a", 3, "repeated later"),
    ]
    old = make_manifest(
        [*common_rows, ("a", 2, ""), ("a", 4, "moved"), (None, None, "x")]
    )
    new = make_manifest(
        [
            *common_rows,
            ("a", 2, None),
            ("b", 4, "moved"),
            (None, None, "y"),
            common_rows[-1],
        ]
    )
    assert collect_changes(old, new) == [
        (None, None, "changed"),
        ("a", 2, "changed"),
        ("a", 3, "changed"),
        ("a", 4, "removed"),
        ("b", 4, "added"),
    ]
    assert (
        collect_changes(old, old) == []
        and [row[2] for row in collect_changes(old.limit(0), new)] == ["added"] * 6
    )
