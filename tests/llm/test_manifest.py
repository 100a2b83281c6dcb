import hashlib
import itertools
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from reelwise.llm import jobs
from reelwise.llm.manifest import Manifest, RowFormat, build_manifest, verify_proofs
from reelwise.llm.merkle import PROOF_TYPE, TreeShape
from reelwise.operators import ordering
from reelwise.sources.folders import materialize
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    table,
)
from tests.support import Stopped, FailingTableFolder, sample_data_dir, to_sorted_tuples

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def fold(node, proof):
    for left, right in proof:
        node = sha256_hex(*left, node, *right)
    return node


def reference_merkle_tree(nodes, arity):
    """Build a Merkle tree in memory and return its root and the proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // arity], position % arity
            proof.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return the root and a mapping from each row to its first occurrence's subroot and proof."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in itertools.groupby(sorted(rows, key=sort_key), lambda r: r[1])
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    proofs_by_row = {}
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            proofs_by_row.setdefault(row, (subroot, proof + subroot_proof))
    return root, proofs_by_row


def make_edge_case_rows():
    # The last two sources would sort in the opposite order by UTF-16 code unit.
    sizes = {
        None: 4,
        "": 1,
        "a": 100,
        "b": 27,
        "c": 28,
        "d": 2,
        "e": 3,
        "￮": 10,
        "🎬": 9,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (7 * i % 200 - 50, source, "é", i, f"a\n{i}")
        for i, source in enumerate(sources)
    ]
    rows += [
        (None, "a", None, None, None),
        (None, "a", "", 0, ""),
        (900, "a", "-", -1, "-"),
    ]
    rows += [
        (901, "a", "en", 1, generate_text(1, 100_000)),
        (901, "a", "en", 1, "the same id"),
    ]
    return rows + [(902, "a", "en", 4, "copy")] * 90


def collect_verification_results(verified_df):
    rows = verified_df.collect()
    return sort_rows(
        (*row[:4], row.proof and list(map(tuple, row.proof)), *row[5:]) for row in rows
    )


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(8, 1)])
def test_proofs_match_in_memory_reference(shuffling_spark, folder, monkeypatch, shape):
    monkeypatch.setattr(ordering, "SINGLE_RANGE_BYTES", 0)
    rows, folder = make_edge_case_rows(), type(folder)(shuffling_spark, folder.path)
    documents_df = table(shuffling_spark, rows, DOCUMENTS_SCHEMA)
    manifest = build_manifest(documents_df, folder, shape=shape)
    root, proofs = reference_manifest(rows, shape.arity)
    assert manifest.root == root
    assert collect_verification_results(manifest.verify(documents_df)) == sort_rows(
        (row[0], leaf_of(row), proofs[row][0], root, proofs[row][1], root, True)
        for row in rows
    )
    stored_levels = [
        int(path.name.split("_")[1]) for path in Path(folder.path).glob("rows/level_*")
    ]
    assert sorted(stored_levels) == list(range(0, max(stored_levels) + 1, shape.stride))


def test_detects_modified_unknown_and_missing_rows_in_copy(spark, folder):
    rows = make_edge_case_rows()
    build_manifest(table(spark, rows, DOCUMENTS_SCHEMA), folder)
    manifest, (root, proofs) = Manifest.open(folder), reference_manifest(rows)
    unchanged = rows[0]
    edited = rows[30]
    moved = rows[110]
    copies = {
        unchanged: unchanged,
        edited: (*edited[:4], None),
        moved: (moved[0], "z", *moved[2:]),
    }
    copy_df = table(
        spark, [*copies.values(), (5000, "a", "en", 3, "new")], DOCUMENTS_SCHEMA
    )

    expected = [(5000, None, None, root, None, None, False)]
    for row, copied_row in copies.items():
        subroot, proof = proofs[row]
        computed_root = fold(leaf_of(copied_row), proof)
        expected.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                proof,
                computed_root,
                row == copied_row,
            )
        )
    assert collect_verification_results(manifest.verify(copy_df)) == sort_rows(expected)
    missing = {(row[0], leaf_of(row)) for row in rows if row != unchanged}
    assert sort_rows(to_sorted_tuples(manifest.missing_from(copy_df))) == sort_rows(
        missing
    )


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, folder):
    row_format = RowFormat(
        ["key_no", "shard"], id_column="key_no", group_column="shard"
    )
    single_row_df, empty_df = (
        table(spark, rows, "key_no string, shard int") for rows in ([("k", 7)], [])
    )
    leaf = sha256_hex("1:k1:7")
    manifest = build_manifest(single_row_df, folder / "lone", row_format)
    assert collect_verification_results(manifest.verify(single_row_df)) == [
        ("k", leaf, leaf, leaf, [], leaf, True)
    ]
    manifest = build_manifest(empty_df, folder / "empty", row_format)
    assert manifest.root is None and not manifest.verify(empty_df).count()


def test_manifest_build_is_atomic_and_never_overwrites(spark, folder):
    rows = make_edge_case_rows()[:10]
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    with pytest.raises(Stopped):
        build_manifest(
            documents_df, FailingTableFolder(spark, folder.path, "groups/level_0")
        )
    with pytest.raises(FileNotFoundError):
        Manifest.open(folder)
    assert build_manifest(documents_df, folder).root == reference_manifest(rows)[0]
    with pytest.raises(FileExistsError):
        build_manifest(documents_df, folder)


def test_job_returns_valid_proof_for_every_document(spark):
    rows = [
        tuple(row.values())
        for row in read_sample_table("documents").select(FIELDS).to_pylist()
    ]
    root, proofs = reference_manifest(rows)
    expected = []
    for row, (subroot, proof) in sorted(proofs.items()):
        siblings_digest = sha256_hex(
            *(node for left, right in proof for node in left + right)
        )
        expected.append(
            (row[0], leaf_of(row), subroot, root, siblings_digest, root, True)
        )
    assert (
        to_sorted_tuples(jobs.document_proofs(spark, sample_data_dir("sf0.001")))
        == expected
    )


def test_manifest_diff_compares_only_changed_groups(shuffling_spark, folder):
    folder, rows = type(folder)(shuffling_spark, folder.path), make_edge_case_rows()
    null_source_row = rows[0]
    singleton_row = rows[4]
    edited = rows[30]
    moved = rows[110]
    unchanged_rows = [
        row
        for row in rows[:-2]
        if row not in (null_source_row, singleton_row, edited, moved)
    ]
    new_rows = [
        (*edited[:4], "edited"),
        (moved[0], "z", *moved[2:]),
        (None, "a", "en", 3, "new"),
    ]
    old_manifest, new_manifest = (
        build_manifest(
            table(shuffling_spark, snapshot, DOCUMENTS_SCHEMA), folder / name
        )
        for name, snapshot in {"then": rows, "now": unchanged_rows + new_rows}.items()
    )
    assert sort_rows(
        to_sorted_tuples(new_manifest.changes_since(old_manifest))
    ) == sort_rows(
        [
            *((row[0], 0, 1, "removed") for row in (null_source_row, singleton_row)),
            *((row[0], 1, 1, "changed") for row in (edited, moved)),
            (902, 0, 2, "removed"),
            (None, 1, 0, "added"),
        ]
    )
    assert old_manifest._leaves_unlike(new_manifest).count() == sum(
        row[1] in (None, "", "a", "b") for row in rows
    )
    assert not new_manifest.changes_since(new_manifest).count()


def test_verifies_proofs_using_only_the_root(spark):
    rows = make_edge_case_rows()[:40]
    root, proofs = reference_manifest(rows)
    rows_with_proofs = [(*row, proofs[row][1], True) for row in rows]
    row, proof = rows[20], proofs[rows[20]][1]
    for invalid_proof in (None, [], proof[:-1], proof[::-1], proofs[rows[21]][1]):
        rows_with_proofs.append((*row, invalid_proof, False))
    rows_with_proofs.append((*row[:4], "edited", proof, False))
    input_df = table(
        spark,
        rows_with_proofs,
        f"{DOCUMENTS_SCHEMA}, proof {PROOF_TYPE}, is_sound boolean",
    )
    actual = collect_sorted_rows(verify_proofs(input_df, root), "is_sound", "verified")
    assert actual == [(False, False)] * 6 + [(True, True)] * 40


def test_incremental_update_matches_full_rebuild(shuffling_spark, folder):
    folder = type(folder)(shuffling_spark, folder.path)
    rows = make_edge_case_rows()
    singleton_row = rows[4]
    edited = rows[30]
    moved = rows[110]
    upserts = [(*edited[:4], "edited"), (moved[0], "z", *moved[2:]), *[(None,) * 5] * 2]
    deleted_ids = [singleton_row[0], edited[0], 902, 902, 5000]
    old_manifest = build_manifest(
        table(shuffling_spark, rows, DOCUMENTS_SCHEMA), folder / "then"
    )
    new_manifest = old_manifest.updated(
        table(shuffling_spark, upserts, DOCUMENTS_SCHEMA),
        folder / "now",
        table(shuffling_spark, zip(deleted_ids), "doc_id bigint"),
    )
    affected_ids = {*deleted_ids, *(row[0] for row in upserts)}
    assert (
        new_manifest.root
        == reference_manifest(
            [row for row in rows if row[0] not in affected_ids] + upserts
        )[0]
    )
    assert Manifest.open(folder / "then").root == reference_manifest(rows)[0]


def test_audit_reports_ancestors_of_tampered_and_missing_leaves(spark, folder):
    manifest = build_manifest(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA), folder
    )
    mismatches = replace(manifest, root="forged").audit()
    assert to_sorted_tuples(mismatches) == [
        ("header", 0, 0, 0, "forged", manifest.root)
    ]

    tampered_digest = expr("if(tree = 2 AND position = 100, sha2(digest, 256), digest)")
    leaves_df = (
        folder.read("rows/level_0")
        .where("tree != 1")
        .withColumn("digest", tampered_digest)
    )
    folder.write("rows/level_0", materialize(leaves_df))
    mismatches = [
        (*row[:4], row[-1] is None) for row in to_sorted_tuples(manifest.audit())
    ]
    assert mismatches == [("rows", 4, 1, 0, True), ("rows", 4, 2, 1, False)]
