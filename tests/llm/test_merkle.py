"""Test the manifest against reference Merkle trees built level by level in memory."""

import hashlib
import random
from itertools import groupby

import pytest

from rollbook.llm.merkle import build_manifest, compare_manifests, verify_documents
from rollbook.operators.schema import create_inline_table
from rollbook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

_rng = random.Random(6)
# Skewed data: one language has most rows, several have one. The last two sort differently in UTF-16.
_LANGUAGES = ["en"] * 70 + ["de"] * 16 + [None] * 5 + ["", "Z", "Z", "\uffee", "😀"]
DOCS = [
    (
        n - 20,
        _rng.choice(["web", "", "-", None]),
        lang,
        _rng.choice([n, None]),
        EDGE_CASE_TEXTS[n % 10],
    )
    for n, lang in enumerate(_rng.sample(_LANGUAGES, len(_LANGUAGES)))
]
DOCS += [DOCS[0], DOCS[0], (DOCS[1][0], "web", DOCS[1][2], 4, "twin"), (None,) * 5]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in doc
        )
    )


def compute_root_from_proof(node_hash: str, proof: list) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def reference_tree(nodes: list[str], fanout: int) -> tuple[str, list]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_manifest(docs: list, fanout: int = 2) -> list[tuple]:
    def sort_key(doc: tuple) -> tuple:
        return (
            doc[2] is not None,
            (doc[2] or "").encode(),
            doc[0] is not None,
            doc[0],
            hash_leaf(doc),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), key=lambda doc: doc[2])
    ]
    subtrees = [
        reference_tree([hash_leaf(doc) for doc in group], fanout) for group in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    entries = [
        (doc[0], hash_leaf(doc), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for doc, leaf_proof in zip(group, leaf_proofs)
    ]
    return [
        (doc_id, position, *rest) for position, (doc_id, *rest) in enumerate(entries)
    ]


def collect_sorted_entries(manifest) -> list[tuple]:
    return sorted(map(tuple, manifest.collect()), key=lambda entry: entry[1])


@pytest.fixture(scope="module")
def manifest(spark):
    docs_df = with_conflicting_columns(
        create_inline_table(spark, DOCS, SCHEMA), "leaf", "tree", "position", "key"
    )
    return materialize(build_manifest(docs_df), "manifest")


def test_manifest_matches_reference_for_edge_cases_and_duplicates(manifest):
    assert collect_sorted_entries(manifest) == reference_manifest(DOCS)


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_is_independent_of_partitioning_and_row_order(
    spark, many_partitions, fanout
):
    docs_df = create_inline_table(spark, DOCS[::-1], SCHEMA).repartition(5)
    manifest_df = build_manifest(docs_df, fanout=fanout, lane_leaves=fanout**2)
    assert collect_sorted_entries(manifest_df) == reference_manifest(DOCS, fanout)


@pytest.mark.parametrize("languages", [["en"], ["en"] * 3, ["en", "de"]])
def test_single_node_tree_uses_node_hash_as_root(spark, languages):
    docs = [(n, "web", lang, 1, "x") for n, lang in enumerate(languages)]
    assert collect_sorted_entries(
        build_manifest(create_inline_table(spark, docs, SCHEMA))
    ) == reference_manifest(docs)


def test_empty_input_produces_empty_manifest_that_verifies_no_rows(spark):
    manifest_df = build_manifest(create_inline_table(spark, [], SCHEMA))
    result_df = verify_documents(
        create_inline_table(spark, DOCS[:1], SCHEMA), manifest_df
    )
    assert manifest_df.isEmpty() and rows(result_df, "folded_root", "verified") == [
        (None, False)
    ]


def test_verifies_each_row_once_and_rejects_wrong_root(spark, manifest):
    docs_df = with_conflicting_columns(
        create_inline_table(spark, DOCS, SCHEMA), "root", "digest", "proof"
    )
    assert rows(verify_documents(docs_df, manifest), "verified") == [(True,)] * len(
        DOCS
    )
    assert (
        verify_documents(docs_df, manifest, root=digest("another"))
        .filter("verified")
        .isEmpty()
    )


def test_verification_fails_when_any_field_changes(spark, manifest):
    doc = DOCS[13]
    changes = [(1, "other"), (2, "fr"), (3, -1), (4, f"{doc[4]} "), (4, None)]
    modified_docs = [
        (*doc[:field_index], value, *doc[field_index + 1 :])
        for field_index, value in changes
    ]
    (proof,) = [entry[-1] for entry in reference_manifest(DOCS) if entry[0] == doc[0]]
    result_df = verify_documents(
        create_inline_table(spark, [*modified_docs, (999, *doc[1:])], SCHEMA), manifest
    )
    expected = sorted(
        (doc[0], compute_root_from_proof(hash_leaf(row), proof), False)
        for row in modified_docs
    )
    assert rows(result_df, "doc_id", "folded_root", "verified") == [
        *expected,
        (999, None, False),
    ]


def test_compare_manifests_reports_only_added_removed_and_changed_documents(
    spark, manifest
):
    def diff_manifest(docs: list) -> list[tuple]:
        entries = reference_manifest(docs) if docs else []
        return rows(
            compare_manifests(manifest, spark.createDataFrame(entries, manifest.schema))
        )

    new_text_doc = (*DOCS[3][:4], "other words")
    new_lang_doc = (*DOCS[4][:2], "fr", *DOCS[4][3:])
    # Keep two of the first document's three copies and drop the last document, which has a null ID.
    updated_docs = [
        DOCS[1],
        new_text_doc,
        new_lang_doc,
        *DOCS[5:-1],
        (999, "web", "en", 1, "x"),
    ]
    assert diff_manifest(updated_docs) == [
        (None, 1, 0, "removed"),
        (DOCS[0][0], 1, 0, "removed"),
        (DOCS[2][0], 1, 0, "removed"),
        (DOCS[3][0], 1, 1, "changed"),
        (DOCS[4][0], 1, 1, "changed"),
        (999, 0, 1, "added"),
    ]
    assert compare_manifests(manifest, manifest).isEmpty()
    assert sum(removed for _, removed, _, _ in diff_manifest([])) == len(DOCS)
