"""Tests for the Merkle manifest against a reference implementation, using synthetic documents and corruption."""

import pytest
from pyspark.sql.functions import lit

from tallywatt.llm.manifest import Manifest
from tests.llm import plain_merkle
from tests.support import make_df, collect_sorted

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (index * 7919 % 1009 - 500, source, "en", index, f"text {index}")
        for index, source in enumerate(sources)
    ]


def assert_matches_reference_trees(manifest, rows, fan_in=3):
    entries = sorted(manifest.entries.collect(), key=lambda entry: entry.rank)
    assert [entry.rank for entry in entries] == list(range(len(rows)))
    assert [entry[:2] + entry[3:] for entry in entries] == plain_merkle.entries(
        rows, fan_in
    )


@pytest.mark.parametrize(("fan_in", "band_levels"), [(3, 5), (3, 1), (2, 3)])
def test_matches_reference_at_boundary_tree_sizes(spark, fan_in, band_levels):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # U+FF5E sorts before the emoji in UTF-8, and after it in UTF-16.
    source_sizes = {
        None: 1,
        "": 2,
        "Z": 3,
        "a": 4,
        "b": 1,
        "c": 9,
        "d": 10,
        "hot": 244,
        "é": 28,
        "～": 1,
        "🙂": 27,
    }
    rows = make_corpus(source_sizes)
    manifest = Manifest.build(
        make_df(session, DOCUMENT_SCHEMA, rows), fan_in=fan_in, band_levels=band_levels
    )
    assert_matches_reference_trees(manifest, rows, fan_in)


def test_handles_nulls_duplicates_long_texts_and_colliding_columns(spark):
    rows = [
        *[
            (1, "a", None, None, None),
            (2, "a", "", 0, ""),
            (3, "a", "-", -1, "1:-"),
            (None, None, None, None, None),
        ],
        *[(4, "a", "en", 1, "twin")] * 3,
        *[
            (4, "a", "en", 1, "namesake"),
            (None, "a", "en", 1, "nameless"),
            (5, "b", "fr", 0, "é\n" * 3_000_000),
        ],
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in ("rank", "digest", "leaf", "id")}
    )
    manifest = Manifest.build(docs)

    assert_matches_reference_trees(manifest, rows)
    assert collect_sorted(manifest.verify(docs), "verified") == [(True,)] * len(rows)
    assert manifest.unlisted(docs).isEmpty()


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    duplicate_row = (600, "a", "en", 4, "twin")
    null_id_row = (None, "b", "en", 1, "x")
    rows = [*make_corpus({"a": 12, "b": 5}), duplicate_row, duplicate_row, null_id_row]
    Manifest.build(make_df(spark, DOCUMENT_SCHEMA, rows), str(tmp_path / "manifest"))
    modified_rows = [(*rows[0][:4], "forged"), (*null_id_row[:4], "y")]
    added_row = (700, "c", "en", 0, "")
    tampered_df = make_df(
        spark, DOCUMENT_SCHEMA, [*rows[2:-2], *modified_rows, added_row, added_row]
    )

    manifest = Manifest.load(spark, str(tmp_path / "manifest"))

    proofs = {doc_id: proof for doc_id, *_, proof in plain_merkle.entries(rows)}
    expected_roots = {
        row[0]: plain_merkle.compute_root_from_proof(
            plain_merkle.leaf(row), proofs[row[0]]
        )
        for row in modified_rows
    }
    failed_rows = collect_sorted(
        manifest.verify(tampered_df).where("NOT verified"), "doc_id", "folded_root"
    )
    assert (
        dict(failed_rows) == expected_roots | {rows[1][0]: None, 600: None}
        and len(failed_rows) == 4
    )
    assert collect_sorted(manifest.unlisted(tampered_df), "doc_id", "copies") == [
        (None, 1),
        (rows[0][0], 1),
        (700, 2),
    ]
    assert manifest.root == plain_merkle.entries(rows)[0][4]


def test_forged_manifest_fails_verification_against_published_root(spark):
    original_df, forged_df = (
        make_df(spark, DOCUMENT_SCHEMA, [(1, "a", "en", 1, text)])
        for text in ("x", "y")
    )
    published_root = Manifest.build(original_df).root
    manifest = Manifest.build(forged_df)
    assert published_root == plain_merkle.leaf((1, "a", "en", 1, "x"))
    assert collect_sorted(manifest.verify(forged_df), "proof", "verified") == [
        ([], True)
    ]
    assert collect_sorted(manifest.verify(forged_df, published_root), "verified") == [
        (False,)
    ]


def test_empty_input_has_no_root(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, [])
    manifest = Manifest.build(docs)
    assert manifest.root is None and manifest.verify(docs).isEmpty()
