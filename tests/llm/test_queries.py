"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from tallywatt.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    replace_random_words,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support import assert_matches_sql, make_df, query, collect_sorted


def read_documents(data_dir):
    return query(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "name", ["near_dedup", "top_k_search", "line_dedup", "substring_dedup"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    result_df = getattr(queries, name)(spark, medium_tables)
    assert (
        assert_matches_sql(result_df, getattr(queries_sql, name.upper()), medium_tables)
        > 0
    )


def test_suffix_array_dedup_matches_brute_force(spark, small_tables):
    reference_rows = brute_force.suffix_dedup(read_documents(small_tables), 400)
    expected = [
        (*counts, hashlib.sha256(retained_bytes).hexdigest())
        for *counts, retained_bytes in reference_rows
    ]
    actual = collect_sorted(queries.suffix_array_dedup(spark, small_tables))
    assert [row[:-1] for row in actual] == expected
    assert all(
        sum(end - start for start, end in spans) == n_removed
        for _, _, n_removed, *_, spans in actual
    )


def test_decontamination_matches_brute_force(spark, medium_tables):
    expected = brute_force.contamination(
        read_documents(medium_tables), query(medium_tables, "FROM benchmark")
    )
    assert (
        collect_sorted(
            queries.decontamination(spark, medium_tables).drop("containment")
        )
        == sorted(expected)
        != []
    )


def test_language_model_scores_match_brute_force_and_beat_baseline(
    spark, medium_tables
):
    rows = read_documents(medium_tables)
    actual = sorted(queries.language_model_scores(spark, medium_tables).collect())
    reference = brute_force.KatzReferenceModel(
        [text for doc_id, text in rows if assign_fold(doc_id, 7) != 2], 3, 3
    )
    n_tokens = reference.followers[()].total()
    for row, (doc_id, *counts, base_score, score) in zip(
        actual, reference.scores(rows), strict=True
    ):
        assert tuple(row) == pytest.approx(
            (doc_id, assign_fold(doc_id, 7) == 2, *counts, n_tokens, base_score, score),
            rel=1e-9,
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_language_id_accuracy_on_held_out_documents(spark, medium_tables):
    lang_by_id = dict(query(medium_tables, "SELECT doc_id, lang FROM documents"))
    actual = queries.language_id(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in lang_by_id
    }
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_quality_classifier_recall_on_held_out_documents(spark, medium_tables):
    predictions = dict(
        collect_sorted(
            queries.quality_scores(spark, medium_tables).where("held_out"),
            "doc_id",
            "predicted",
        )
    )
    for label, min_recall in (1, 0.98), (0, 0.8):
        labelled_ids = query(
            medium_tables, f"SELECT doc_id FROM labels WHERE quality = {label}"
        )
        is_correct = [
            predictions[doc_id] == label
            for (doc_id,) in labelled_ids
            if doc_id in predictions
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_tokenization_round_trips_every_document(spark, small_tables):
    actual = collect_sorted(
        queries.sentence_pieces(spark, small_tables), "doc_id", "round_trip"
    )
    assert actual == [(doc_id, True) for doc_id, _ in read_documents(small_tables)]


def test_each_pipeline_stage_removes_its_injected_bad_documents(
    spark, medium_tables, tmp_path
):
    quality_sql = "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000"
    texts = [
        " ".join(reversed(text.split()))
        for (text,) in query(medium_tables, f"{quality_sql} ORDER BY md5(text) LIMIT 3")
    ]
    [(benchmark_text,)] = query(
        medium_tables,
        "SELECT replace(text, chr(10), ' ') FROM benchmark WHERE item_id = 0",
    )
    # Synthetic cases: low-quality all-caps text, a near-duplicate, benchmark contamination, and 12 copies of one line.
    injected = {
        -1: "!! ".join(texts[0].upper().split()),
        -3: texts[0],
        -2: replace_random_words(texts[0], 1, 2),
    }
    injected |= {-4: f"{texts[1]} {benchmark_text}"} | dict.fromkeys(
        range(-21, -9), texts[2]
    )
    docs = queries.read(spark, medium_tables, "documents").unionByName(
        documents(spark, injected.items()), True
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name in "labels", "benchmark":
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_tables}/{name}.parquet")

    actual = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "round_trip"
    )
    assert [doc_id for doc_id, _ in actual if doc_id < 0] == [-21, -3]
    assert len(actual) > 0.7 * docs.count() and all(
        round_trip for _, round_trip in actual
    )


def test_line_dedup_stage_updates_lengths_and_preserves_unaffected_rows(spark):
    rows = [(doc_id, f"own {doc_id}\nfooter", -1) for doc_id in range(10)] + [
        (10, "footer", 6),
        (11, None, None),
    ]
    result_df = corpus_pipeline.deduplicate_lines(
        spark, make_df(spark, "doc_id long, text string, n_chars long", rows), ""
    )
    assert collect_sorted(result_df) == [
        rows[0],
        *((doc_id, f"own {doc_id}", 5) for doc_id in range(1, 10)),
        rows[11],
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_tables, name, stage):
    docs = with_colliding_columns(
        documents(spark, edge_case_rows() + read_documents(small_tables)[:9])
    )
    result_df = stage(spark, docs, small_tables)
    if name == "sentence_pieces":
        assert result_df.where("round_trip").count() == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes
        assert_preserves_columns(result_df)
    assert stage(spark, docs.where("false"), small_tables).count() == 0
