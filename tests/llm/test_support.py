"""Tests for the utilities shared by the operators."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatt.llm.line_dedup import BloomFilterPair
from tallywatt.llm.substring_dedup import CountMinSketch
from tallywatt.llm.support import parcels
from tallywatt.llm.support.blocks import BlockPartitioner
from tallywatt.llm.support.components import EDGE_SCHEMA, connected_components
from tallywatt.llm.support.parcels import (
    ShuffleRouter,
    apply_by_target,
    pack_columns,
    unpack_with_origins,
    unpack_columns,
)
from tallywatt.llm.support.scratch import Scratch
from tallywatt.llm.support.texts import TextBuffer, shingle_sets
from tallywatt.session import get_shared_dir
from tests.llm import brute_force
from tests.llm.corpora import documents
from tests.support import make_df, collect_sorted

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB é\n\t\x00\x1f ", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_lines_and_shingles_match_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [word for text in texts for word in brute_force.split(text)]
    actual = TextBuffer.of(column).words()
    assert actual.strings().to_pylist() == expected
    assert (
        len(set(zip(expected, actual.hashes(), strict=True)))
        == len(set(expected))
        == len(set(actual.hashes()))
    )
    assert TextBuffer.of(column).lines().joined("\n").to_pylist() == [
        text or "" for text in texts
    ]
    expected_shingles = [brute_force.shingle_set(text, 3) for text in texts]
    assert shingle_sets(column, 3).counts.tolist() == list(map(len, expected_shingles))
    assert len(set(shingle_sets(column, 3).hashes)) == len(
        set().union(*expected_shingles)
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=4))
@settings(deadline=None)
def test_packed_columns_round_trip(columns):
    packed = pack_columns(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack_columns(packed)] == columns


def test_multi_stage_shuffle_delivers_all_entries_in_order_with_bounded_fan_in(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    router = ShuffleRouter(50)
    targets = np.arange(200) * 7 % 50

    def emit_messages(origin, _):
        return router.deal(targets, origin, np.arange(200))

    def unpack_messages(target, messages):
        return [(target, len(messages), *unpack_with_origins(messages, 1))]

    routed_df = router.carry(
        apply_by_target(emit_messages, spark.range(30).toDF("target"))
    )
    actual = apply_by_target(
        unpack_messages,
        routed_df,
        ddl="target long, parcels int, origins array<long>, sent array<long>",
    ).collect()
    assert len(actual) == 50
    for row in actual:
        assert row.parcels <= 4
        assert row.origins == sorted(list(range(30)) * 4)
        assert row.sent == np.flatnonzero(targets == row.target).tolist() * 30


@pytest.mark.parametrize("kind", [BloomFilterPair, CountMinSketch])
def test_sharded_sketch_flags_all_duplicates_with_few_false_positives(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    rows = [
        (doc_id, f"text {doc_id % 2000 if doc_id < 2200 else doc_id}")
        for doc_id in range(4000)
    ]
    blocks = BlockPartitioner(documents(spark, rows), size=7, block_bytes=1)
    sketch = kind(len(rows), shard_cells=5000)

    def get_candidate_ids(block, sketch_data):
        return zip(block.ids[sketch.suspects(block.texts.hashes(), sketch_data)])

    result_df = blocks.visit(
        get_candidate_ids,
        sketch.build(blocks, lambda block: block.texts.hashes()),
        ddl="id long",
    )
    candidate_ids = {doc_id for (doc_id,) in result_df.collect()}
    duplicate_ids = {*range(200), *range(2000, 2200)}
    assert duplicate_ids <= candidate_ids
    assert len(candidate_ids - duplicate_ids) < 0.08 * len(rows)


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(1).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(500, leaf) for leaf in range(100, 160)]
    with Scratch(spark) as scratch:
        actual = collect_sorted(
            connected_components(
                make_df(spark, EDGE_SCHEMA, edges), scratch, task_edges=30
            )
        )
    assert actual == [(vertex, 0) for vertex in range(1, 24)] + [
        (vertex, 100) for vertex in (*range(101, 160), 500)
    ]


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    initial_paths = set(Path(get_shared_dir(spark)).iterdir())
    with pytest.raises(InterruptedError), Scratch(spark) as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        raise InterruptedError
    assert set(Path(get_shared_dir(spark)).iterdir()) == initial_paths
