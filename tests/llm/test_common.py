"""Tests for the utilities shared by the corpus operators."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import rebatch_by_group
from faregauge.llm.common.components import connected_components
from faregauge.llm.common.logistic import SparseMatrix, fit_logistic, sigmoid
from faregauge.llm.common.rows import with_cumulative_offsets, deduplicate_by_id
from faregauge.llm.common.tiles import assign_tiles
from faregauge.llm.common.words import Words, extract_word_spans, iter_text_chunks
from tests.llm.corpus import DOCUMENTS, smallest_reachable, table
from tests.support.compare import group_rows, collect_rows, collect_sorted_values


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab é\n\x0b\xa0\x00", max_size=60).map(str.encode), max_size=5))
def test_words_split_on_whitespace_and_hashes_match_only_for_equal_words(texts):
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)
    ] == expected
    assert words.counts().tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_word_spans_preserve_inner_and_text_boundary_whitespace():
    text = b" a\tb  c\nd "
    assert extract_word_spans(text, [(0, 4), (1, 3), (2, 2), (3, 99)]) == [
        text,
        b"b  c",
        b"d ",
    ]


def test_chunks_cover_all_rows_without_splitting_long_texts():
    column = pa.array(["x" * 50, None, "y", "z" * 7, ""])
    chunks = list(iter_text_chunks(column, chunk_bytes=8))
    assert len(chunks) > 1 and all(
        len(column[rows]) == len(texts) for rows, texts in chunks
    )
    assert [len(text) for _, texts in chunks for text in texts] == [50, 0, 1, 7, 0]


def test_rebatch_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [5])
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for start, end in pairwise(bounds)
    ]
    assert groups == [[1], [2, 2, 2, 2], [3], [4], [5]]


def test_fit_logistic_recovers_weights_from_soft_targets():
    features = np.random.default_rng(0).normal(size=(500, 3))
    weights = np.array([2.0, 0.0, -1.0])
    fitted = fit_logistic(
        SparseMatrix.of(features), sigmoid(1 + features @ weights), 1.0, 1e-6
    )
    assert fitted == pytest.approx(weights, abs=0.05)


def test_deduplicate_keeps_one_row_per_id_and_drops_null_ids(spark):
    df = table(
        spark, DOCUMENTS, [(1, None), (1, "b"), *[(1, "a")] * 2, (None, "c"), (2, None)]
    )
    deduplicated_df = deduplicate_by_id(df, "doc_id", "text")
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == [
        (1, "a"),
        (2, None),
    ]


def test_cumulative_offsets_are_contiguous_when_skewed_group_is_split(spark):
    df = spark.range(3000).withColumns(
        {"key": F.col("id") % 30 > 0, "size": F.col("id") % 7 + 1}
    )
    offsets_df = with_cumulative_offsets(df, "key", ["id"], F.col("size"), "first")
    for rows in group_rows(collect_rows(offsets_df), "key").values():
        spans = sorted((row["first"], row["first"] + row["size"]) for row in rows)
        assert [start for start, _ in spans] == [0, *(end for _, end in spans[:-1])]
    assert "_piece" in offsets_df._jdf.queryExecution().executedPlan().toString()


def test_each_pair_in_skewed_bucket_is_assigned_to_exactly_one_small_tile(spark):
    df = spark.range(204).withColumn("bucket", F.greatest(F.col("id") - 199, F.lit(0)))
    pair_counts = Counter()
    for rows in group_rows(
        collect_rows(assign_tiles(df, part_rows=20)), "bucket", "tile"
    ).values():
        assert len(rows) < 80
        pair_counts.update(
            frozenset((left["id"], right["id"]))
            for left, right in combinations(rows, 2)
            if left["side"] == -right["side"]
        )
    assert pair_counts == Counter(map(frozenset, combinations(range(200), 2)))


@pytest.mark.parametrize("links_per_task", [90, 10_000])
def test_connected_components_of_chains_and_stars_with_and_without_contraction(
    spark, links_per_task
):
    rng = Random(1)
    edges = [
        *pairwise(range(-20, 80)),
        *((500, leaf) for leaf in range(400, 600)),
        *((rng.randrange(700, 760), rng.randrange(700, 760)) for _ in range(40)),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["id", "other_id"]))
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_values(
        connected_components(edges_df, links_per_task), "id", "component_id"
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
