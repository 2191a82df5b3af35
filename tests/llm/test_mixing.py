"""Tests that source mixing meets its targets, upsamples evenly and outputs the reported words."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from faregauge.llm import queries
from faregauge.llm.mixing import (
    SamplingPlan,
    mix_sources,
    permute_indexes,
    source_targets,
)
from tests.llm.corpus import DOCUMENTS, sample_dir, table
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    read_input_rows,
    collect_rows,
)

WEIGHTS = {"hot": 1, "small": 5, None: 2, "wordless": 9}
SETTINGS = {"block_words": 16, "shard_blocks": 20}


@pytest.fixture(scope="module")
def rows():
    """Build document rows in which each word encodes its document ID and position."""
    rng = Random(6)
    sources = ["hot"] * 90 + ["small"] * 3 + [None] * 60 + ["unlisted"]
    sizes = [5000, *(rng.randint(1, 90) for _ in sources[1:])]
    docs = [
        (doc_id, " \n".join(f"{doc_id}:{offset}" for offset in range(size)), source)
        for doc_id, (size, source) in enumerate(zip(sizes, sources))
    ]
    return [*docs, (900, None, "wordless"), (901, " ", "hot")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        table(spark, DOCUMENTS, [*rows, rows[5], (None, "x")]), WEIGHTS, **SETTINGS
    )


@pytest.fixture(scope="module")
def taken_words(mix):
    return Counter(
        f"{segment['doc_id']}:{segment['start'] + offset}"
        for segment in collect_rows(mix.segments)
        for offset in range(segment["length"])
    )


def test_source_targets_redistribute_excess_until_no_source_exceeds_its_cap():
    targets = source_targets(np.array([10, 100, 890, 0, 50]), [5, 2, 1, 5, 0], 1000, 3)
    assert targets.tolist() == pytest.approx([30, 300, 670, 0, 0])
    with pytest.raises(ValueError, match="weight"):
        source_targets(np.array([1]), [-1], 1, 3)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    indexes = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    perm_a, perm_b = (
        permute_indexes(indexes, sizes, np.full(size + 1, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == indexes.tolist() and perm_a[-1] == size
    assert size < 16 or perm_a.tolist() != perm_b.tolist()


def test_shard_counts_vary_like_multinomial_draws_and_sum_to_quotas():
    quotas = np.array([50_000, 30_000, 19_990, 3])
    plan = SamplingPlan(quotas, quotas, block_words=1, shard_blocks=1000, seed=0)
    offsets, counts = map(np.array, zip(*map(plan.counts, range(plan.shards()))))
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert counts.sum(axis=0).tolist() == quotas.tolist() and set(
        counts[:-1].sum(axis=1)
    ) == {1000}
    assert 10 < counts[:-1, 0].std() < 30


def test_each_source_meets_its_target_and_words_are_sampled_evenly(
    mix, rows, taken_words
):
    usage = collect_rows(mix.usage())
    assert sorted(row["doc_id"] for row in usage) == [doc_id for doc_id, _, _ in rows]
    epoch_counts = {}
    for (source,), source_rows in group_rows(usage, "source").items():
        assert sum(row["taken"] for row in source_rows) == round(
            source_rows[0]["target"]
        )
        source_words = (
            word
            for _, text, doc_source in rows
            if doc_source == source
            for word in (text or "").split()
        )
        epoch_counts[source] = {taken_words[word] for word in source_words}
    assert epoch_counts == {
        "hot": {0, 1},
        "small": {3},
        None: {2, 3},
        "unlisted": {0},
        "wordless": set(),
    }


def test_blocks_and_documents_contain_same_words_as_segments(mix, rows, taken_words):
    blocks = collect_rows(mix.blocks())
    docs = collect_rows(mix.documents())
    for output_rows in (blocks, docs):
        assert (
            Counter(word for row in output_rows for word in row["text"].split())
            == taken_words
        )
    assert sorted(row["shard"] * 20 + row["slot"] for row in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(row["text"].split()) != 16 for row in blocks) <= 9
    assert [(doc["text"], doc["pass"]) for doc in docs if doc["doc_id"] == 91] == [
        (rows[91][1], "extra")
    ] * 3


def test_slots_use_sort_merge_join_instead_of_broadcast(mix):
    plan = mix.segments._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[source_number.*block", plan)


def test_mix_depends_on_seed_but_not_on_partitioning(spark, mix, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    docs = table(session, DOCUMENTS, rows[::-1]).repartition(2)
    expected = collect_rows(mix.segments)
    assert_same_rows(mix_sources(docs, WEIGHTS, **SETTINGS).segments, expected)
    reseeded_segments = collect_rows(
        mix_sources(docs, WEIGHTS, seed=1, **SETTINGS).segments
    )
    assert any(segment not in expected for segment in reseeded_segments)


def test_source_mixing_on_sample_uses_5_2_1_weights(spark):
    docs = read_input_rows(sample_dir(), "documents")
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    weights = dict(zip(sorted({doc["source"] for doc in docs}), [5, 2, 1] * 99))
    usage = collect_rows(queries.source_mixing(spark, sample_dir()))

    assert {row["doc_id"]: row["size"] for row in usage} == sizes
    for (source,), source_rows in group_rows(usage, "source").items():
        target = sum(sizes.values()) * weights[source] / sum(weights.values())
        assert source_rows[0]["target"] == pytest.approx(target)
        assert source_rows[0]["source_size"] == sum(row["size"] for row in source_rows)
        assert sum(row["taken"] for row in source_rows) == round(target)
