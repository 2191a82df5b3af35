"""Tests for the corpus pipeline's sequential stages on typical, edge-case and empty input."""

import os
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faregauge.llm.queries import TOKENIZER_FILE
from faregauge.llm.tokens import unpack_ids
from faregauge.storage.scratch import materialize
from tests.llm.corpus import DOCUMENTS, random_text, table
from tests.support.compare import collect_rows, collect_sorted_values


def documents_with_char_counts(spark, rows):
    return table(spark, DOCUMENTS, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(16)
    clean_rows = [
        (doc_id, random_text(rng, 150), "abc"[doc_id % 3]) for doc_id in range(60)
    ]
    unique_text = random_text(rng, 200)
    # Documents with IDs of 100 and above are deliberately corrupted.
    dirty_rows = [
        (60, clean_rows[0][1].replace(" ", "\n"), "a"),
        (61, f"{unique_text} {' '.join(clean_rows[1][1].split()[:70])}", "a"),
        *(
            (doc_id, random_text(rng, 90).replace(" ", "### "), "b")
            for doc_id in range(100, 108)
        ),
    ]
    docs = documents_with_char_counts(spark, clean_rows + dirty_rows)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents_with_char_counts(spark, []).dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs.append(collect_rows(docs))
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs

    assert sorted(row["doc_id"] for row in filtered) == list(range(62))
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(60), 61]
    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {61: unique_text}
    assert {row["doc_id"]: row["text"] for row in trimmed} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed + mixed)
    words_per_source = Counter(
        row["source"] for row in mixed for _ in row["text"].split()
    )
    assert words_per_source == {"a": 5750, "b": 2300, "c": 1150}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert Counter(
        (row["doc_id"], token)
        for row in packed
        for token in unpack_ids(row["ids"], row["length"])
    ) == Counter(
        (row["doc_id"], token)
        for row in mixed
        for token in [*tokenizer.encode(row["text"]).ids, 0]
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_quality, [3, 3, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 3]),
        (corpus_pipeline.remove_repeated_passages, [1, 2, 3]),
        (corpus_pipeline.mix, [3]),
        (corpus_pipeline.pack, [1, 2, 3, 3, None, None]),
    ],
)
def test_stage_handles_nulls_and_duplicate_rows(spark, stage, ids):
    text = random_text(Random(17), 60)
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, text, None),
        (3, text, None),
        (None, text, None),
        (),
    ]
    actual = collect_rows(
        stage(spark, documents_with_char_counts(spark, rows), "unused")
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(ids)


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents_with_char_counts(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"sequence_id", "offset", "ids"} <= set(
        result_df.columns
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def drop_first(spark, docs, data_dir):
        stage_calls.append("drop_first")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, data_dir):
        stage_calls.append("fail_once")
        should_pass = F.lit(stage_calls.count("fail_once") > 1) | (F.col("doc_id") < 9)
        return docs.filter(F.isnull(F.assert_true(should_pass, "stopped")))

    stages = [("drop_first", drop_first), ("fail_once", fail_once)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    rows = [(doc_id, "text") for doc_id in range(10)]
    documents_with_char_counts(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    paths = str(tmp_path), str(tmp_path / "work")

    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, *paths)
    for _ in range(2):
        assert collect_sorted_values(
            corpus_pipeline.run_with_checkpoints(spark, *paths), "doc_id"
        ) == list(range(1, 10))
    assert stage_calls == ["drop_first", "fail_once", "fail_once"]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path / "other"), paths[1])
