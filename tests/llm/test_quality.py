"""Tests for the label model's accuracy estimates and for document quality scoring."""

from random import Random

import numpy as np
import pytest

from faregauge.llm import queries
from faregauge.llm.quality import drop_low_quality, fit_quality_model, quality_scores
from faregauge.llm.quality_signals import SIGNALS, WordFeatures
from faregauge.llm.weak_labels import fit_label_model
from tests.llm.corpus import DOCUMENTS, documents, random_text, sample_dir, table, words
from tests.support.compare import read_input_rows, collect_sorted_values


def low_quality_text(rng, kind):
    """Generate one of four kinds of deliberately low-quality text."""
    base_words = words(rng, 120)
    return (
        " ".join(f"{word}#@#" for word in base_words),
        " ".join([f"{word.upper()}!!" for word in base_words[:15]] * 8),
        " | ".join(word for word in base_words if len(word) > 4),
        " ".join(word for word in base_words[:6] for _ in range(20)),
    )[kind]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    texts = [random_text(rng, rng.randint(3, 200)) for _ in range(400)]
    texts += [*(low_quality_text(rng, i % 4) for i in range(60)), None, ""]
    return fit_quality_model(documents(spark, texts), sample_docs=300)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(8)
    positive_accuracy = np.array([0.95, 0.9, 0.99, 0.8, 0.5])
    negative_accuracy = np.array([0.9, 0.7, 0.6, 0.85, 0.5])
    is_positive = rng.random((200_000, 1)) < 0.75
    is_correct = rng.random((len(is_positive), 5)) < np.where(
        is_positive, positive_accuracy, negative_accuracy
    )
    votes = np.where(is_correct == is_positive, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert label_model.positive_share == pytest.approx(0.75, abs=0.01)
    assert label_model.accuracy_on_positives == pytest.approx(
        positive_accuracy, abs=0.02
    )
    assert label_model.accuracy_on_negatives == pytest.approx(
        negative_accuracy, abs=0.02
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_positive[:, 0])
    assert (
        np.mean((label_model.posterior(votes) >= 0.5) == is_positive[:, 0])
        > majority_vote_accuracy
    )


def test_signals_are_computed_per_text():
    signals = WordFeatures([b"go", b"", b"go Go go | the END!! x$ 42"]).signals()
    assert tuple(signals) == SIGNALS and not any(
        values[1] for values in signals.values()
    )
    assert [values[2] * 8 for values in signals.values()] == [
        64,
        3,
        2,
        4,
        1,
        1,
        2,
        2,
        1,
        3,
    ]


def test_rejects_unseen_low_quality_text_and_keeps_prose_of_any_length(spark, model):
    rng = Random(9)
    good_texts = [random_text(rng, size) for size in (1, 4, 30, 500, 60_000)]
    bad_texts = [low_quality_text(rng, kind) for kind in range(4)]
    text_with_bad_suffix = " ".join(
        [random_text(rng, 2000), *[low_quality_text(rng, 0)] * 100]
    )
    scores_df = quality_scores(
        documents(spark, [*good_texts, *bad_texts, text_with_bad_suffix]), model
    )
    assert [kept for _, kept in collect_sorted_values(scores_df, "doc_id", "kept")] == [
        True
    ] * 5 + [False] * 5


def test_drops_blank_texts_and_keeps_rows_with_null_or_duplicate_ids(spark, model):
    text = random_text(Random(10), 50)
    blank_rows = [(1, None), (2, ""), (3, "\n")]
    docs_df = table(spark, DOCUMENTS, [*blank_rows, (4, text), (4, text), (None, text)])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_values(filtered_df, "doc_id", "score") == [
        (None, "extra"),
        (4, "extra"),
        (4, "extra"),
    ]
    assert collect_sorted_values(quality_scores(docs_df, model), "score")[:3] == [
        0,
        0,
        0,
    ]


def test_sample_predictions_match_labels_not_used_in_training(spark):
    kept_by_doc_id = dict(
        collect_sorted_values(
            queries.quality_classifier(spark, sample_dir()), "doc_id", "kept"
        )
    )
    labels = read_input_rows(sample_dir(), "labels")
    assert (
        np.mean(
            [kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 1]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 0]
        )
        <= 0.1
    )
