"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregauge.llm import queries
from faregauge.llm.deobfuscation import CharacterModel, arcs, count_ngrams, viterbi
from faregauge.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity
from tests.llm.corpus import DOCUMENTS, documents, random_text, sample_dir, table
from tests.support.compare import read_input_rows, collect_rows, collect_sorted_values

INSULTS = ["idiot", "stupid", "loser", "worthless"]


@pytest.fixture(scope="module")
def texts():
    """Return training texts, every fifth of which has two insults near the end."""
    rng = Random(11)
    return [
        " ".join(
            [
                random_text(rng, 60),
                *rng.sample(INSULTS, 2 * (i % 5 == 0)),
                "a good café",
            ]
        )
        for i in range(300)
    ]


@pytest.fixture(scope="module")
def characters(texts):
    return CharacterModel.from_counts(count_ngrams(" ".join(texts)))


@pytest.fixture(scope="module")
def model(spark, texts):
    docs_df = documents(spark, texts)
    toxic_label = F.when(F.col("doc_id") > 3, F.col("doc_id") % 5 == 0).cast("int")
    labels_df = docs_df.select("doc_id", toxic_label.alias("toxic"))
    return fit_toxicity_model(docs_df, labels_df.union(labels_df), sample_docs=250)


def test_distributed_character_model_matches_local_model(model, characters):
    assert np.allclose(model.characters.costs, characters.costs)
    probability_sums = (
        np.exp(-characters.costs.astype(float)).reshape(-1, 32).sum(axis=1)
    )
    assert np.abs(probability_sums - 1).max() < 1e-3


@pytest.mark.parametrize(
    ("disguised", "restored"),
    [
        ("You 1d10t!!", "you idiot!!"),
        ("$tup!d l0$3r", "stupid loser"),
        ("10ser and 1diot", "loser and idiot"),
        ("worthle$$.", "worthless."),
        ("st*pid", "stupid"),
        ("the i d i o t is", "the idiot is"),
        ("l.o.s.e.r and id-iot", "loser and idiot"),
        ("l*o*s*e*r, a  s t u p i d  i d i o t", "loser, a  stupid  idiot"),
        ("s t u p 1 d!", "stupid!"),
        ("id\u200biot", "idiot"),
        ("stuuuupid worthlesssss iddiot", "stupid worthless idiot"),
        ("A good café, 2024 for $5!", "a good café, 2024 for $5!"),
        ("пример 例", "пример 例"),
    ],
)
def test_restores_obfuscated_words_and_only_lowercases_other_text(
    characters, disguised, restored
):
    assert characters.restorer()(disguised) == restored


@pytest.mark.parametrize(
    "runs", [["1", "d", "1", "0", "t"], ["l", " ", "ooo", "$", "*", "r"]]
)
def test_viterbi_finds_minimum_cost_path(characters, runs):
    def compute_path_cost(path):
        ngram_counts = count_ngrams("".join(text for text, _, _ in path))
        (ngram_ids,) = ngram_counts.nonzero()
        return ngram_counts[ngram_ids] @ characters.costs[ngram_ids] + sum(
            channel_cost for _, _, channel_cost in path
        )

    lattice = [arcs(run, False) for run in runs]
    expected = "".join(
        text for text, _, _ in min(product(*lattice), key=compute_path_cost)
    )
    assert viterbi(lattice, memoryview(characters.costs)) == expected


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    long_text = random_text(Random(12), 40_000)
    toxic_texts = ["idiot loser", "1d10t l o s e r", f"{long_text} stuuupid w0rthle$$"]
    scores_df = score_toxicity(
        documents(spark, [*toxic_texts, long_text, "a good café"]), model
    )
    plain_score, obfuscated_score, suffix_score, *clean_scores = (
        s for _, s in collect_sorted_values(scores_df, "doc_id", "score")
    )
    assert (
        plain_score == obfuscated_score
        and min(plain_score, suffix_score) > 0.9
        and max(clean_scores) < 0.3
    )


def test_edge_case_rows_are_scored_and_deobfuscated(spark, model):
    docs_df = table(
        spark, DOCUMENTS, [(1, None), (1, ""), (None, "!" * 50_000), (2, "a1" * 5000)]
    )
    scores = collect_sorted_values(score_toxicity(docs_df, model), "score")
    assert len(scores) == 4 and all(0 <= score < 0.3 for score in scores)
    assert collect_sorted_values(
        deobfuscate_texts(docs_df, model.characters), "text", "toxic"
    )[0] == ("", "extra")


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, empty_df.select("doc_id", F.lit(1).alias("toxic"))
    )
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        collect_sorted_values(
            score_toxicity(documents(spark, ["idiot"]), model), "score"
        )[0]
        < 0.3
    )


def test_training_examples_are_deduplicated_by_text_and_id(spark, texts):
    def fit_lexicon(rows):
        docs_df = table(spark, DOCUMENTS, rows)
        labels_df = docs_df.select("doc_id", (F.col("doc_id") % 5 == 0).alias("toxic"))
        lexicon = fit_toxicity_model(docs_df, labels_df).lexicon
        return dict(
            zip(lexicon.cues, zip(lexicon.toxic, lexicon.clean, lexicon.toxic_docs))
        )

    duplicate_text_rows = [(1000 + 5 * i, texts[0]) for i in range(150)]
    duplicate_id_rows = [(5, f"zo {text}") for text in texts[:50]]
    assert fit_lexicon(
        [*enumerate(texts), *duplicate_text_rows, *duplicate_id_rows]
    ) == fit_lexicon(enumerate(texts))


def test_stem_learned_from_few_examples_generalizes_to_unseen_suffixes(spark):
    rng = Random(18)
    insults = [
        " ".join(f"wrexl{vowel}{consonant}" for vowel in "aeo") for consonant in "bdgkm"
    ]
    examples = [f"{random_text(rng, 80)} {insult}" for insult in insults]
    examples += [random_text(rng, size) for size in (20, 80, 300, 1500) * 15]
    docs_df = documents(spark, examples)
    model = fit_toxicity_model(
        docs_df, docs_df.select("doc_id", (F.col("doc_id") < 5).alias("toxic"))
    )
    unseen_texts = [
        f"{random_text(rng, 80)} wrexlin wrexlus wrexlit",
        random_text(rng, 5000),
        "",
    ]
    toxic_score, *clean_scores = model.score(
        [text.lower().encode() for text in unseen_texts]
    )
    assert toxic_score > 0.5 and max(clean_scores) < 0.3


def test_f1_score_on_held_out_sample_labels(spark):
    input_dir = sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(input_dir, "labels")
    }
    rows = collect_rows(queries.toxicity(spark, input_dir))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true, y_pred = np.array(
        [(labels[row["doc_id"]], row["predicted"]) for row in held_out_rows]
    ).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= 0.93
