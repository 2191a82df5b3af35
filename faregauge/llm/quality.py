"""A document quality classifier trained with weak supervision.

Overlapping labelling functions vote on every document. A label model estimates their reliability
from corpus-wide vote pattern counts. Its posterior labels then train a logistic regression on
hashed features, which scores every document, including those where the labelling functions abstain.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import list_array, segment_ids
from faregauge.llm.common.logistic import SparseMatrix, fit_logistic, sigmoid
from faregauge.llm.common.rows import sample_by_hash
from faregauge.llm.common.words import iter_text_chunks
from faregauge.llm.quality_signals import SIGNALS, WordFeatures
from faregauge.llm.weak_labels import LabelModel, fit_label_model

QUALITY_THRESHOLD = 0.5
SAMPLE_DOCS = 4000

# Limit the feature space so that the sample stays small even for book-length documents.
_FEATURE_BITS = 14
# Added to the word count when normalising features, so very short texts score near the prior.
_SHRINKAGE_WORDS = 10
_L2_PENALTY = 0.02
_SIGNALS_SCHEMA = ", ".join(f"{name} double" for name in SIGNALS)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes +1 when a signal is at or beyond ``good``, and -1 when it is at or beyond ``bad``.

    Abstains between the two thresholds, and on texts with fewer than ``min_words`` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int

    def vote(self) -> Column:
        scaled = (F.col(self.signal) - self.good) / (self.bad - self.good)
        too_short = F.col("words") < self.min_words
        return (
            F.when(too_short, 0).when(scaled <= 0, 1).when(scaled >= 1, -1).otherwise(0)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("with_symbols", good=0.05, bad=0.15, min_words=10),
    LabellingFunction("without_letters", good=0.1, bad=0.25, min_words=15),
    LabellingFunction("plain", good=0.85, bad=0.7, min_words=15),
    LabellingFunction("shouted", good=0.1, bad=0.3, min_words=10),
    LabellingFunction("function_words", good=0.12, bad=0.05, min_words=30),
    LabellingFunction("stuttered", good=0.05, bad=0.2, min_words=10),
    LabellingFunction("echoed", good=0.12, bad=0.3, min_words=10),
    LabellingFunction("repeated_pairs", good=0.3, bad=0.6, min_words=15),
    LabellingFunction("commonest_word", good=0.12, bad=0.25, min_words=30),
)


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the weights of the hashed features."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""
        weights = self.weights.astype(np.float32)
        prior = self.labels.prior_log_odds()

        @F.arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            scores = np.zeros(len(column))
            for rows, texts in iter_text_chunks(column):
                word_features = WordFeatures(texts)
                word_scores = sum(
                    weights[features]
                    for features in word_features.features(_FEATURE_BITS)
                )
                word_counts = word_features.words.counts()
                evidence = word_features.words.totals(word_scores) / (
                    word_counts + _SHRINKAGE_WORDS
                )
                scores[rows] = sigmoid(prior + evidence) * (word_counts > 0)
            return pa.array(scores)

        return quality_score(text_col)


def fit_quality_model(
    docs: DataFrame,
    labelling_fns: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Fit a quality model on unlabelled ``(doc_id, text)`` rows.

    The label model uses every row, including duplicates. The classifier is fitted on a hash-based
    sample of at most ``sample_docs`` rows. A model fitted on empty input scores every text with at
    least one word as good.
    """
    votes = F.array(*[fn.vote() for fn in labelling_fns]).alias("votes")
    # There are at most 3 ** len(labelling_fns) vote patterns, regardless of corpus size.
    signals = docs.select("text").mapInArrow(_compute_signals, _SIGNALS_SCHEMA)
    patterns = signals.groupBy(votes).count().toArrow()
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(_vote_matrix(patterns, len(labelling_fns)), counts)

    training_docs = sample_by_hash(
        docs.select("doc_id", "text"),
        int(counts.sum()),
        sample_docs,
        ["doc_id", "text"],
    )
    features = training_docs.select("lot", "text").mapInArrow(
        _extract_features,
        f"{_SIGNALS_SCHEMA}, lot bigint, features array<int>, shares array<float>",
    )
    sample = (
        features.select("lot", votes, "features", "shares")
        .orderBy("lot")
        .limit(sample_docs)
    )
    sample = sample.toArrow()
    matrix = SparseMatrix(
        segment_ids(pc.list_value_length(sample["features"]).to_numpy()),
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_flatten(sample["shares"]).to_numpy(),
        1 << _FEATURE_BITS,
    )
    targets = label_model.posterior(_vote_matrix(sample, len(labelling_fns)))
    return QualityModel(
        label_model,
        fit_logistic(matrix, targets, label_model.prior_log_odds(), _L2_PENALTY),
    )


def quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``kept`` flag; ids may be null or duplicated."""
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(model.score() >= threshold)


def _vote_matrix(table: pa.Table, num_labelling_fns: int) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, num_labelling_fns)


def _compute_signals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            yield pa.record_batch(WordFeatures(texts).signals())


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            word_features = WordFeatures(texts)
            keys = (
                word_features.words.texts() << _FEATURE_BITS
                | word_features.features(_FEATURE_BITS)
            )
            unique_keys, counts = np.unique(keys, return_counts=True)
            text_idx, feature_idx = np.divmod(unique_keys, 1 << _FEATURE_BITS)
            frequencies = counts / (
                word_features.words.counts()[text_idx] + _SHRINKAGE_WORDS
            )
            offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
            yield pa.record_batch(
                {
                    **word_features.signals(),
                    "lot": batch["lot"][rows],
                    "features": list_array(offsets, feature_idx.astype(np.int32)),
                    "shares": list_array(offsets, frequencies.astype(np.float32)),
                }
            )
