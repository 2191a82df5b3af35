"""Toxicity scoring of deobfuscated text.

The scorer learns from labelled documents which *cues* (words and word prefixes) indicate toxicity.
Each text is scored on its highest-lift words, so that a few insults are not diluted in a long text,
and on its cue density, since long texts contain weak cues by chance. Logistic regression converts
these features into a probability.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import splitmix64
from faregauge.llm.common.logistic import SparseMatrix, fit_logistic, sigmoid
from faregauge.llm.common.rows import sample_by_hash, deduplicate_by_id
from faregauge.llm.common.words import Words, iter_text_chunks
from faregauge.llm.deobfuscation import CharacterModel, fit_character_model
from faregauge.storage.scratch import materialized

SAMPLE_DOCS = 20_000
MAX_LEXICON_CUES = 100_000

_STEM_BYTES = (4, 5, 6, 7)
_IS_WORD_BYTE = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
# Additive smoothing: a pseudocount per cue, split between the classes according to the prior.
_SMOOTHING_COUNT = 1
# Minimum lift and toxic document frequency for a cue to count as evidence.
_MIN_LIFT = 3
_MIN_TOXIC_DOCS = 2
_TOP_K_WORDS = 3
# Added to the density denominator so that density does not dominate the score of very short texts.
_SHRINKAGE_WORDS = 20
# Cap on the distinct word count used to normalise the top-k words' evidence.
_PAGE_WORDS = 500
_NUM_FEATURES = _TOP_K_WORDS + 3
_REG_PARAM = 0.01
_CUE_COUNTS_SCHEMA = (
    "cue bigint, toxic bigint, clean bigint, toxic_docs bigint, most_clean bigint"
)


@dataclass(frozen=True)
class Lexicon:
    """Cue hashes with their ``toxic`` and ``clean`` occurrence counts and toxic document frequency.

    Each distinct word in a text counts as one occurrence of its cues. A stem that appears with
    several suffixes is therefore learned from few examples, while repeating a word has no effect.
    """

    cues: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_docs: np.ndarray
    toxic_share: float

    def prior_log_odds(self) -> float:
        return float(np.log(self.toxic_share / (1 - self.toxic_share)))

    def features(
        self, texts: Sequence[bytes], train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build a feature row per text: top-k word log lifts, cue density, brevity and intercept.

        Pass ``train_labels`` when featurizing the lexicon's training examples. Each is then
        excluded from the counts (leave-one-out), so its features resemble those of unseen text.
        """
        words = _distinct_words(texts)
        lifts = self._lifts(words, train_labels)
        word_counts = words.counts()

        cue_word_idx = np.flatnonzero(lifts > 1)
        word_to_text = words.texts()
        cue_word_idx = cue_word_idx[
            np.lexsort((-lifts[cue_word_idx], word_to_text[cue_word_idx]))
        ]
        text_idx = word_to_text[cue_word_idx]
        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_log_lifts = np.zeros((len(texts), _TOP_K_WORDS))
        is_top_k = rank < _TOP_K_WORDS
        top_log_lifts[text_idx[is_top_k], rank[is_top_k]] = np.log(
            lifts[cue_word_idx[is_top_k]]
        )

        capped_counts = np.minimum(word_counts, _PAGE_WORDS)
        overall_density = words.totals(lifts - 1) / (word_counts + _SHRINKAGE_WORDS)
        top_k_density = np.expm1(top_log_lifts).sum(axis=1) / (
            capped_counts + _SHRINKAGE_WORDS
        )
        density = np.maximum(overall_density, top_k_density) * _SHRINKAGE_WORDS
        brevity = np.log((_PAGE_WORDS + 1) / (capped_counts + 1))
        return np.column_stack(
            [top_log_lifts, np.log1p(density), brevity, np.ones(len(texts))]
        )

    def _lifts(self, words: Words, train_labels: np.ndarray | None) -> np.ndarray:
        """Return each word's maximum cue lift, or 1 if none of its cues meets the thresholds."""
        word_to_text = words.texts()
        lifts = np.ones(len(words.starts))
        for word_idx, cues in _extract_cues(words):
            cue_idx = self.cues.get_indexer(cues)
            word_idx = word_idx[cue_idx >= 0]
            cue_idx = cue_idx[cue_idx >= 0]
            toxic = self.toxic[cue_idx]
            clean = self.clean[cue_idx]
            toxic_docs = self.toxic_docs[cue_idx]
            if train_labels is not None:
                is_toxic = train_labels[word_to_text[word_idx]]
                pair_codes, _ = pd.factorize(
                    word_to_text[word_idx] * len(self.cues) + cue_idx
                )
                pair_counts = np.bincount(pair_codes)[pair_codes]
                toxic = toxic - is_toxic * pair_counts
                clean = clean - (1 - is_toxic) * pair_counts
                toxic_docs = toxic_docs - is_toxic
            lift = _normalized_lift(toxic, clean, self.toxic_share) * (
                toxic_docs >= _MIN_TOXIC_DOCS
            )
            lifts[word_idx] = np.maximum(lifts[word_idx], lift)
        return lifts


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, a cue lexicon and logistic regression weights."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic.

        Scores of texts with no cues are capped at the prior.
        """
        features = self.lexicon.features(texts)
        evidence = (features * self.weights).sum(axis=1)
        evidence = np.where(features[:, 0] > 0, evidence, np.minimum(evidence, 0))
        return sigmoid(self.lexicon.prior_log_odds() + evidence)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    max_cues: int = MAX_LEXICON_CUES,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` rows and ``(doc_id, toxic)`` labels for a subset of them.

    The character model is fitted on all documents. The scorer is fitted on a hash-based sample of
    at most ``sample_docs`` labelled ids and keeps the top ``max_cues`` cues.

    Labels with a null id or value are ignored, and an id is toxic if any of its labels is.
    Duplicate ids keep their smallest text, and identical texts count as one example. Without toxic
    examples every score is near 0. The examples should cover the corpus's range of text lengths: a
    model trained on a few short texts overestimates the toxicity of long ones.
    """
    character_model = fit_character_model(docs)
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("bigint")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sample_by_hash(
        valid_labels, valid_labels.count(), sample_docs, ["doc_id"]
    )
    train_labels = F.broadcast(sampled_labels.orderBy("lot").limit(sample_docs))
    labelled_docs = docs.select("doc_id", "text").join(train_labels, "doc_id")
    deobfuscated = deobfuscate_texts(
        deduplicate_by_id(labelled_docs, "doc_id", "text"), character_model
    )
    # Deduplicate by text, or copies of a toxic text would turn all its ordinary words into cues.
    unique_texts = deobfuscated.groupBy("text").agg(F.max("toxic").alias("toxic"))

    with materialized(unique_texts, "examples") as examples:
        num_toxic, num_examples = examples.agg(
            F.zeroifnull(F.sum("toxic")), F.count("*")
        ).first()
        lexicon = _build_lexicon(
            examples, (num_toxic + 0.1) / (num_examples + 1), max_cues
        )
        featurize = partial(_featurize_examples, lexicon=lexicon)
        feature_table = examples.mapInArrow(
            featurize, "toxic bigint, features array<double>"
        ).toArrow()
    features = (
        pc.list_flatten(feature_table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    weights = _fit_weights(
        features, feature_table["toxic"].to_numpy(), lexicon.prior_log_odds()
    )
    return ToxicityModel(character_model, lexicon, weights)


def deobfuscate_texts(docs: DataFrame, character_model: CharacterModel) -> DataFrame:
    """Lowercase and deobfuscate the ``text`` column. Nulls become empty strings."""

    @F.arrow_udf("string")
    def deobfuscate_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = character_model.restorer()
        for text_batch in text_batches:
            for _, texts in iter_text_chunks(text_batch):
                yield pa.array(
                    [deobfuscate(text.decode(errors="replace")) for text in texts]
                )

    return docs.withColumn("text", deobfuscate_udf("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score depends only on the text, so ids may be null or duplicated. Null and empty texts are
    scored as having no cues. No shuffle is required.
    """

    @F.arrow_udf("double")
    def score_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscate = model.characters.restorer()
        for text_batch in text_batches:
            for _, texts in iter_text_chunks(text_batch):
                deobfuscated = [
                    deobfuscate(text.decode(errors="replace")).encode()
                    for text in texts
                ]
                yield pa.array(model.score(deobfuscated))

    return docs.select("doc_id", score_udf("text").alias("score"))


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, prior_log_odds: float
) -> np.ndarray:
    """Fit logistic regression weights that are non-negative except for the last, the intercept.

    The constraint prevents length alone or the absence of a cue from making a text toxic,
    regardless of the training data. While any feature has a negative weight, the most negative one
    is zeroed out and the model is refitted.
    """
    # Sorting makes the fit independent of the order in which the examples arrive.
    rows, counts = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    while True:
        weights = fit_logistic(
            SparseMatrix.of(rows[:, :-1]),
            rows[:, -1],
            prior_log_odds,
            _REG_PARAM,
            counts,
        )
        if weights[:-1].min() >= 0:
            return weights
        rows[:, weights[:-1].argmin()] = 0


def _normalized_lift[Counts](
    toxic: Counts, clean: Counts, toxic_share: float
) -> Counts:
    """Return a cue's smoothed toxic-to-clean likelihood ratio, divided by ``_MIN_LIFT``."""
    ratio = (toxic / toxic_share + _SMOOTHING_COUNT) / (
        clean / (1 - toxic_share) + _SMOOTHING_COUNT
    )
    return ratio / _MIN_LIFT


def _distinct_words(texts: Sequence[bytes]) -> Words:
    """Return the first occurrence of each word in each text."""
    words = Words.of(texts, _IS_WORD_BYTE)
    dedup_keys = words.hashes() ^ splitmix64(words.texts())
    first_idx = np.flatnonzero(~pd.Index(dedup_keys).duplicated())
    bounds = np.searchsorted(first_idx, words.bounds)
    return Words(words.data, words.starts[first_idx], words.ends[first_idx], bounds)


def _extract_cues(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and cue hashes, first for whole words and then for each prefix length."""
    yield np.arange(len(words.starts)), words.hashes().view(np.int64)
    prefixes = words.heads(max(_STEM_BYTES))
    for prefix_len in _STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts >= prefix_len)
        yield word_idx, splitmix64(
            prefixes[word_idx] & np.uint64((1 << 8 * prefix_len) - 1)
        ).view(np.int64)


def _build_lexicon(examples: DataFrame, toxic_share: float, max_cues: int) -> Lexicon:
    # Use the highest leave-one-out lift: holding out a clean example removes its cue occurrences.
    lift = _normalized_lift(
        F.col("toxic"), F.col("clean") - F.col("most_clean"), toxic_share
    )
    count_cols = ("toxic", "clean", "toxic_docs")
    top_cues = (
        examples.mapInArrow(_count_cues, _CUE_COUNTS_SCHEMA)
        .groupBy("cue")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.max("most_clean").alias("most_clean"),
        )
        .where((F.col("toxic_docs") >= _MIN_TOXIC_DOCS) & (lift > 1))
        .orderBy(lift.desc(), "cue")
        .limit(max_cues)
        .toArrow()
    )
    counts = (top_cues[name].to_numpy() for name in count_cols)
    return Lexicon(pd.Index(top_cues["cue"].to_numpy()), *counts, toxic_share)


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = _distinct_words(texts)
            labels = batch["toxic"][rows].to_numpy()
            for word_idx, cues in _extract_cues(words):
                cue_codes, unique_cues = pd.factorize(cues)
                pairs = np.unique_counts(
                    cue_codes * len(texts) + words.texts()[word_idx]
                )
                cue_idx, text_idx = np.divmod(pairs.values, len(texts))
                is_toxic = labels[text_idx]
                counts = np.zeros((4, len(unique_cues)), np.int64)
                toxic, clean, toxic_docs, max_clean_per_doc = counts
                np.add.at(toxic, cue_idx, pairs.counts * is_toxic)
                np.add.at(clean, cue_idx, pairs.counts * (1 - is_toxic))
                np.add.at(toxic_docs, cue_idx, is_toxic)
                np.maximum.at(max_clean_per_doc, cue_idx, pairs.counts * (1 - is_toxic))
                column_names = ["cue", "toxic", "clean", "toxic_docs", "most_clean"]
                yield pa.record_batch([unique_cues, *counts], column_names)


def _featurize_examples(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            labels = batch["toxic"][rows].to_numpy()
            features = lexicon.features(texts, labels)
            yield pa.record_batch({"toxic": labels, "features": features.tolist()})
