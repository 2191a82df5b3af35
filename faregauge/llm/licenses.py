"""Sentence-based licence detection.

Candidate legal sentences are normalised and mapped to the ids of known licence sentences. Ordered
rules are then matched against the sequence of ids. Only built-in, row-level expressions are used,
so there is no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.license_rules import (
    CATEGORIES,
    TRIGGER_WORDS,
    NEGATION_PATTERN,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN, DENIED = "unknown", "denied"

# A sentence ends at terminal punctuation or a blank line, but not at a single line break.
_SENTENCE_END = r"[.!?](?<!\b(?:v|ver|inc|ltd|no)\.)[\"')]?\s|\n[ \t\r#*/]*+\n"
_NON_WORD_CHARS = r"[^\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Detect the licences in the full text of each ``(doc_id, text)`` row.

    ``licenses`` holds the sorted licence names of the matching rules, and ``category`` is their
    most restrictive category. ``sentence_ids`` lists the legal sentences in order, with
    ``unknown`` for those that match no pattern. If no licence is found, the category is
    ``unknown`` when there are legal sentences and ``none`` otherwise, including for null and empty
    texts. Ids may be null or duplicated. Empty input produces empty output.
    """
    text = F.col("text")
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END),
        lambda sentence: _is_legal_sentence(sentence, patterns),
    )
    is_candidate = _contains_any(text, LEGAL_WORDS) | _may_match_patterns(
        text, patterns
    )
    matched_ids = F.transform(
        "sentences", lambda sentence: _match_sentence_ids(sentence, patterns)
    )
    matches = F.col("found")
    fallback_category = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    strictest_category = F.get(
        F.array_intersect(F.lit(list(CATEGORIES)), matches["category"]), 0
    )
    return (
        docs.select("doc_id", F.lower(text).alias("text"))
        .withColumn(
            "sentences",
            F.when(is_candidate, F.transform(legal_sentences, _normalise_sentence)),
        )
        .select(
            "doc_id",
            F.coalesce(F.flatten(matched_ids), F.array()).alias("sentence_ids"),
        )
        .withColumn("found", _matching_rules(F.col("sentence_ids"), rules))
        .select(
            "doc_id",
            F.array_sort(F.array_distinct(F.array_compact(matches["license"]))).alias(
                "licenses"
            ),
            F.coalesce(strictest_category, fallback_category).alias("category"),
            "sentence_ids",
        )
    )


def _is_legal_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Check whether a sentence contains a legal keyword or matches one of the patterns."""

    def matches_any_pattern(normalised: Column) -> Column:
        return reduce(or_, map(normalised.rlike, patterns.values()), F.lit(False))

    # Wrap the sentence in a single-element array so it is normalised once, not once per pattern.
    has_match = F.exists(F.array(_normalise_sentence(sentence)), matches_any_pattern)
    return _contains_any(sentence, LEGAL_WORDS) | (
        _may_match_patterns(sentence, patterns) & has_match
    )


def _may_match_patterns(text: Column, patterns: Mapping[str, str]) -> Column:
    """Prefilter text by trigger words. Always true for custom patterns, which they do not cover."""
    all_built_in = set(patterns.values()) <= set(SENTENCE_PATTERNS.values())
    return _contains_any(text, TRIGGER_WORDS) if all_built_in else F.lit(True)


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(word) for word in words))


def _normalise_sentence(sentence: Column) -> Column:
    expanded = F.replace(sentence, F.lit("©"), F.lit(" copyright "))
    standardised = F.replace(expanded, F.lit("licenc"), F.lit("licens"))
    return F.trim(F.regexp_replace(standardised, _NON_WORD_CHARS, " "))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of all patterns that match a normalised sentence.

    A negated sentence maps to ``denied``, and an unmatched one to ``unknown``.
    """
    matches = F.array(
        *[F.when(sentence.rlike(pattern), name) for name, pattern in patterns.items()]
    )
    joined_ids = F.coalesce(
        F.nullif(F.array_join(matches, " "), F.lit("")), F.lit(UNKNOWN)
    )
    return F.split(
        F.when(sentence.rlike(NEGATION_PATTERN), DENIED).otherwise(joined_ids), " "
    )


def _matching_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules to the sentence ids in order and return those that match.

    The ids are encoded as ``<a><b>``, and each match is consumed by replacing it with ``<>``.
    """
    rule_array = F.array(
        *[
            F.struct(
                F.lit(rule.license).cast("string").alias("license"),
                F.lit(rule.category).cast("string").alias("category"),
                F.lit(re.sub(r"(\w+)(\??) ?", r"(?:<\1>)\2", rule.sentences)).alias(
                    "pattern"
                ),
            )
            for rule in rules
        ]
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        may_match = F.isnotnull(rule["license"]) | (F.size(state["found"]) > 0)
        updated = F.struct(
            F.regexp_replace(state["rest"], rule["pattern"], F.lit("<>")).alias("rest"),
            F.array_append(state["found"], rule).alias("found"),
        )
        return F.when(
            may_match & F.rlike(state["rest"], rule["pattern"]), updated
        ).otherwise(state)

    known_ids = F.array_join(F.array_remove(sentence_ids, UNKNOWN), "><")
    no_matches = F.slice(rule_array, 1, 0)
    initial_state = F.struct(
        F.concat(F.lit("<"), known_ids, F.lit(">")).alias("rest"),
        no_matches.alias("found"),
    )
    matches = F.aggregate(rule_array, initial_state, apply_rule)["found"]
    return F.when(F.size(sentence_ids) > 0, matches).otherwise(no_matches)
