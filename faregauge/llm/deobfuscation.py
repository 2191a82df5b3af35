"""Deobfuscation of leetspeak, letter spacing and repetition with a noisy-channel model.

Each potentially obfuscated span is expanded into a lattice that lists the candidate decodings and
their costs for each run of one character. The Viterbi algorithm finds the lowest-cost decoding
under those channel costs and a character language model fitted on the corpus. All other text is
only lowercased. The model covers the Latin script; other scripts pass through.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.words import iter_text_chunks

# Maps digits and symbols to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel costs, as negative natural logarithms. An unchanged letter has zero cost.
_SUBSTITUTION_COST = 2.0
_EXTRA_SYMBOL_COST = 7.0
_UNUSUAL_GAP_COST = 3.0
_DOUBLED_CHAR_COST = 6.0
_ELONGATION_COST = 1.0

# The model predicts one of 32 symbols from the previous three in the word. Symbol 0 is the word
# boundary, 1-26 are a-z, and accented letters share the remaining symbols.
_ORDER, _SYMBOL_BITS = 4, 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_MIN_PROBABILITY = 1e-6

_LETTER = "[a-zß-öø-ɏ]"
_LEET_CHAR = f"[{re.escape(''.join(LEETSPEAK))}]"
_GLYPH = _LETTER[:-1] + _LEET_CHAR[1:]
# Full stop, underscore, soft hyphen, zero-width characters and hyphen.
_JOINER = r"[._\u00ad\u200b-\u200d-]"
_SPACED_GLYPHS = (
    rf"{_GLYPH}(?:(?: {{1,2}}|\*|{_JOINER}){_GLYPH}(?!(?![!*]){_GLYPH})){{2,}}+"
)
_WORD = rf"{_GLYPH}++(?:{_JOINER}{_GLYPH}++)*+"
# Exclamation marks, or three or more symbols, at the end of a word do not count as obfuscation.
_DECORATION = rf"(?:!++|[$*+@|]{{3,}}+)(?!{_GLYPH})"
_IRREGULAR = rf"(?:({_LETTER})(?!\2))*+(?:{_LETTER}|(?!{_DECORATION}){_LEET_CHAR}|{_JOINER}{_GLYPH})"
_OBFUSCATION_CANDIDATE = re.compile(
    rf"(?<!{_GLYPH})(?:({_SPACED_GLYPHS})|(?={_IRREGULAR}){_WORD})"
)
_HAS_LETTER = re.compile(_LETTER)
_CHAR_RUNS = re.compile(r"((.)\2*+)")
_SPAN_CACHE_SIZE = 1 << 17

# A candidate decoding of a character run: (text, symbols, channel cost).
Arc = tuple[str, tuple[int, ...], float]


def _build_symbol_table() -> np.ndarray:
    codes = np.arange(ord("ɏ") + 2)
    is_letter = np.array([bool(_HAS_LETTER.match(chr(code))) for code in codes])
    symbols = np.where(
        codes <= ord("z"), codes - ord("a") + 1, 27 + codes % (_NUM_SYMBOLS - 27)
    )
    return (symbols * is_letter).astype(np.int32)


_CODE_POINT_TO_SYMBOL = _build_symbol_table()


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram language model.

    ``costs[context * 32 + symbol]`` is the negative log-probability of a symbol given its context.
    """

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Smooth the n-gram counts by Witten-Bell interpolation with all shorter contexts."""
        ngram_counts = counts.reshape((_NUM_SYMBOLS,) * _ORDER)
        probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for n_dropped in reversed(range(_ORDER)):
            marginal = ngram_counts.sum(axis=tuple(range(n_dropped)))
            n_types = np.maximum((marginal > 0).sum(axis=-1, keepdims=True), 1)
            probs = (marginal + n_types * probs) / (
                marginal.sum(axis=-1, keepdims=True) + n_types
            )
        return cls(
            -np.log(np.maximum(probs, _MIN_PROBABILITY)).astype(np.float32).ravel()
        )

    def restorer(self) -> Callable[[str], str]:
        """Return a function that lowercases and deobfuscates text. Create one per task."""
        costs = memoryview(self.costs)
        cached_arcs = lru_cache(_SPAN_CACHE_SIZE)(arcs)

        @lru_cache(_SPAN_CACHE_SIZE)
        def decode_span(span: str, spaced_out: bool) -> str:
            if not _HAS_LETTER.search(span):
                return span
            stripped = span.rstrip("!")
            lattice = [
                cached_arcs(run, spaced_out) for run, _ in _CHAR_RUNS.findall(stripped)
            ]
            return viterbi(lattice, costs) + span[len(stripped) :]

        def decode_match(match: re.Match) -> str:
            return decode_span(match[0], match[1] is not None)

        return lambda text: _OBFUSCATION_CANDIDATE.sub(decode_match, text.lower())


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on ``text``. The model is uniform if there are no n-grams."""
    ngrams = docs.select("text").mapInArrow(
        _count_partition_ngrams, "gram bigint, count bigint"
    )
    # Safe to collect: there are at most 32 ** 4 rows.
    totals = ngrams.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel.from_counts(counts)


def arcs(run: str, spaced_out: bool) -> list[Arc]:
    """Return the candidate decodings for a run of one character.

    ``spaced_out`` indicates that the run is part of a word written as separated characters.
    """
    char = run[0]
    repeat_cost = _DOUBLED_CHAR_COST if len(run) == 2 else _ELONGATION_COST
    if _HAS_LETTER.match(char):
        candidates = [
            (run, 0.0),
            *((char * n, repeat_cost) for n in (1, 2) if n < len(run)),
        ]
    elif char in LEETSPEAK:
        candidates = [(run, _EXTRA_SYMBOL_COST * len(run))] + [
            (letter * n, _SUBSTITUTION_COST + (n < len(run)) * repeat_cost)
            for letter in LEETSPEAK[char]
            for n in range(1, min(len(run), 2) + 1)
        ]
        candidates += [("", 0.0)] if spaced_out and run == "*" else []
    elif spaced_out and len(run) == 1:
        candidates = [("", 0.0), (run, _UNUSUAL_GAP_COST)]
    else:
        candidates = [(run, 0.0), ("", _UNUSUAL_GAP_COST)]
    return [
        (text, tuple(_encode_symbols(text).tolist()), cost) for text, cost in candidates
    ]


def viterbi(lattice: Iterable[list[Arc]], costs: memoryview) -> str:
    """Decode the lowest-cost path through a lattice, assuming a word boundary at each end."""
    states: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for candidates in (*lattice, [("", (0,), 0.0)]):
        next_states: dict[int, tuple[float, tuple]] = {}
        for prev_context, (path_cost, path) in states.items():
            for text, symbols, cost in candidates:
                context, cost = prev_context, cost + path_cost
                for symbol in symbols:
                    # The model does not score consecutive word boundaries.
                    if ngram := context << _SYMBOL_BITS | symbol:
                        cost += costs[ngram]
                    context = symbol and ngram % _NUM_CONTEXTS
                if context not in next_states or cost < next_states[context][0]:
                    next_states[context] = (cost, (path, text))
        states = next_states
    path, texts = states[0][1], []
    while path:
        path, text = path
        texts.append(text)
    return "".join(reversed(texts))


def count_ngrams(text: str) -> np.ndarray:
    """Count how often each symbol follows each context in a text."""
    symbols = _encode_symbols(" " * (_ORDER - 1) + text.lower() + " ")
    ngrams = symbols[_ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, _ORDER):
        prev_symbols = symbols[_ORDER - 1 - lag : -lag] * in_word
        ngrams |= prev_symbols << lag * _SYMBOL_BITS
        in_word = prev_symbols > 0
    counts = np.bincount(ngrams, minlength=_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[0] = 0
    return counts


def _encode_symbols(text: str) -> np.ndarray:
    return _CODE_POINT_TO_SYMBOL.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            counts += count_ngrams(b" ".join(texts).decode(errors="replace"))
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})
