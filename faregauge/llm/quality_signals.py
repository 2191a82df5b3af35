"""Text signals for the labelling functions and hashed features for the quality classifier."""

import string
from collections.abc import Sequence

import numpy as np

from faregauge.llm.common.arrays import run_offsets, splitmix64
from faregauge.llm.common.words import Words

# Except for the word count, each signal is a fraction of the text's words.
SIGNALS = (
    "words",
    "with_symbols",
    "without_letters",
    "plain",
    "shouted",
    "function_words",
    "stuttered",
    "echoed",
    "repeated_pairs",
    "commonest_word",
)

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    a an and are as at be but by for from had has have he his i in is it not of on or she that the
    they this to was we were which will with you
    als auch auf das dem den der des die ein eine es für ich im ist mit nicht sich sie und von zu
    à au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
""".split()

_LOWER, _UPPER, _ACCENTED, _DIGIT, _PUNCTUATION, _EMPHASIS, _SYMBOL = (
    1 << n for n in range(7)
)
_LETTER = _LOWER | _UPPER | _ACCENTED
_REPETITION_WINDOW_WORDS = 4


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[128:] = _ACCENTED
    for byte_class, characters in (
        (0, string.whitespace),
        (_LOWER, string.ascii_lowercase),
        (_UPPER, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_PUNCTUATION, ".,;:'\"()-"),
        (_EMPHASIS, "!?"),
    ):
        classes[list(characters.encode())] = byte_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


class WordFeatures:
    """Per-word hashes, character classes and repetition statistics for a batch of texts."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = words = Words.of(texts)
        classes = _BYTE_CLASSES.take(words.data)
        self._kinds = np.bitwise_or.reduceat(classes, words.starts)
        self._first = classes[words.starts]
        self._last = classes[words.ends - 1]
        self._last_but_one = classes[words.ends - 2]

        lower_case = np.frombuffer(words.data.tobytes().lower(), np.uint8)
        self._hashes = Words(
            lower_case, words.starts, words.ends, words.bounds
        ).hashes()
        salted_hashes = splitmix64(self._hashes + words.texts().astype(np.uint64))
        self._word_gap, self._occurrences = _repetition_stats(salted_hashes)
        self._pair_gap, _ = _repetition_stats(
            salted_hashes * np.uint64(3) + np.roll(salted_hashes, 1)
        )

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the :data:`SIGNALS` for each text. All are zero for a text with no words."""
        function_words = Words.of([" ".join(FUNCTION_WORDS).encode()]).hashes()
        has_letters = self._kinds & _LETTER > 0
        has_symbols = (self._kinds & _SYMBOL) | (
            self._last & self._last_but_one & _EMPHASIS
        ) > 0
        has_multiple_bytes = self._last_but_one > 0
        flags = {
            "with_symbols": has_symbols,
            "without_letters": ~has_letters,
            "plain": has_letters & ~has_symbols & (self._kinds & _DIGIT == 0),
            "shouted": (self._kinds & (_UPPER | _LOWER) == _UPPER) & has_multiple_bytes,
            "function_words": np.isin(self._hashes, function_words),
            "stuttered": self._word_gap == 1,
            "echoed": (self._word_gap > 0)
            & (self._word_gap <= _REPETITION_WINDOW_WORDS),
            "repeated_pairs": self._pair_gap > 0,
        }
        counts = self.words.counts()
        totals = {name: self.words.totals(flag) for name, flag in flags.items()}
        totals["commonest_word"] = np.zeros_like(counts)
        np.maximum.at(totals["commonest_word"], self.words.texts(), self._occurrences)
        fractions = {
            name: total / np.maximum(counts, 1) for name, total in totals.items()
        }
        return {"words": counts.astype(float), **fractions}

    def features(self, num_bits: int) -> list[np.ndarray]:
        """Return three hashed features per word: its identity, shape and repetition pattern.

        Each feature type gets a quarter of the ``2 ** num_bits`` buckets, so types never collide.
        """
        shape = np.stack(
            [self._kinds, self._first, self._last_but_one, self._last], axis=1
        )
        repetition = 2 * np.frexp(np.minimum(self._word_gap, 16))[1] + (
            self._pair_gap > 0
        )
        hashes_by_type = (
            self._hashes,
            splitmix64(shape.view(np.uint32).ravel()),
            splitmix64(~repetition),
        )
        num_buckets = 2**num_bits // 4
        return [
            i * num_buckets + (hashes & num_buckets - 1).astype(np.int64)
            for i, hashes in enumerate(hashes_by_type)
        ]


def _repetition_stats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's distance to its previous occurrence (0 if none) and its total count."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    # Pack the position into the low bits so that a plain sort groups equal hashes in input order.
    keys = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    positions = (keys & index_mask).astype(np.int64)
    offsets = run_offsets(keys & ~index_mask)
    deltas = np.diff(positions, prepend=0)
    sizes = np.diff(offsets)
    deltas[offsets[:-1]] = 0
    gaps = np.empty_like(positions)
    occurrences = np.empty_like(positions)
    gaps[positions], occurrences[positions] = deltas, np.repeat(sizes, sizes)
    return gaps, occurrences
