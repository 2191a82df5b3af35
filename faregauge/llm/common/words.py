"""Vectorized word tokenization of text batches into arrays of byte offsets and hashes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faregauge.llm.common.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# A word is a run of anything but ASCII whitespace, defined as a Spark regex and a byte table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])

CHUNK_BYTES = 1 << 20

_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row slice, UTF-8 texts)`` chunks of about ``chunk_bytes``. Nulls become empty."""
    texts = column.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, end in pairwise(run_offsets(end_offsets // chunk_bytes).tolist()):
        yield slice(start, end), [text or b"" for text in texts[start:end].to_pylist()]


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at index ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], is_word_byte: np.ndarray = NOT_SPACE
    ) -> "Words":
        """Tokenize texts into runs of the bytes flagged in the ``is_word_byte`` lookup table."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * _LIMB_BYTES]), np.uint8)
        word_mask = is_word_byte.take(data)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.texts(), values, len(self.bounds) - 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        sizes = self.ends - self.starts
        hashes = splitmix64(self._limbs(self.starts, sizes)) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > _LIMB_BYTES)
        n_extra = (sizes[long_words] - 1) // _LIMB_BYTES
        word_idx = np.repeat(long_words, n_extra)
        offsets = concat_ranges(1, n_extra) * _LIMB_BYTES
        limbs = self._limbs(self.starts[word_idx] + offsets, sizes[word_idx] - offsets)
        np.add.at(hashes, word_idx, splitmix64(limbs ^ splitmix64(offsets)))
        return hashes

    def heads(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes of each word (at most eight) into an integer."""
        return self._limbs(self.starts, np.minimum(self.ends - self.starts, size))

    def _limbs(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) - _LIMB_BYTES + 1, "<u8", self.data, strides=1
        )
        return sliding_view[positions] & _LIMB_MASKS.take(sizes, mode="clip")


def extract_word_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    """Return the text of each non-empty span of word indices, preserving internal whitespace.

    The text's leading and trailing whitespace is included with its first and last word.
    """
    words = Words.of([text])
    starts, ends = words.starts - 1, words.ends - 1
    starts[:1], ends[-1:] = 0, len(text)
    return [
        text[starts[start] : ends[min(end, len(ends)) - 1]]
        for start, end in spans
        if start < min(end, len(ends))
    ]
