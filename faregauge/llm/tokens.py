"""Documents as token ids, cut into pieces that fit a training sequence."""

import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from faregauge.llm.common.arrays import (
    binary_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from faregauge.llm.common.words import iter_text_chunks

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_CHUNK_BYTES = 3 << 20
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 100
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[\w<>|/\[\]-]+", re.ASCII)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, add ``end_id`` and cut after every ``max_length`` ids.

    Gives ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``: unsigned little-endian
    integers of two bytes each, or of four if the vocabulary needs them. Each row is a document,
    whether its id is null, unique or repeated. A null or empty text is ``end_id`` alone.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    cut = partial(
        _tokenize_batches, definition=shared, max_length=max_length, end_id=end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(cut, PIECES_SCHEMA)


def unpack_ids(ids: bytes, length: int) -> np.ndarray:
    """The ``length`` ids of a piece or sequence."""
    return np.frombuffer(ids, f"<u{len(ids) // length}")


def ids_checksum(ids: str, length: str) -> Column:
    """The CRC-32 of the ids as 32-bit integers, whichever width they are stored in."""

    @F.arrow_udf("bigint")
    def checksums(packed: pa.Array, lengths: pa.Array) -> pa.Array:
        unpacked = map(
            unpack_ids, (value.as_buffer() for value in packed), lengths.to_pylist()
        )
        return pa.array(
            [zlib.crc32(piece.astype("<u4")) for piece in unpacked], pa.int64()
        )

    return checksums(ids, length)


class CachingEncoder:
    """A tokenizer that remembers the ids of words, which spares it most of its work.

    That is sound for plain byte-level BPE, where no token reaches beyond the end of a word. Any
    other tokenizer gets each text whole.
    """

    def __init__(self, definition: str, end_id: int = 0):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()
        largest_id = max(self._tokenizer.get_vocab_size() - 1, end_id)
        self.id_type = np.dtype("<u2" if largest_id < 1 << 16 else "<u4")

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of valid UTF-8 texts end to end, and the bounds of each text's among them."""
        data = b"".join(texts)
        text_bounds = sizes_to_offsets([len(text) for text in texts])
        if self._token_bytes is None:
            return self._tokenize(data, text_bounds)
        is_cut = _find_word_ends(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        ids = self._ids_of(binary_array(cuts, data))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, text_bounds)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), []

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        known = len(self._words)
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = numbered.dictionary
        self._ids.append(self._tokenize_words(self._words[known:]))
        return pa.concat_arrays(self._ids).take(numbered.indices[known:])

    def _tokenize_words(self, words: pa.Array) -> pa.LargeListArray:
        """Words are strung together where they still end there, as each call has its cost."""
        data = b"".join(words.to_numpy(zero_copy_only=False))
        bounds = sizes_to_offsets(pc.binary_length(words).to_numpy())
        apart = ~_find_word_ends(data)[bounds]
        apart[::_WORDS_PER_CALL] = True
        ids, _ = self._tokenize(data, bounds[apart])
        offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _tokenize(
        self, data: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], [0]
        for first, end in pairwise(bounds.tolist()):
            texts = [data[first:end].decode()]
            ids += self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[
                0
            ].ids
            ends.append(len(ids))
        return np.array(ids, self.id_type), np.array(ends)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes of text each id stands for; None unless this is plain byte-level BPE."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    is_plain = (
        isinstance(tokenizer.model, BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(_UNSPLIT_TOKEN_PATTERN.fullmatch(token.content) for token in added)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return np.array([len(token or "") for token in tokens]) if is_plain else None


def _find_word_ends(text: bytes) -> np.ndarray:
    """For each position up to the length, whether a word is certain to end there.

    It is before a space that follows a visible character, and before a full stop or comma that
    follows a letter. Only ASCII and the accented letters of Latin-1 are recognised as such.
    """
    data = np.frombuffer(b"  " + text + b"\n", np.uint8)
    lead = data[:-2]
    last = data[1:-1]
    following = data[2:]
    # The multiplication and division signs stand among the accented letters.
    is_accented = (lead == 0xC3) & ((last | 0x20) != 0xB7)
    is_letter = is_accented | (
        ((last | 0x20) >= ord("a")) & ((last | 0x20) <= ord("z"))
    )
    is_visible = is_accented | ((last > ord(" ")) & (last <= ord("~")))
    is_stop = (following == ord(".")) | (following == ord(","))
    return (is_visible & (following == ord(" "))) | (is_letter & is_stop)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(definition.value, end_id)
        for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            ids, bounds = encoder.encode(texts)
            ids = np.insert(ids, bounds[1:], end_id)
            doc_tokens = np.diff(bounds) + 1
            pieces = -(-doc_tokens // max_length)
            doc = segment_ids(pieces)
            start = concat_ranges(0, pieces) * max_length
            length = np.minimum(doc_tokens[doc] - start, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc],
                    "ids": binary_array(
                        sizes_to_offsets(length) * ids.itemsize, ids
                    ).cast(pa.binary()),
                }
            )
