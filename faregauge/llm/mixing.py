"""Mix sources according to target weights by sampling fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many
of its slots each source fills. A source's slots are mapped to its blocks through a pseudorandom
permutation, a new one for each pass over the source, and the blocks are joined on their index.
Sampling uses only word counts; the text is joined in on demand.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.arrays import segment_ids, concat_ranges, splitmix64
from faregauge.llm.common.rows import with_cumulative_offsets, deduplicate_by_id
from faregauge.llm.common.words import WORD_PATTERN, extract_word_spans
from faregauge.primitives.joins import null_safe_join
from faregauge.primitives.skew import shuffle_partitions
from faregauge.storage.scratch import materialize

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
MAX_PASSES = 3
# Weights are configured per source, so a source column with higher cardinality is rejected.
MAX_SOURCES = 1_000_000

Source = str | None
# Weights by source, or a function that maps the sorted sources (null last) to their weights.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_FEISTEL_ROUNDS = 6
_SLOTS_SCHEMA = "shard bigint, slot bigint, source_number bigint, pass bigint, block bigint, words bigint"


@dataclass(frozen=True)
class Mix:
    """A sampled mix of sources.

    Each row of ``segments`` maps ``length`` words of ``doc_id``, beginning at word ``start``, to
    ``offset`` in the block at ``slot`` of ``shard``. ``pass`` is the 0-based pass over the source.
    ``sizes`` holds each document's ``source``, ``size``, ``source_size`` and source ``target``.
    """

    docs: DataFrame
    sizes: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with each document's sampled word count, ``taken``, including repeats."""
        sampled_counts = self.segments.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna(0, ["taken"])

    def blocks(self) -> DataFrame:
        """Return the ``text`` per ``shard`` and ``slot``, with a blank line between documents."""
        segment = F.struct("start", "length", "shard", "slot", "offset")
        doc_segments = self.segments.groupBy("doc_id").agg(
            F.collect_list(segment).alias("parts")
        )
        sampled_docs = self.docs.select("doc_id", "text").join(doc_segments, "doc_id")
        texts = _extract_spans(F.col("text"), F.col("parts"), merge=False).alias("text")
        sorted_segments = F.sort_array(F.collect_list(F.struct("parts.offset", "text")))
        return (
            sampled_docs.select(F.inline(F.arrays_zip("parts", texts)))
            .groupBy("parts.shard", "parts.slot")
            .agg(F.array_join(sorted_segments["text"], "\n\n").alias("text"))
        )

    def documents(self) -> DataFrame:
        """Return the documents with all their columns, one row per pass that samples from them.

        ``text`` holds the sampled words, with a blank line per gap. Fully sampled text is unchanged.
        """
        spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")
        doc_spans = self.segments.groupBy("doc_id", "pass").agg(spans)
        sampled_docs = self.docs.select("doc_id", F.struct("*").alias("doc")).join(
            doc_spans, "doc_id"
        )
        text = F.array_join(
            _extract_spans(F.col("doc.text"), F.col("spans"), merge=True), "\n\n"
        )
        return sampled_docs.select(
            F.col("doc").withField("text", text).alias("doc")
        ).select("doc.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_passes: int = MAX_PASSES,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Sample a mix from ``(doc_id, source, text)`` with ``budget_ratio`` times its word count.

    :func:`source_targets` allocates the budget, and each source meets its target to the nearest
    word. No word is repeated until every word in its source has been sampled once.

    Null is a valid source, and sources missing from ``weights`` have weight 0. Texts that are null
    or have no words have size 0 and are never sampled. Rows with a null id are dropped, and ids are
    deduplicated by keeping the smallest text. Empty input produces an empty mix. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, "doc_id", "text")
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    doc_sizes = docs.select(
        "doc_id", F.col("source").cast("string"), word_count.alias("size")
    )
    doc_sizes = materialize(doc_sizes, "sizes")

    names, source_sizes = _source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = source_targets(
        source_sizes, source_weights, budget_ratio * source_sizes.sum(), max_passes
    )
    sources = {
        "source": pa.array(names, pa.string()),
        "source_number": np.arange(len(names)),
        "source_size": source_sizes,
        "target": targets,
    }
    doc_sizes = null_safe_join(
        doc_sizes, F.broadcast(spark.createDataFrame(pa.table(sources))), ["source"]
    )

    plan = SamplingPlan(
        source_sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    num_partitions = max(1, min(plan.shards(), shuffle_partitions(docs)))
    slots = spark.range(0, plan.shards(), 1, num_partitions).mapInArrow(
        partial(_fill_slots, draw=plan), _SLOTS_SCHEMA
    )
    segments = (
        _block_segments(doc_sizes, block_words)
        # Without the hint, Spark would size the slots from the small shard range and broadcast them.
        .join(slots.hint("merge"), ["source_number", "block"])
        .withColumn("length", F.least("length", F.col("words") - F.col("offset")))
        .filter(F.col("length") > 0)
        .select("shard", "slot", "offset", "pass", "doc_id", "start", "length")
    )
    return Mix(docs, doc_sizes.drop("source_number"), segments)


def source_targets(
    sizes: np.ndarray, weights: Sequence[float], budget: float, max_passes: int
) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess over ``max_passes * sizes``."""
    source_weights = np.array(weights, float)
    if source_weights.shape != sizes.shape or not np.all(
        np.isfinite(source_weights) & (source_weights >= 0)
    ):
        raise ValueError("Every source needs a finite weight that is not negative")
    targets = np.zeros(len(sizes))
    limits = max_passes * sizes
    has_capacity = source_weights > 0
    while has_capacity.any():
        remaining = budget - targets[~has_capacity].sum()
        targets[has_capacity] = (
            remaining
            * source_weights[has_capacity]
            / source_weights[has_capacity].sum()
        )
        over_limit = targets > limits
        if not over_limit.any():
            break
        targets[over_limit] = limits[over_limit]
        has_capacity &= ~over_limit
    return targets


@dataclass(frozen=True)
class SamplingPlan:
    """Assignment of blocks to slots, given source ``sizes`` and target word counts (``wanted``).

    Each shard can be computed independently, in any task.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def quotas(self) -> np.ndarray:
        """Return the total number of slots per source."""
        passes, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return passes * self._blocks(self.sizes) + self._blocks(remainder)

    def shards(self) -> int:
        return int(-(-self.quotas().sum() // self.shard_blocks))

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards and for this shard.

        Sampling shards independently would miss the quotas. Instead, the shard range is bisected
        repeatedly, with a multinomial sample splitting the counts between the two halves.
        """
        counts = self.quotas()
        offsets = np.zeros_like(counts)
        low = 0
        high = self.shards()
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                counts, (middle - low) * self.shard_blocks, rng
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the shard's slots, each with its block and the maximum ``words`` to read."""
        offsets, counts = self.counts(shard)
        source_ids = segment_ids(counts)
        source_sizes = self.sizes[source_ids]
        passes, positions = np.divmod(
            concat_ranges(offsets, counts), self._blocks(source_sizes)
        )
        keys = splitmix64(
            splitmix64(splitmix64(source_ids) + np.uint64(self.seed))
            ^ splitmix64(passes)
        )
        # Keep a source's partial block last, so that every slot's word offset is known.
        block_ids = permute_indexes(positions, source_sizes // self.block_words, keys)
        remaining_words = (
            self.wanted[source_ids]
            - passes * source_sizes
            - positions * self.block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source_ids), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(source_ids)
                ),
                "source_number": source_ids,
                "pass": passes,
                "block": block_ids,
                "words": np.minimum(remaining_words, self.block_words),
            }
        )

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each index; larger indexes are unchanged.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in
    range. No lookup table is needed, so a source can have any number of blocks.
    """
    result = indexes.copy()
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    pending = np.flatnonzero(indexes < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (
                splitmix64(key ^ splitmix64(right)).view(np.int64) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending] >= sizes[pending]]
    return result


def _sample_capped_multinomial(
    quotas: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts in proportion to the quotas, resampling any excess over a quota."""
    counts = np.zeros_like(quotas)
    while remaining_slots := num_slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(remaining_slots, capacity / capacity.sum()), capacity
        )
    return counts


def _fill_slots(
    batches: Iterable[pa.RecordBatch], draw: SamplingPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(draw.slots, batch["id"].to_pylist())


def _source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first")
    return sources["source"].to_pylist(), sources["size"].to_numpy()


def _block_segments(doc_sizes: DataFrame, block_words: int) -> DataFrame:
    """Return the document segments that make up each block of each source."""
    non_empty_docs = doc_sizes.filter(F.col("size") > 0).select(
        "source_number", "doc_id", "size"
    )
    doc_offsets = with_cumulative_offsets(
        non_empty_docs, "source_number", ["doc_id"], F.col("size"), "first"
    )
    block_ids = F.expr(
        f"sequence(first div {block_words}, (first + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first", block_start)
    end = F.least(F.col("first") + F.col("size"), block_start + block_words)
    return doc_offsets.withColumn("block", F.explode(block_ids)).select(
        "source_number",
        "block",
        "doc_id",
        (start - block_start).alias("offset"),
        (start - F.col("first")).alias("start"),
        (end - start).alias("length"),
    )


def _extract_spans(text: Column, spans: Column, merge: bool) -> Column:
    """Extract the text of each ``(start, length)`` span, merging adjacent spans if ``merge``."""

    def extract(doc_text: bytes, starts: list[int], lengths: list[int]) -> list[bytes]:
        word_ranges: list[tuple[int, int]] = []
        for start, length in zip(starts, lengths):
            should_merge = merge and word_ranges and word_ranges[-1][1] == start
            word_ranges.append(
                (word_ranges.pop()[0] if should_merge else start, start + length)
            )
        return extract_word_spans(doc_text, word_ranges)

    @F.arrow_udf("array<binary>")
    def extract_batch(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        doc_texts = (value.as_py() for value in texts)
        span_texts = map(extract, doc_texts, starts.to_pylist(), lengths.to_pylist())
        return pa.array(span_texts, pa.list_(pa.binary()), size=len(texts))

    return extract_batch(text.cast("binary"), spans["start"], spans["length"]).cast(
        "array<string>"
    )
