"""Pack documents into training sequences using shortest-pack-first histogram packing.

The plan is built from the histogram of chunk lengths alone, so its size depends on the sequence
length rather than the corpus size. Each chunk is then joined to the plan on its length and its
rank among chunks of that length.
"""

import heapq
import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregauge.llm.common.rows import with_cumulative_offsets
from faregauge.llm.tokens import tokenize_and_split
from faregauge.storage.scratch import materialize

SEQUENCE_LENGTH = 1024
MAX_PADDING = 0.01


class Placement(NamedTuple):
    """One slot of a packing pattern, assigning one chunk to each of ``count`` sequences.

    The chunks have ``piece_length`` tokens and consecutive ranks; the sequence ids are consecutive.
    From each chunk, ``taken`` tokens after the first ``skipped`` go to ``offset`` in its sequence.
    """

    piece_length: int
    first_rank: int
    count: int
    skipped: int
    taken: int
    first_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Pack all tokens of ``(doc_id, text)`` into sequences of at most ``sequence_length``.

    Returns one row per chunk: the columns of :func:`tokenize_and_split`, then ``sequence_id`` and
    ``offset``, both contiguous from 0. The padding fraction is at most ``max_padding``, to within
    one sequence. A document that fits in a sequence is split only to meet that limit.

    Every row is packed, including those with a null or duplicate id. Null or empty text is encoded
    as just ``end_id``. Chunks of equal length are ranked by a hash, so the result is deterministic.
    Empty input produces empty output.
    """
    if sequence_length < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "Sequences need room for a token, and padding is a share below 1"
        )
    chunks = materialize(
        tokenize_and_split(docs, tokenizer_file, sequence_length, end_id), "pieces"
    )
    # Safe to collect: the histogram has at most ``sequence_length`` rows.
    histogram = dict(chunks.groupBy("length").count().collect())
    placements = plan_packs(histogram, sequence_length, max_padding)
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in placements], schema
    )

    ranked = with_cumulative_offsets(
        chunks.withColumn("content", F.xxhash64("ids")),
        "length",
        ["doc_id", "start", "content"],
        F.lit(1),
        "rank",
    )
    rank_offset = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("piece_length"))
        & (rank_offset >= 0)
        & (rank_offset < F.col("count"))
    )
    bytes_per_token = F.expr("octet_length(ids) div length")
    return ranked.join(
        F.broadcast(docs.sparkSession.createDataFrame(plan)), join_condition
    ).select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("taken").alias("length"),
        "doc_tokens",
        F.substring(
            "ids",
            F.col("skipped") * bytes_per_token + 1,
            F.col("taken") * bytes_per_token,
        ).alias("ids"),
        (F.col("first_sequence") + rank_offset).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with its zero-padded token ``ids`` and chunk ``offsets``.

    ``length`` excludes padding. Trainers use the offsets to mask attention across chunks.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"),
        F.sum("length").alias("length"),
        F.max(F.expr("octet_length(ids) div length")).alias("width"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (F.col("width") * sequence_length).cast("int"), F.lit(b"\0")).alias(
            "ids"
        ),
        "length",
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Assign chunks to the shortest available packs, in order of decreasing length.

    Packs with the same pattern share one heap entry with a count, as do chunks of the same length,
    so one step can place any number of chunks. New packs are opened for chunks that fit nowhere, as
    long as ``max_padding`` allows. After that, a chunk is split to fill the shortest pack and its
    remainder is requeued. The heaps hold a few entries per length, and every step extends a
    pattern or shortens a run, so the plan size is ``O(capacity ** 2)``.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_packs = math.ceil(total_tokens / (capacity * (1 - max_padding)))
    num_opened = 0
    chunk_heap = sorted(
        (-length, length, 0, count) for length, count in histogram.items()
    )
    pack_heap: list[tuple[int, int, int]] = []
    placements = []
    while chunk_heap:
        neg_length, original_length, rank, num_chunks = heapq.heappop(chunk_heap)
        length = -neg_length
        if num_opened < max_packs and (
            not pack_heap or pack_heap[0][0] + length > capacity
        ):
            chunks_per_pack = min(capacity // length, num_chunks)
            pack_length = 0
            first_sequence = num_opened
            num_packs = min(num_chunks // chunks_per_pack, max_packs - num_opened)
            num_opened += num_packs
        else:
            chunks_per_pack, (pack_length, first_sequence, num_packs) = (
                1,
                heapq.heappop(pack_heap),
            )

        count, slice_length = min(num_packs, num_chunks), min(
            length, capacity - pack_length
        )
        for slot in range(chunks_per_pack):
            first_rank = rank + slot * count
            offset = pack_length + slot * slice_length
            slice_start = original_length - length
            placements.append(
                Placement(
                    original_length,
                    first_rank,
                    count,
                    slice_start,
                    slice_length,
                    first_sequence,
                    offset,
                )
            )
        if pack_length + chunks_per_pack * slice_length < capacity:
            heapq.heappush(
                pack_heap,
                (pack_length + chunks_per_pack * slice_length, first_sequence, count),
            )
        if count < num_packs:
            heapq.heappush(
                pack_heap, (pack_length, first_sequence + count, num_packs - count)
            )
        if (num_placed := chunks_per_pack * count) < num_chunks:
            heapq.heappush(
                chunk_heap,
                (-length, original_length, rank + num_placed, num_chunks - num_placed),
            )
        if slice_length < length:
            heapq.heappush(
                chunk_heap, (slice_length - length, original_length, rank, count)
            )
    return placements
