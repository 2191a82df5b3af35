"""Exact and near-duplicate passage detection across documents, using collinear chaining.

1. *Seeds* are minimizers: word k-mers with the smallest hash in a sliding window of k-mers. Two
   texts that share a passage therefore share seeds.
2. Each occurrence of a shared seed is matched only with the seed's first occurrence. This keeps
   the number of matches linear rather than quadratic in the documents that contain a passage.
3. The matches between a document and a source are chained, and the words along each chain are
   fetched and aligned.
4. A seed's first occurrence may be in a text that contains only a fragment of the passage. Any
   span of ``min_words`` that an alignment leaves unmatched is therefore compared by hash with all
   other such spans. This guarantees that every exact duplicate is found.
5. For near-duplicates, seeds are extracted again at a higher density. Each occurrence not yet
   covered by a passage is compared with the earlier documents containing its seed until one yields
   a covering passage. One shared seed is thus enough, and earlier fragments cannot mask a match.
6. A passage that extends beyond the fetched words is realigned with a larger context window.
"""

from contextlib import ExitStack
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregauge.llm import passage_sources
from faregauge.llm import passage_steps as steps
from faregauge.llm.common.rows import deduplicate_by_id
from faregauge.llm.common.words import extract_word_spans
from faregauge.llm.passage_steps import PassageSearchConfig
from faregauge.primitives.joins import lookup_join, salted_join
from faregauge.primitives.skew import (
    find_skewed_buckets,
    key_bucket,
    shuffle_partitions,
)
from faregauge.storage.scratch import materialize, materialized

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CONTEXT_GROWTH_FACTOR = 8


def find_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages in ``(doc_id, text)`` rows that also occur in a document with a smaller id.

    Returns ``doc_id``, the word range ``[start, end)``, ``source_id`` and the number of words
    ``matched`` in the source. Passages may overlap. Words are split on ASCII whitespace, and only
    A-Z is lowercased. Every exact duplicate of at least ``min_words`` is covered. A near-duplicate
    is aligned if it shares a seed with its source; by default, that is guaranteed with ten
    consecutive unedited words and impossible with fewer than six. Repetition confined to a single
    document is not reported.

    Null and short texts yield no passages. Rows with a null id are dropped, and duplicate ids keep
    their smallest text. Empty input returns an empty result.
    """
    return _find_passages(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), search
    )


def deduplicate_texts(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each ``doc_id`` and its ``text`` with :func:`find_duplicate_passages` matches removed.

    ``removed_spans`` lists the removed word spans and ``removed_words`` is their total length. The
    remaining segments are joined with newlines. Texts with nothing to remove, including nulls, are
    returned unchanged.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    span_lengths = F.transform(
        "spans", lambda span: (span["end"] - span["start"]).cast("bigint")
    )
    return _with_spans(unique_docs, search).select(
        "doc_id",
        F.aggregate(
            span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("removed_words"),
        F.col("spans").alias("removed_spans"),
        _remove_spans(F.col("doc.text"), F.col("spans")).alias("text"),
    )


def drop_duplicate_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages as in :func:`deduplicate_texts`, preserving all input columns.

    Documents that lose all their words are dropped; those that had no words to begin with are kept.
    """
    docs_with_spans = _with_spans(deduplicate_by_id(docs, "doc_id", "text"), search)
    cleaned = docs_with_spans.withColumn(
        "text", _remove_spans(F.col("doc.text"), F.col("spans"))
    )
    should_keep = (F.size("spans") == 0) | (F.col("text") != "")
    # Avoid a filter: predicate pushdown would run the span removal UDF twice, in two processes.
    return cleaned.select(
        F.inline(
            F.when(
                should_keep, F.array(F.col("doc").withField("text", cleaned["text"]))
            )
        )
    )


def _find_passages(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    passages, endpoints = _match_first_occurrences(texts, search)
    return _extend_passages(
        texts,
        passages,
        endpoints,
        _match_uncovered_seeds(texts, passages, search),
        search,
    )


def _extract_seeds(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    return texts.mapInArrow(
        partial(steps.pick_seeds, search=search), steps.SEEDS_SCHEMA
    )


def _match_first_occurrences(
    texts: DataFrame, search: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Find exact duplicates and passages that align with a seed's first occurrence.

    Returns the passages and the alignment endpoints that may need extending.
    """
    with materialized(_extract_seeds(texts, search), "seeds") as seeds:
        # Set partition counts explicitly: these steps cost far more than Spark infers from size.
        matches = _find_seed_matches(seeds).repartition(
            shuffle_partitions(texts), "doc_id"
        )
        chains = matches.sortWithinPartitions("doc_id", "position").mapInArrow(
            partial(steps.chain_matches, search=search), steps.CHAINS_SCHEMA
        )
        chains = materialize(chains, "chains")
    align = partial(steps.align_chains, search=search)
    alignments = _with_word_codes(chains, texts).mapInArrow(
        align, steps.FINDINGS_SCHEMA
    )
    alignments = materialize(alignments, "alignments")
    aligned_passages = alignments.select("doc_id", "source_id", F.inline("passages"))
    columns = ["doc_id", "start", "end", "source_id", "matched"]
    passages = aligned_passages.select(columns).unionByName(
        _find_exact_span_matches(alignments, search).select(columns)
    )
    return materialize(passages, "passages"), alignments.select(
        "doc_id", "source_id", F.inline("ends")
    )


def _match_uncovered_seeds(
    texts: DataFrame, passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages around seeds not covered by ``passages``, using any earlier document as source.

    An occurrence that is itself a duplicate remains a candidate source, because its document may be
    the first to combine separate fragments.
    """
    seed_end = F.col("position") + F.col("reach") + search.seed_words
    is_uncovered = (~_is_covered(F.col("position"), seed_end)).alias("is_open")
    dense_search = replace(search, window=min(search.window, search.edit_window))
    with ExitStack() as stack:
        with materialized(
            _extract_seeds(texts, dense_search).drop("since_first"), "seeds"
        ) as seeds:
            flagged_seeds = _prefilter_shared_seeds(seeds).join(
                _merge_spans(passages), "doc_id", "left"
            )
            flagged_seeds = flagged_seeds.select(
                "seed", "doc_id", "position", is_uncovered
            )
            flagged_seeds = stack.enter_context(materialized(flagged_seeds, "holders"))
        occurrences = stack.enter_context(
            materialized(_filter_unresolved_seeds(flagged_seeds), "holders")
        )
        tiles = (
            _assign_tiles(_with_context_codes(occurrences, texts, search.lone_flank()))
            .repartition(shuffle_partitions(texts), "seed", "tile")
            .sortWithinPartitions("seed", "tile", "doc_id", "position")
        )
        align = partial(passage_sources.align_holders, search=search)
        return materialize(
            tiles.mapInArrow(align, passage_sources.PASSAGES_SCHEMA), "passages"
        )


def _extend_passages(
    texts: DataFrame,
    passages: DataFrame,
    endpoints: DataFrame,
    new_passages: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Add ``new_passages``, then realign with a growing context until all endpoints are covered."""
    flank = search.lone_flank()
    position = F.col("position")
    source_position = F.col("place")
    needs_extension = F.exists(
        "loose_ends", lambda word_idx: ~_is_covered(word_idx, word_idx + 1)
    )
    endpoints = endpoints.unionByName(new_passages.select(endpoints.columns))
    while True:
        passages = passages.unionByName(
            new_passages.select(passages.columns).distinct()
        )
        pending = endpoints.join(_merge_spans(passages), "doc_id").filter(
            needs_extension
        )
        pending = materialize(
            pending.select("doc_id", "source_id", position, source_position).distinct(),
            "ends",
        )
        if pending.isEmpty():
            return passages
        flank *= _CONTEXT_GROWTH_FACTOR
        chains = pending.withColumns(
            {
                "chain": F.xxhash64("source_id", position, source_position),
                "start": F.greatest(position - flank, F.lit(0)),
                "end": position + flank,
                "source_start": F.greatest(source_position - flank, F.lit(0)),
                "source_end": source_position + flank,
            }
        )
        doc_ids = pending.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        ).distinct()
        chains_with_codes = _with_word_codes(
            chains, lookup_join(texts, doc_ids, ["doc_id"], "left_semi")
        )
        align = partial(passage_sources.align_further, search=search, flank=flank)
        endpoints = new_passages = materialize(
            chains_with_codes.mapInArrow(align, passage_sources.PASSAGES_SCHEMA),
            "passages",
        )


def _is_covered(start: Column, end: Column) -> Column:
    is_contained = F.exists(
        "spans", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    return F.coalesce(is_contained, F.lit(False))


def _prefilter_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Drop seeds that occur in only one document (the majority), shuffling the rows once.

    Seeds in skewed buckets are salted by document instead and are always kept.
    """
    skewed_buckets = F.broadcast(find_skewed_buckets(seeds, ["seed"]))
    seed_window = Window.partitionBy("seed", "salt")
    return (
        seeds.join(
            skewed_buckets, key_bucket(seeds, ["seed"]) == F.col("_bucket"), "left"
        )
        .select(
            *seeds.columns,
            F.when(F.isnotnull("_bucket"), F.col("doc_id")).alias("salt"),
        )
        .withColumn(
            "is_shared",
            F.min("doc_id").over(seed_window) != F.max("doc_id").over(seed_window),
        )
        .filter("is_shared OR salt IS NOT NULL")
        .select(seeds.columns)
    )


def _filter_unresolved_seeds(flagged_seeds: DataFrame) -> DataFrame:
    """Keep all occurrences of seeds that are uncovered (``is_open``) after their first document."""
    seed_stats = flagged_seeds.groupBy("seed").agg(
        F.count("*").alias("holders"),
        F.count_if("is_open").alias("askers"),
        (F.max(F.when(F.col("is_open"), F.col("doc_id"))) > F.min("doc_id")).alias(
            "is_asked"
        ),
    )
    return salted_join(
        flagged_seeds, seed_stats.filter("is_asked").drop("is_asked"), ["seed"], "inner"
    )


def _with_context_codes(
    occurrences: DataFrame, texts: DataFrame, flank: int
) -> DataFrame:
    """Add the ``codes`` of the words within ``flank`` of each ``position``."""
    position = F.col("position")
    page_size = steps.PAGE_WORDS
    code_bytes = steps.WORD_CODE_DTYPE.itemsize
    pages = texts.mapInArrow(
        partial(steps.cut_into_pages, margin=flank), steps.PAGES_SCHEMA
    )
    pages = pages.withColumnRenamed("text_id", "doc_id")
    page_requests = occurrences.withColumn("page", F.expr(f"position div {page_size}"))
    context_start = F.greatest(position - flank, F.lit(0))
    page_offset = context_start - F.greatest(
        F.col("page") * page_size - flank, F.lit(0)
    )
    codes = F.substring(
        "codes",
        page_offset * code_bytes + 1,
        (position + flank - context_start) * code_bytes,
    )
    joined = salted_join(page_requests, pages, ["doc_id", "page"], "inner")
    return joined.withColumn("codes", codes)


def _assign_tiles(occurrences: DataFrame) -> DataFrame:
    """Distribute each seed's occurrences over a grid of tiles.

    Each uncovered occurrence (``asks``) is paired with each candidate source (``offers``) in
    exactly one tile.
    """
    tile_size = passage_sources.TILE_HOLDERS
    occurrence_hash = F.xxhash64("doc_id", "position")
    height = F.ceil(F.col("askers") / tile_size)
    width = F.ceil(F.col("holders") / tile_size)
    row = F.pmod(occurrence_hash, height)
    column = F.pmod(occurrence_hash, width)
    tile = F.col("tile")
    column_tiles = F.sequence(column, height * width - 1, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tiles = F.when(F.col("is_open"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    is_probe = (F.col("is_open") & (F.floor(tile / width) == row)).alias("asks")
    is_candidate = (tile % width == column).alias("offers")
    tiled = occurrences.withColumn("tile", F.explode(tiles))
    return tiled.select(
        "seed", "tile", "doc_id", "position", "codes", is_probe, is_candidate
    )


def _find_seed_matches(seeds: DataFrame) -> DataFrame:
    """Join seeds shared across documents to their first occurrence (``source_id``, ``place``)."""
    first_position = F.col("position") - F.col("since_first")
    shared_seeds = (
        seeds.groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by(first_position, "doc_id").alias("place"),
            F.max("doc_id").alias("last_id"),
            F.bool_or(F.col("reach") > 0).alias("stutters"),
        )
        .filter("source_id != last_id")
        .drop("last_id")
    )
    return salted_join(seeds.drop("since_first"), shared_seeds, ["seed"], "inner").drop(
        "seed"
    )


def _with_word_codes(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each chain's word codes as ``pages``, a sorted array of ``(is_source, page, codes)``."""
    doc_side = (F.lit(False), "doc_id", "start", "end")
    source_side = (F.lit(True), "source_id", "source_start", "source_end")
    sides = F.stack(F.lit(2), *doc_side, *source_side).alias(
        "is_source", "text_id", "first", "end"
    )
    page_size = steps.PAGE_WORDS
    code_bytes = steps.WORD_CODE_DTYPE.itemsize
    page_requests = chains.select("doc_id", "chain", sides).withColumn(
        "page",
        F.explode(
            F.expr(f"sequence(first div {page_size}, (end - 1) div {page_size})")
        ),
    )
    pages = texts.mapInArrow(steps.cut_into_pages, steps.PAGES_SCHEMA)
    page_start = F.col("page") * page_size
    slice_start = F.greatest("first", page_start)
    codes = F.substring(
        "codes",
        (slice_start - page_start) * code_bytes + 1,
        (F.col("end") - slice_start) * code_bytes,
    )
    chain_pages = (
        salted_join(page_requests, pages, ["text_id", "page"], "inner")
        .withColumn("page", F.struct("is_source", "page", codes.alias("codes")))
        .repartition(shuffle_partitions(chains), "doc_id", "chain")
        .groupBy("doc_id", "chain")
        .agg(F.sort_array(F.collect_list("page")).alias("pages"))
    )
    return chain_pages.join(chains, ["doc_id", "chain"])


def _find_exact_span_matches(
    alignments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return a passage for each unmatched span whose hash also occurs in an earlier document."""
    span_hashes = alignments.select(
        "doc_id",
        F.inline(F.arrays_zip("starts", "stretches")).alias("start", "stretch"),
    )
    sources = (
        span_hashes.groupBy("stretch")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id != last_id")
    )
    return (
        salted_join(span_hashes, sources, ["stretch"], "inner")
        .filter("doc_id != source_id")
        .withColumns(
            {
                "end": F.col("start") + search.min_words,
                "matched": F.lit(search.min_words),
            }
        )
    )


def _with_spans(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return ``doc_id``, the full row as ``doc``, and its passages merged into sorted ``spans``."""
    spans = _merge_spans(_find_passages(docs, search))
    docs_with_spans = docs.select("doc_id", F.struct("*").alias("doc")).join(
        spans, "doc_id", "left"
    )
    return docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def _merge_spans(passages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages into sorted, disjoint ``spans`` per ``doc_id``."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = F.array(last.withField("end", F.greatest(last["end"], span["end"])))
        merged = F.concat(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["start"] <= last["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans = F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_span)
    return passages.groupBy("doc_id").agg(spans.alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_from_text(
        raw_text: bytes | None, starts: list[int], ends: list[int]
    ) -> bytes | None:
        if raw_text is None:
            return None
        return b"\n".join(
            extract_word_spans(
                raw_text, list(zip([0, *ends], [*starts, len(raw_text)]))
            )
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        cleaned = map(
            remove_from_text,
            (value.as_py() for value in texts),
            starts.to_pylist(),
            ends.to_pylist(),
        )
        return pa.array(cleaned, pa.binary(), size=len(texts))

    affected_text = F.when(F.size(spans) > 0, text.cast("binary"))
    return F.coalesce(
        remove_spans_udf(affected_text, spans["start"], spans["end"]).cast("string"),
        text,
    )
