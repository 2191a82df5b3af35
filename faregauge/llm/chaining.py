"""Chain seed matches between two texts and align the words along each chain.

A *match* is a pair of word positions: one in a text and one in its earlier source.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

Match = tuple[int, int]

# Shorter matching runs between or next to the seeds are mostly coincidental.
MIN_BLOCK_WORDS = 3
# Penalty per mismatched word, relative to a score of 1 per matching word.
EDIT_COST = 2


class Block(NamedTuple):
    """A run of ``size`` consecutive words that match exactly in both texts."""

    start: int
    source_start: int
    size: int


class Passage(NamedTuple):
    """A word span ``[start, end)`` in which ``matched`` words appear in the source in order."""

    start: int
    end: int
    source_start: int
    matched: int


def best_predecessors(
    matches: Sequence[Match], bridge: int
) -> tuple[list[int], list[int]]:
    """Return the score and predecessor index of the best chain ending at each sorted match.

    Chain positions increase in both texts. Each match scores ``2 * bridge``, and each word skipped
    in either text costs 1. This gap cost separates into one term per match, so the best
    predecessor is a prefix maximum over source positions, maintained in a Fenwick tree.
    """
    ranks = {
        source_pos: rank
        for rank, source_pos in enumerate(
            sorted({source_pos for _, source_pos in matches}), 1
        )
    }
    tree = [(0, -1)] * (len(ranks) + 1)
    scores, predecessors = [], []
    # Matches at the same text position cannot be chained, so query all before inserting any.
    for text_pos, group in groupby(
        range(len(matches)), key=lambda index: matches[index][0]
    ):
        group_matches = [(index, matches[index][1]) for index in group]
        for _, source_pos in group_matches:
            best = (text_pos + source_pos, -1)
            node = ranks[source_pos] - 1
            while node:
                best = max(best, tree[node])
                node = node & node - 1
            scores.append(best[0] - text_pos - source_pos + 2 * bridge)
            predecessors.append(best[1])
        for index, source_pos in group_matches:
            entry = (scores[index] + text_pos + source_pos, index)
            node = ranks[source_pos]
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
    return scores, predecessors


def build_chains(matches: Sequence[Match], bridge: int) -> Iterator[list[int]]:
    """Group sorted matches into disjoint chains, best first, as lists of increasing indexes.

    A chain is split at any gap of more than ``2 * bridge`` words in either text.
    """
    scores, predecessors = best_predecessors(matches, bridge)
    is_unassigned = [True] * len(matches) + [False]
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain: list[int] = []
        while is_unassigned[index]:
            if chain and _distance(matches[index], matches[chain[-1]]) > 2 * bridge:
                yield chain[::-1]
                chain = []
            chain.append(index)
            is_unassigned[index] = False
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_exact_blocks(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> list[Block]:
    """Extend each seed match to the longest exactly matching block that contains it."""
    blocks = [Block(0, 0, 0)]
    for text_pos, source_pos in chain:
        block, offset = blocks[-1], source_pos - text_pos
        if (
            block.source_start - block.start != offset
            or text_pos >= block.start + block.size
        ):
            start = end = text_pos
            while (
                min(start, start + offset) > 0
                and text[start - 1] == source[start - 1 + offset]
            ):
                start -= 1
            max_end = min(len(text), len(source) - offset)
            while end < max_end and text[end] == source[end + offset]:
                end += 1
            block = Block(start, start + offset, end - start)
        blocks.append(block)
    return blocks[1:]


def align(
    text: Sequence[int], source: Sequence[int], anchors: Sequence[Block]
) -> list[Block]:
    """Trim overlapping anchors and add the matching blocks before, between and after them."""
    aligned, text_pos, source_pos = [], 0, 0
    for start, source_start, size in [*anchors, Block(len(text), len(source), 1)]:
        overlap = max(text_pos - start, source_pos - source_start, 0)
        if overlap < size:
            anchor = Block(start + overlap, source_start + overlap, size - overlap)
            gaps = (
                text[text_pos : anchor.start],
                source[source_pos : anchor.source_start],
            )
            aligned += [
                Block(
                    text_pos + block.start, source_pos + block.source_start, block.size
                )
                for block in _find_matching_blocks(*gaps)
            ]
            aligned.append(anchor)
            text_pos, source_pos = start + size, source_start + size
    return aligned[:-1]


def find_passages(
    text: Sequence[int],
    source: Sequence[int],
    anchors: Sequence[Block],
    min_words: int,
    max_gap: int,
    aligned: Sequence[Block] = (),
) -> list[Passage]:
    """Return passages of the alignment through ``anchors`` with at least ``min_words`` matches.

    Pass ``aligned`` to reuse a precomputed alignment.
    """
    merged = (
        _merge_blocks(aligned or align(text, source, anchors), max_gap)
        if anchors
        else []
    )
    passages = [passage for passage in merged if passage.matched >= min_words]
    # If the text repeats part of the source, the alignment can include only one occurrence.
    return passages + [
        Passage(start, start + size, source_start, size)
        for start, source_start, size in anchors
        if size >= min_words
        and not any(p.start <= start <= p.end - size for p in passages)
    ]


def _merge_blocks(aligned: Sequence[Block], max_gap: int) -> list[Passage]:
    """Merge blocks across gaps of up to ``max_gap`` words if both scores exceed the gap penalty."""
    merged: list[tuple[Passage, int, int]] = []
    for start, source_start, size in aligned:
        passage, score = Passage(start, start + size, source_start, size), size
        while merged:
            previous, source_end, previous_score = merged[-1]
            gap = _distance(
                (previous.end, source_end), (passage.start, passage.source_start)
            )
            if gap > max_gap or EDIT_COST * gap >= min(score, previous_score):
                break
            passage = previous._replace(
                end=passage.end, matched=previous.matched + passage.matched
            )
            score += previous_score - EDIT_COST * gap
            merged.pop()
        merged.append((passage, source_start + size, score))
    return [passage for passage, _, _ in merged]


def _distance(match: Match, next_match: Match) -> int:
    return max(next_match[0] - match[0], next_match[1] - match[1])


def _find_matching_blocks(text: Sequence[int], source: Sequence[int]) -> list[Block]:
    """Find the longest matching block, then repeat on both sides down to ``MIN_BLOCK_WORDS``."""
    block_starts = _find_block_starts(text, source)
    blocks = []
    gaps = [((0, 0), (len(text), len(source)))] if block_starts else []
    while gaps:
        lower, upper = gaps.pop()
        candidates = block_starts[
            bisect_left(block_starts, lower[:1]) : bisect_left(block_starts, upper[:1])
        ]
        if block := _find_longest_block(text, source, candidates, lower, upper):
            start, source_start, size = block
            blocks.append(block)
            gaps += [
                (lower, (start, source_start)),
                ((start + size, source_start + size), upper),
            ]
    return sorted(blocks)


def _find_block_starts(
    text: Sequence[int], source: Sequence[int]
) -> list[tuple[int, list[int]]]:
    """Return the text position and source positions of each minimum-length block, in order.

    N-grams are used because matching single words would pair up all occurrences of a common word.
    """
    if min(len(text), len(source)) < MIN_BLOCK_WORDS:
        return []
    ngrams, source_ngrams = (
        list(zip(*[words[offset:] for offset in range(MIN_BLOCK_WORDS)]))
        for words in (text, source)
    )
    ngram_index = {ngram: [] for ngram in set(ngrams).intersection(source_ngrams)}
    if not ngram_index:
        return []
    for source_pos, positions in enumerate(map(ngram_index.get, source_ngrams)):
        if positions is not None:
            positions.append(source_pos)
    return [
        (start, positions)
        for start, positions in enumerate(map(ngram_index.get, ngrams))
        if positions
    ]


def _find_longest_block(
    text: Sequence[int],
    source: Sequence[int],
    block_starts: list[tuple[int, list[int]]],
    lower: Match,
    upper: Match,
) -> Block | None:
    """Return the longest matching block in ``[lower, upper)``, preferring the earliest on ties."""
    best, best_size = None, MIN_BLOCK_WORDS - 1
    for start, source_positions in block_starts:
        for source_pos in source_positions[bisect_left(source_positions, lower[1]) :]:
            if start + best_size >= upper[0] or source_pos + best_size >= upper[1]:
                break
            if (
                start > lower[0]
                and source_pos > lower[1]
                and text[start - 1] == source[source_pos - 1]
            ):
                continue
            size = MIN_BLOCK_WORDS
            max_size = min(upper[0] - start, upper[1] - source_pos)
            while size < max_size and text[start + size] == source[source_pos + size]:
                size += 1
            if size > best_size:
                best = Block(start, source_pos, size)
                best_size = size
    return best
