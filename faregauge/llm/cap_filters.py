"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

The vector space is randomly rotated and split into blocks, each with a small codebook of random
directions. A filter direction combines one codeword from each block, giving far too many filters
to enumerate. The filters close to a vector can still be found in time proportional to their count.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from faregauge.llm.common.arrays import sizes_to_offsets, segment_ids, concat_ranges

# Search margin below a vector's best filter score, in standard deviations of the difference
# between two vectors at the cosine threshold when projected onto a random direction.
SEARCH_RADIUS_FACTOR = 1.75

_MIN_DIMENSIONS = 32
_MAX_BLOCK_BITS = 12
_FILTERS_PER_VECTOR = 32
_MAX_MEAN_LIST_SIZE = 96
_CALIBRATION_VECTORS = 128
# The cap threshold is set this fraction of the margin below the median best filter score.
_CAP_DEPTH = 0.7


@dataclass(frozen=True)
class CapFilters:
    """Locality-sensitive filters that a vector passes when its projection is at least ``height``.

    A product code has few blocks, which leaves some vectors far from all filters. To preserve
    recall for them, a vector also passes every filter scoring within ``margin`` of its best one.
    """

    codes: np.ndarray
    height: float
    margin: float

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimensions: int,
        min_cosine: float,
        radius_factor: float = SEARCH_RADIUS_FACTOR,
        seed: int = 0,
    ) -> "CapFilters":
        """Build enough filters that unrelated vectors rarely collide, within the list size limit."""
        rng = np.random.default_rng(seed)
        padded_dimensions = max(dimensions, _MIN_DIMENSIONS)
        rotation, _ = np.linalg.qr(
            rng.normal(size=(padded_dimensions, padded_dimensions))
        )
        margin = radius_factor * math.sqrt(
            max(2 - 2 * min_cosine, 1e-9) / padded_dimensions
        )
        sample = _random_unit_vectors(rng, _CALIBRATION_VECTORS, dimensions)

        selected = None
        for bits in range(
            2, (_FILTERS_PER_VECTOR * max(num_vectors, 1)).bit_length() + 2, 2
        ):
            filters = cls(
                _product_code(rng, rotation, bits)[:, :, :dimensions], 0.0, margin
            )
            best_scores = sum(
                (sample @ codebook.T).max(axis=1) for codebook in filters.codes
            )
            filters = replace(
                filters, height=float(np.median(best_scores)) - _CAP_DEPTH * margin
            )
            if (
                selected
                and len(filters.passed(sample)[1])
                > _MAX_MEAN_LIST_SIZE * _CALIBRATION_VECTORS
            ):
                break
            selected = filters
        return selected

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors, returning per-vector offsets and a flat array of filter IDs.

        Candidates are extended block by block and pruned once they cannot pass even with the best
        codewords in the remaining blocks, so every retained candidate yields a filter.
        """
        projections = [vectors @ codebook.T for codebook in self.codes]
        best_scores = sum(scores.max(axis=1) for scores in projections)
        slack = np.maximum(best_scores - self.height, self.margin)
        rows = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        budget = slack
        for scores in projections:
            loss = scores.max(axis=1, keepdims=True) - scores
            within_slack = loss <= slack[:, None]
            counts = within_slack.sum(axis=1)
            candidate_codewords = np.nonzero(within_slack)[1]
            parents = segment_ids(counts[rows])
            codewords = candidate_codewords[
                concat_ranges(sizes_to_offsets(counts)[rows], counts[rows])
            ]
            rows = rows[parents]
            filter_ids = filter_ids[parents] * scores.shape[1] + codewords
            budget = budget[parents] - loss[rows, codewords]
            rows = rows[budget >= 0]
            filter_ids = filter_ids[budget >= 0]
            budget = budget[budget >= 0]
        return np.searchsorted(rows, np.arange(len(vectors) + 1)), filter_ids


def _random_unit_vectors(
    rng: np.random.Generator, count: int, dimensions: int
) -> np.ndarray:
    points = rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _product_code(
    rng: np.random.Generator, rotation: np.ndarray, bits: int
) -> np.ndarray:
    """Build ``codes[block, codeword]`` for about ``2 ** bits`` filters, each a unit-length sum."""
    num_blocks = max(2, math.ceil(bits / _MAX_BLOCK_BITS))
    num_codewords = math.ceil(2 ** (bits / num_blocks))
    subspaces = np.array_split(rotation, num_blocks)
    codes = [
        _random_unit_vectors(rng, num_codewords, len(basis)) @ basis
        for basis in subspaces
    ]
    return np.array(codes) / math.sqrt(num_blocks)
