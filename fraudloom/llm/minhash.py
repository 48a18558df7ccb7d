"""MinHash signatures of word shingles, with Bayesian early pruning of dissimilar candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from fraudloom.llm import arrays
from fraudloom.llm.words import TokenizedTexts, mix64

# Four 16-bit MinHash values pack into one 64-bit integer, used as both a signature element and an LSH band key.
BAND_VALUES = 4
# Number of MinHash values compared between checks of the posterior.
STEP_VALUES = 16
_TESTED_VALUES = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their sets of `width`-word shingles have Jaccard similarity of at least `threshold`.

    `tolerance` bounds the probability that such a pair shares no band, and is also the posterior cutoff for pruning.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.width >= 1):
            raise ValueError(
                "threshold and tolerance lie between 0 and 1, and a shingle has at least one word"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands used for candidate generation."""
        miss_prob = 1 - self.threshold**BAND_VALUES
        return math.ceil(math.log(self.tolerance, miss_prob)) if miss_prob else 1

    def posterior(self, n_compared: int) -> list[float]:
        """Return the probability that a pair meets the threshold, indexed by the number of matching values.

        Under a uniform prior the similarity has a beta posterior, whose tail is a binomial sum.
        """
        trials, t = n_compared + 1, self.threshold
        return list(
            accumulate(
                math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
                for m in range(trials)
            )
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each step to remain a candidate."""
        steps = range(STEP_VALUES, _TESTED_VALUES + 1, STEP_VALUES)
        return [
            min(sum(prob < self.tolerance for prob in self.posterior(n)), n)
            for n in steps
        ]


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-text offsets. A non-blank text of fewer than `width` words is one shingle."""
    words = TokenizedTexts(texts)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    widths = np.repeat(np.minimum(words.counts, width), counts)
    return words.rabin_karp(
        arrays.concat_ranges(words.offsets[:-1], counts), widths
    ), arrays.sizes_to_offsets(counts)


def compute_signatures(
    hashes: np.ndarray, starts: np.ndarray, n_bands: int
) -> np.ndarray:
    """Compute one row of packed MinHash values for each set beginning at `starts`. Sets must be non-empty."""
    n_permutations = max(n_bands * BAND_VALUES, _TESTED_VALUES)
    permutations = (
        mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(n_permutations, 2)
    )
    hashes32 = hashes.astype(np.uint32)
    values = np.empty((len(starts), n_permutations), dtype=np.uint16)
    permuted = np.empty_like(hashes32)
    for i, (shift, factor) in enumerate(permutations):
        np.multiply(np.add(hashes32, shift, out=permuted), factor | 1, out=permuted)
        values[:, i] = np.minimum.reduceat(permuted, starts)
    return values.view(np.int64)


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    least_matches: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that remain candidates, pruning each at the first step where it misses `least_matches`."""
    values = signatures.view(np.uint16)
    matches = np.zeros(len(left), dtype=np.int64)
    for step, required_matches in enumerate(least_matches):
        block = values[:, step * STEP_VALUES : (step + 1) * STEP_VALUES]
        matches += np.count_nonzero(block[left] == block[right], axis=1)
        is_candidate = matches >= required_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def jaccard_matrix(
    hashes: np.ndarray, offsets: np.ndarray, block_size: int = 4096
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity for a few non-empty sets, using blockwise incidence matrix products."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    set_ids = arrays.offsets_to_parent_indices(offsets)[order]
    unique_indices = arrays.run_offsets(hashes, set_ids)[:-1]
    hashes = hashes[unique_indices]
    set_ids = set_ids[unique_indices]
    sizes = np.bincount(set_ids)
    doc_freq = np.diff(arrays.run_offsets(hashes))
    set_ids = set_ids[np.repeat(doc_freq > 1, doc_freq)]
    hash_offsets = arrays.sizes_to_offsets(doc_freq[doc_freq > 1])
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(hash_offsets) - 1, block_size):
        bounds = hash_offsets[start : start + block_size + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), dtype=np.float32)
        incidence[
            set_ids[bounds[0] : bounds[-1]], arrays.offsets_to_parent_indices(bounds)
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
