"""A covering code over 64-bit words, whose codewords serve as anchors (join keys) for Hamming-distance joins.

The code is the direct sum of four perfect codes. It has 2^36 codewords, so even with tens of billions of fingerprints
most anchors have at most one. Each word is within the per-block covering radius of exactly one codeword.
"""

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from hearthline.llm.words import ranges


class PerfectCode(NamedTuple):
    """A perfect cyclic code, defined by its generator polynomial."""

    bits: int
    generator: int
    radius: int

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return the lowest ``bits`` bits modulo the generator. Words with equal syndromes differ by a codeword."""
        degree = self.generator.bit_length() - 1
        words = words & ((1 << self.bits) - 1)
        for bit in range(self.bits - 1, degree - 1, -1):
            words ^= (words >> bit & 1) * (self.generator << bit - degree)
        return words


GOLAY = PerfectCode(bits=23, generator=0b110001110101, radius=3)
HAMMING = PerfectCode(bits=15, generator=0b10011, radius=1)
REPETITION = PerfectCode(bits=3, generator=0b111, radius=1)
BLOCKS = (REPETITION, GOLAY, GOLAY, HAMMING)


def find_anchors_within(
    words: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, anchors) for all anchors within the covering radius plus ``threshold`` of each word.

    The radius applies per block, while the threshold is a budget shared by all blocks. These are exactly the anchors
    that cover some word within ``threshold`` bits: one for a threshold of 0, on average 17 for 1 and 165 for 2.
    """
    word_indices = np.arange(len(words))
    anchors = words
    budget = np.full(len(words), threshold)
    shift = 0
    for code in BLOCKS:
        error_patterns, keys = _build_syndrome_table(code, threshold)
        syndromes = code.syndromes(words >> shift)
        bounds = np.searchsorted(
            keys, syndromes[:, None] * (threshold + 1) + np.arange(threshold + 2)
        )
        starts = bounds[word_indices, 0]
        match_counts = bounds[word_indices, budget + 1] - starts
        pattern_indices = ranges(starts, match_counts)
        word_indices = np.repeat(word_indices, match_counts)
        anchors = np.repeat(anchors, match_counts) ^ (
            error_patterns[pattern_indices] << shift
        )
        budget = (
            np.repeat(budget, match_counts) - (keys % (threshold + 1))[pattern_indices]
        )
        shift += code.bits
    return word_indices, anchors


def find_covering_anchors(words: np.ndarray) -> np.ndarray:
    """Return the unique anchor that covers each word."""
    return find_anchors_within(words, 0)[1]


def generate_bit_masks(bits: int, max_weight: int) -> np.ndarray:
    """Return all masks with at most ``max_weight`` of the lowest ``bits`` bits set, as signed 64-bit integers."""
    bit_values = [1 << bit for bit in range(bits)]
    masks = [
        sum(subset)
        for weight in range(max_weight + 1)
        for subset in combinations(bit_values, weight)
    ]
    return np.array(masks, np.uint64).view(np.int64)


@cache
def _build_syndrome_table(
    code: PerfectCode, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the error patterns of weight up to the radius plus ``threshold``, along with their sort keys.

    Patterns are sorted by syndrome, then by weight in excess of the radius.
    """
    error_patterns = generate_bit_masks(code.bits, code.radius + threshold)
    excess_weight = np.maximum(
        np.bitwise_count(error_patterns).astype(np.int64) - code.radius, 0
    )
    keys = code.syndromes(error_patterns) * (threshold + 1) + excess_weight
    order = np.argsort(keys)
    return error_patterns[order], keys[order]
