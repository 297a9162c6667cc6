"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash", 2017).

The top bits of a hash select a bucket. Each bucket's minimum hash is compressed into a 16-bit
register in a floating-point-like format: the count of leading zeros and the ten bits after the
leading one.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.llm.words import find_run_starts

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS

_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_EMPTY_FLAG = 1 << 15
_MAX_FALSE_NEGATIVE_RATE = 1e-5
_STANDARD_ERRORS = 5
_REHASH_MULTIPLIERS = np.array(
    [pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(BUCKETS)], np.uint64
)


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a sorted set of hashes.

    Small sets leave buckets empty, and would all collide on LSH bands of empty buckets. To avoid
    this, an empty bucket is flagged and filled with 15 bits of a standard MinHash of the whole set.
    Similarity estimates ignore these fill values.
    """
    registers = np.full(BUCKETS, _EMPTY_FLAG, np.uint16)
    if not len(hashes):
        return registers
    buckets = hashes >> np.uint64(64 - _BUCKET_BITS)
    min_indices = find_run_starts(buckets)
    fraction, exponent = np.frexp(
        (hashes[min_indices] << np.uint64(_BUCKET_BITS)) / 2.0**64
    )
    mantissa = (fraction * (2 << _MANTISSA_BITS)).astype(np.int32) % (
        1 << _MANTISSA_BITS
    )
    leading_zeros = np.minimum(abs(exponent), _MAX_ZEROS)
    registers[buckets[min_indices]] = leading_zeros << _MANTISSA_BITS | mantissa

    is_empty = registers == _EMPTY_FLAG
    minhashes = np.multiply.outer(_REHASH_MULTIPLIERS[is_empty], hashes).min(axis=1)
    registers[is_empty] |= (minhashes >> np.uint64(24)).astype(np.uint16)
    return registers


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Each count of leading zeros
    covers one power-of-two interval, in which two minima collide if they have the same mantissa.
    """
    rate_a = size_a[:, None] / BUCKETS
    rate_b = size_b[:, None] / BUCKETS
    interval_start = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    tail_prob = np.exp(-(rate_a + rate_b) * interval_start)
    overlap = rate_a * rate_b / (rate_a + rate_b) * (tail_prob - tail_prob**2)
    return BUCKETS * (overlap * interval_start).sum(axis=1) / (1 << _MANTISSA_BITS)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and non-empty bucket count."""
    is_filled = a < _EMPTY_FLAG
    num_matches = np.count_nonzero(is_filled & (a == b), axis=1)
    num_filled = np.count_nonzero(is_filled | (b < _EMPTY_FLAG), axis=1)
    return (num_matches - expected_collisions(size_a, size_b)) / num_filled, num_filled


def may_meet_threshold(
    threshold: float,
    a: np.ndarray,
    b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> np.ndarray:
    """Check whether each pair's estimate is at most five standard errors below `threshold`."""
    estimate, num_filled = estimate_jaccard(a, b, size_a, size_b)
    std_error = np.maximum(
        np.sqrt(threshold * (1 - threshold) / num_filled), 1 / BUCKETS
    )
    return estimate >= threshold - _STANDARD_ERRORS * std_error


def band_keys(registers: Column, threshold: float) -> Column:
    """Return one hash per LSH band of a sketch's bytes.

    Uses the widest bands for which a pair with similarity exactly at `threshold` has a false
    negative rate of at most 1 in 100,000: 42 bands of 6 registers for 0.8.
    """
    widths = range(1, BUCKETS + 1)
    valid = (
        w
        for w in widths
        if (1 - threshold**w) ** (BUCKETS // w) <= _MAX_FALSE_NEGATIVE_RATE
    )
    size = 2 * max(valid, default=1)
    bands = range(2 * BUCKETS // size)
    return F.array(
        *(F.xxhash64(F.lit(k), registers.substr(k * size + 1, size)) for k in bands)
    )
