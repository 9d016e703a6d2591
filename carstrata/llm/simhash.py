"""SimHash (Charikar, 2002): a fingerprint's bit is 1 if it is set in over half of the features' 64-bit hashes."""

import math
from collections.abc import Sequence

import numpy as np

# Features or windows per batch, chosen so that the counters fit in the CPU cache.
_FEATURES_PER_STEP = 8192

# Bit-sliced counters: bit b of ``planes[k][i]`` is bit k of the number of hashes in window i that have bit b set.
_BitPlanes = list[np.ndarray]


def simhash(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash fingerprint of the feature hashes, or zero for empty input."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _FEATURES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _FEATURES_PER_STEP].view(np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(counts > len(hashes) // 2).view(np.uint64)[0]


def compute_min_radius(similarity: float, max_false_negative_rate: float) -> int:
    """Return the smallest Hamming radius that meets the false negative rate for sets with the given similarity.

    Similarity is the fraction of shared features. Each bit differs with probability ``acos(similarity) / pi``.
    """
    p_flip = math.acos(similarity) / math.pi
    distance_pmf = [
        math.comb(64, n_bits) * p_flip**n_bits * (1 - p_flip) ** (64 - n_bits)
        for n_bits in range(65)
    ]
    return next(
        radius
        for radius in range(65)
        if sum(distance_pmf[radius + 1 :]) <= max_false_negative_rate
    )


def window_simhashes(
    hashes: np.ndarray, window_sizes: Sequence[int], n_windows: int
) -> np.ndarray:
    """Return fingerprints of the first ``n_windows`` sliding windows for each window size. Sizes must be ascending.

    Each size reuses the previous size's counts and adds a few spans of power-of-two length. Counts are bit-sliced,
    so one machine instruction updates all 64 counters. Windows that extend past the last feature are zero-padded.
    """
    fingerprints = np.empty((len(window_sizes), n_windows), np.uint64)
    for start in range(0, n_windows, _FEATURES_PER_STEP):
        n = min(_FEATURES_PER_STEP, n_windows - start)
        batch = hashes[start : start + n + window_sizes[-1]]
        spans, counts, covered = (
            [[np.pad(batch, (0, n + window_sizes[-1] - len(batch)))]],
            [np.zeros(n, np.uint64)],
            0,
        )
        for row, size in enumerate(window_sizes):
            while covered < size:
                exponent = (size - covered).bit_length() - 1
                while len(spans) <= exponent:
                    half = 2 ** (len(spans) - 1)
                    spans.append(
                        _add_bit_planes(
                            [plane[:-half] for plane in spans[-1]],
                            [plane[half:] for plane in spans[-1]],
                        )
                    )
                counts = _add_bit_planes(
                    counts, [plane[covered : covered + n] for plane in spans[exponent]]
                )
                covered += 2**exponent
                del counts[covered.bit_length() :]
            fingerprints[row, start : start + n] = _threshold_bit_counts(
                counts, size // 2 + 1
            )
    return fingerprints


def _add_bit_planes(left: _BitPlanes, right: _BitPlanes) -> _BitPlanes:
    """Add two sets of bit-sliced counters with a ripple-carry adder."""
    shorter, longer = sorted((left, right), key=len)
    planes = [shorter[0] ^ longer[0]]
    carry = shorter[0] & longer[0]
    for a, b in zip(shorter[1:], longer[1:]):
        partial_sum = a ^ b
        planes.append(partial_sum ^ carry)
        carry = a & b | partial_sum & carry
    for plane in longer[len(shorter) :]:
        planes.append(plane ^ carry)
        carry &= plane
    return [*planes, carry]


def _threshold_bit_counts(counts: _BitPlanes, threshold: int) -> np.ndarray:
    """Return bitmasks of the counts at or above a positive threshold, comparing from its lowest set bit upwards."""
    lowest_set_bit = (threshold & -threshold).bit_length() - 1
    mask = counts[lowest_set_bit]
    for bit in range(lowest_set_bit + 1, len(counts)):
        mask = counts[bit] & mask if threshold >> bit & 1 else counts[bit] | mask
    return mask
