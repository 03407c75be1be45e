"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Fingerprints are stored as bit planes: word `b` of plane `p` holds bit `p` of the 64 fingerprints in block `b`, one per
lane. Distance counters are also bit-sliced, one word per counter bit, so a few bitwise operations update all 64 lanes.
"""

from collections.abc import Iterator

import numpy as np

from groovelake.llm.batches import ragged_range

BITS = LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_AT_ONCE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned 64-bit fingerprints into an array indexed by plane and block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs `i < j < stops[i]` with a Hamming distance of at most `radius`, in bounded-size batches."""
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(1, len(stops) + 1) < stops)
    block_counts = (
        (stops[probe_indices] - 1) // LANES - (probe_indices + 1) // LANES + 1
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(block_counts) // COMPARISONS_AT_ONCE)) + 1
    )
    for batch, counts in zip(
        np.split(probe_indices, split_points), np.split(block_counts, split_points)
    ):
        batch_indices, block_offsets = ragged_range(counts)
        left = batch[batch_indices]
        blocks = (left + 1) // LANES + block_offsets
        lane_masks = _lane_mask_from(left + 1 - blocks * LANES) & ~_lane_mask_from(
            stops[left] - blocks * LANES
        )
        match_indices, lane_masks = _filter_within_radius(
            planes, fingerprints[left], blocks, lane_masks, radius
        )
        hits, lane = np.nonzero(_unpack_bits(lane_masks))
        yield left[match_indices[hits]], blocks[match_indices[hits]] * LANES + lane


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block and return the indices and lane masks of the matches."""
    # Initialize the counters so that they overflow exactly when a distance exceeds the radius.
    num_digits = max(radius.bit_length(), 1)
    bias = (1 << num_digits) - 1 - radius
    counters = [
        np.full(len(probes), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(num_digits)
    ]
    candidate_indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit].take(blocks) ^ ((probes >> bit & 1) * ALL_LANES)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest digit, leaving a single carry to propagate.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            state = (candidate_indices, probes, blocks, lane_masks, *counters)
            candidate_indices, probes, blocks, lane_masks, *counters = (
                values[active] for values in state
            )
            if not len(active):
                break
    return candidate_indices, lane_masks


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane >= LANES,
        np.uint64(0),
        ALL_LANES << np.clip(lane, 0, LANES - 1).astype(np.uint64),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
