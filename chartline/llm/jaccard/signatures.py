"""Partition shingle sets into segments and choose index lookups with no false negatives.

Size band b holds the sets with 2^b to 2^(b+1) - 1 shingles, and splits the hash range into a
band-specific number of segments. Two sets are compared in the smaller set's band. Each set
therefore has a *placement* in its home band and in every lower band that could hold a similar set.

A lookup has up to two *steps* per segment. The first finds sets whose segment matches exactly; all
others have at least one difference there. The second also finds those with one shingle added or
removed; all others have at least two. Taking more steps than the maximum number of differences
guarantees that every similar set is found. Steps that would look up an empty segment are skipped,
since they would match a large fraction of all sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from chartline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    splitmix64,
)
from chartline.llm.jaccard.shingles import ShingleSets

# Extra segments let a set skip the ones that contain a common passage.
_SEGMENTS_PER_DIFFERENCE = 1.35
_MIN_SEGMENTS = 32


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle width (`shingle_words`) and the inclusive Jaccard `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding never drops a boundary pair."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def holds(self, common, size, other_size):
        """Check whether two sets overlap enough to meet the threshold. Accepts arrays or Columns."""
        numer, denom = self.ratio
        return denom * common >= numer * (size + other_size - common)


class Segments:
    """The band placements of a batch of sets, and the non-empty segments of each placement.

    Per placement: `text`, `band`, `at_home`, and the number of steps needed to find every similar
    set (`steps_for_any`) or only those of equal or smaller size (`steps_for_smaller`).
    Per segment: placement index (`seat`), shingle count (`sizes`) and hash of its shingles (`keys`).
    """

    def __init__(self, sets: ShingleSets, similarity: Similarity):
        numer, denom = similarity.ratio
        home_band = _size_band(sets.sizes)
        min_band = _size_band(-(-sets.sizes * numer // denom))
        band_counts = (home_band - min_band + 1) * (sets.sizes > 0)
        self.text = lengths_to_run_ids(band_counts)
        self.band = concat_ranges(min_band, band_counts)
        self.at_home = self.band == home_band[self.text]

        size = sets.sizes[self.text]
        max_size = (2 << self.band) - 1
        combined_size = size + np.minimum(size, max_size)
        self.steps_for_smaller = combined_size * (denom - numer) // (denom + numer) + 1
        steps_for_larger = size * (denom - numer) // numer + 1
        self.steps_for_any = np.where(
            self.at_home, steps_for_larger, self.steps_for_smaller
        )

        max_differences = max_size * (denom - numer) // numer
        num_segments = np.maximum(
            max_differences * _SEGMENTS_PER_DIFFERENCE, _MIN_SEGMENTS
        ).astype(np.uint64)
        self._hashes = sets.elements.take(
            concat_ranges(lengths_to_offsets(sets.sizes)[self.text], size)
        )
        segment = (self._hashes >> np.uint64(32)) * np.repeat(
            num_segments, size
        ) >> np.uint64(32)
        placement = lengths_to_run_ids(size)
        starts = run_starts(placement, segment)
        self.seat = placement[starts]
        self.sizes = np.diff(starts, append=len(placement))
        self.keys = (
            np.add.reduceat(self._hashes, starts) + splitmix64(self.band)[self.seat]
        )

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and key of every non-empty one-deletion variant."""
        segment = lengths_to_run_ids(self.sizes)
        can_delete = self.sizes[segment] > 1
        return (
            segment[can_delete],
            self.keys[segment[can_delete]] - self._hashes[can_delete],
        )

    def may_link(self, free_steps: np.ndarray) -> np.ndarray:
        """Flag placements with too few zero-hit steps to rule out a similar set."""
        return np.bincount(self.seat, free_steps, len(self.band)) < self.steps_for_any

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Allocate 0, 1 or 2 steps per segment, using the cheapest that find all smaller matches.

        A step's cost is the number of other sets it finds. A placement with too few available
        steps uses all of them.
        """
        steps = np.minimum(self.sizes, 2)
        segment = lengths_to_run_ids(steps)
        is_second = concat_ranges(0, steps)
        # The second step depends on the first, so it must not rank ahead of it.
        costs = np.maximum(first_costs[segment], second_costs[segment] * is_second)
        placement = self.seat[segment]
        cost_order = np.lexsort((costs, placement))
        is_selected = (
            concat_ranges(0, np.bincount(placement)) < self.steps_for_smaller[placement]
        )
        return np.bincount(segment[cost_order[is_selected]], minlength=len(steps))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
