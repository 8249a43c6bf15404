"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rooftree.llm.tasks import changes

# A perfect difference cover: every residue modulo the period is a difference of two members.
PERIOD = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
BUCKET_SUFFIXES = 1 << 14

_RESIDUES = np.arange(PERIOD)
_REACHES_COVER = np.isin(np.add.outer(_RESIDUES, _RESIDUES) % PERIOD, COVER)
# For each pair of residues, the smallest offset that shifts both into the cover.
_STEPS = (_REACHES_COVER[:, None, :] & _REACHES_COVER[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, _RESIDUES)


def substrings(text: bytes, length: int) -> np.ndarray:
    """Return a zero-padded strided view of all `length`-byte substrings, without copying each."""
    return np.ndarray(len(text), f"S{length}", text + bytes(length), strides=(1,))


class SuffixSorter:
    """Sorts suffixes while keeping only the text, the sample ranks and one bucket in memory.

    The sample consists of the suffixes that start in the cover. Any two suffixes can be shifted
    into the sample by a common offset of less than one period, so two suffixes that share their
    first `PERIOD` bytes can be ordered with a single rank comparison.
    """

    def __init__(self, text: bytes, bucket_suffixes: int = BUCKET_SUFFIXES):
        self.heads = substrings(text, PERIOD)
        self.initials = np.ndarray(len(text), ">u2", self.heads.base, strides=(1,))
        self.bucket_suffixes = bucket_suffixes
        self.sample_ranks = self._rank_sample()

    def buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of `starts` in buckets. Equal two-byte prefixes share a bucket."""
        for suffixes, is_new_prefix in self._sorted_by_head(starts):
            yield self._break_ties(suffixes, is_new_prefix)

    def _sorted_by_head(
        self, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bucket_keys = self.initials[starts].astype(np.uint16)
        key_ends = np.cumsum(np.bincount(bucket_keys))
        target_splits = np.arange(
            self.bucket_suffixes, len(starts), self.bucket_suffixes
        )
        split_points = np.unique(key_ends[np.searchsorted(key_ends, target_splits)])
        for bucket in np.split(
            starts[np.argsort(bucket_keys, kind="stable")], split_points
        ):
            if len(bucket):
                prefixes = self.heads[bucket]
                order = np.argsort(prefixes, kind="stable")
                yield bucket[order], changes(prefixes[order])

    def _rank_sample(self) -> np.ndarray:
        """Rank sample suffixes by their first period, then resolve all ties by prefix doubling."""
        text_length = len(self.heads)
        sample = np.add.outer(
            np.arange(0, text_length + 2 * PERIOD, PERIOD), COVER
        ).ravel()
        # Positions past the end rank lowest, in descending order, as shorter suffixes sort first.
        ranks = np.arange(len(sample))[::-1].copy()
        max_rank = np.count_nonzero(sample >= text_length) - 1
        for suffixes, is_new_prefix in self._sorted_by_head(
            sample[sample < text_length]
        ):
            ranks[_sample_index(suffixes)] = max_rank + np.cumsum(is_new_prefix)
            max_rank += np.count_nonzero(is_new_prefix)

        order, step = np.argsort(ranks), len(COVER)
        while max_rank < len(sample) - 1:
            next_ranks = np.append(ranks[step:], np.zeros(step, int))
            keys = (ranks * len(sample) + next_ranks[: len(ranks)])[order]
            key_order = np.argsort(keys, kind="stable")
            order = order[key_order]
            ranks[order] = np.cumsum(changes(keys[key_order])) - 1
            max_rank, step = ranks[order[-1]], 2 * step
        return ranks

    def _break_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Sort all groups of equal prefixes by sample rank, using a vectorized quicksort."""
        indices = np.arange(len(suffixes))
        while (
            is_tied := ~(is_group_start & np.append(is_group_start[1:], True))
        ).any():
            indices = indices[is_tied]
            is_group_start = is_group_start[is_tied]
            tied_suffixes, group_ids = suffixes[indices], np.cumsum(is_group_start) - 1
            boundaries = np.append(np.flatnonzero(is_group_start), len(indices))
            pivots = tied_suffixes[(boundaries[:-1] + boundaries[1:]) // 2][group_ids]
            offsets = _STEPS[tied_suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks, pivot_ranks = (
                self.sample_ranks[_sample_index(starts + offsets)]
                for starts in (tied_suffixes, pivots)
            )
            partition_ids = 3 * group_ids + np.sign(suffix_ranks - pivot_ranks)
            order = np.argsort(partition_ids, kind="stable")
            suffixes[indices], is_group_start = tied_suffixes[order], changes(
                partition_ids[order]
            )
        return suffixes


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods, residues = np.divmod(positions, PERIOD)
    return periods * len(COVER) + _COVER_INDEX[residues]
