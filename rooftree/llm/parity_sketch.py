"""Parity sketches of a text's set of word shingles.

A sketch is an array of blocks. Each shingle's hash selects a block and is XORed into it. Shared
shingles cancel out, so the number of blocks in which two sketches differ is at most the size of
the sets' symmetric difference. Two block widths are used:

- 64-bit blocks are join keys. Sets that differ in at most d shingles match in at least one of any
  d + 1 blocks, and accidental collisions are negligible at this width.
- 1-bit blocks form a compact sketch whose Hamming distance filters out most false positives.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import xxhash

from rooftree.functions.hashing import mix64
from rooftree.llm.fingerprints import Fingerprints, RollingHash, word_hashes
from rooftree.llm.tasks import changes

PROFILE_SCHEMA = "content binary, n_shingles bigint, reach bigint, counts binary"
SKETCHES_SCHEMA = "array<struct<band: int, n_private: int, buckets: array<bigint>, bits: array<bigint>>>"
BITS_PER_SHINGLE = 4

# Empty blocks match across unrelated sets, so treat them as more frequent than any other block.
_EMPTY_COUNT = 1 << 62


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches for a given shingle length and similarity threshold.

    Band b covers pairs whose smaller set has more than 2**(b-1) and at most 2**b shingles.
    """

    shingle_words: int
    threshold: Fraction
    rolling: RollingHash = field(default_factory=RollingHash)

    def block_keys(self, data: bytes) -> Fingerprints:
        """Fingerprint the non-empty blocks of a text's sketches, one sketch per band."""
        shingles = self._hashed_shingles(data)
        sketches = [self._blocks(shingles, band) for band in self._bands(len(shingles))]
        keys = [keys[is_nonempty] for keys, is_nonempty in sketches]
        metadata = (
            xxhash.xxh3_128_digest(shingles),
            len(shingles),
            [len(band_keys) for band_keys in keys],
        )
        return Fingerprints(np.concatenate(keys) if keys else shingles, note=metadata)

    def profile(self, counts: np.ndarray, metadata: tuple) -> tuple:
        """Summarize how many rows share each block of a text.

        `reach` is the highest count among the rarest d + 1 blocks. If it equals the number of
        copies of the text, there are no other candidate matches.
        """
        content_hash, size, nonempty_per_band = metadata
        max_count, start = 0, 0
        for band, n_nonempty in zip(self._bands(size), nonempty_per_band):
            max_diff = self._slack(size, band)
            sorted_counts = np.sort(counts[start : start + n_nonempty])
            max_count = max(
                max_count,
                int(sorted_counts[max_diff]) if max_diff < n_nonempty else _EMPTY_COUNT,
            )
            start += n_nonempty
        return (
            content_hash,
            size,
            max_count,
            counts.astype("<u4").tobytes() if max_count > 1 else None,
        )

    def sketches(self, data: bytes, counts: bytes, n_copies: int) -> list[tuple]:
        """Select a text's buckets and build its 1-bit sketch for each band.

        Uses prefix filtering: all texts order blocks by count, then by position, so the first
        block that two similar texts share is among the first d + 1 of both. Blocks from common
        phrases sort last.
        """
        shingles = self._hashed_shingles(data)
        counts = np.frombuffer(counts, "<u4")
        sketches = []
        for band in self._bands(len(shingles)):
            keys, is_nonempty = self._blocks(shingles, band)
            frequencies = np.full(len(keys), _EMPTY_COUNT)
            frequencies[is_nonempty], counts = np.split(
                counts, [np.count_nonzero(is_nonempty)]
            )
            rarest = np.argsort(frequencies, kind="stable")[
                : self._slack(len(shingles), band) + 1
            ]
            buckets = keys[rarest[frequencies[rarest] > n_copies]].view(np.int64)
            sketches.append(
                (band, len(rarest) - len(buckets), buckets, self._bits(shingles, band))
            )
        return sketches

    def may_be_similar(
        self, size: int, candidate_sizes: np.ndarray, hamming: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that pass the set size and Hamming distance filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_diff = np.maximum(hamming, np.abs(candidate_sizes - size))
        return min_diff * (denominator + numerator) <= (candidate_sizes + size) * (
            denominator - numerator
        )

    def are_similar(self, left: bytes, right: bytes) -> bool:
        """Check the exact Jaccard similarity of the unhashed shingles against the threshold."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        n_shared = len(left_shingles & right_shingles)
        return n_shared >= self.threshold * (
            len(left_shingles) + len(right_shingles) - n_shared
        )

    def _shingles(self, data: bytes) -> set[tuple[bytes, ...]]:
        words = data.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_shingles(self, data: bytes) -> np.ndarray:
        words = word_hashes(data.lower())
        window_size = max(1, min(self.shingle_words, len(words)))
        hashes = np.sort(mix64(self.rolling.windows(words, window_size)))
        return hashes[changes(hashes)]

    def _bands(self, size: int) -> range:
        """Return the bands from that of a set's smallest possible match through its own."""
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        return (
            range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def _slack(self, size: int, band: int) -> int:
        """Return d, the maximum symmetric difference size between a set and a match in `band`."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return min(size, 1 << band) * (denominator - numerator) // numerator

    def _blocks(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each 64-bit block's band, position and value, and a non-empty mask."""
        # Use twice the blocks the pigeonhole principle requires, so frequent ones can be skipped.
        blocks = np.zeros(2 * (self._slack(1 << band, band) + 1), np.uint64)
        np.bitwise_xor.at(blocks, (shingles % len(blocks)).view(np.int64), shingles)
        block_ids = np.arange(band << 40, (band << 40) + len(blocks), dtype=np.uint64)
        return mix64(blocks + block_ids), blocks != 0

    def _bits(self, shingles: np.ndarray, band: int) -> np.ndarray:
        n_bits = max(64, BITS_PER_SHINGLE << band)
        counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
        return np.packbits(counts & 1).view(np.int64)
