"""Executor-side helpers for the Jaccard join: shingling, segment signatures and exact comparison."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SizeBand(NamedTuple):
    """A range of set sizes that share one segmentation, identified by its upper bound ``top``."""

    top: int
    segments: int
    # One more than the maximum number of shingles by which this set and a match here can differ.
    need: int


@dataclass(frozen=True)
class ShingleSimilarity:
    """A Jaccard similarity threshold of ``percent`` over distinct ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def holds(self, intersection_size: int, size: int, other_size: int) -> bool:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the shingles as sorted, distinct 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        n_shingles = len(word_hashes) - width + 1
        hashes = word_hashes[:n_shingles] * _HASH_MULTIPLIER
        for shift in range(1, width):
            hashes = (
                (hashes ^ hashes >> 32) + word_hashes[shift : shift + n_shingles]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def _largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def _need(self, size: int, other_size: int) -> int:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent) + 1

    def _band(self, upper_bound: int, n_required: int) -> SizeBand:
        # Allocate 1/8 more segments than any set requires, so each set can skip its skewed ones.
        return SizeBand(
            upper_bound,
            self._need(upper_bound, self._largest_partner(upper_bound)) * 9 // 8 + 1,
            n_required,
        )

    def bands(self, size: int) -> list[SizeBand]:
        """Return the band for this set size, plus the band below if it can contain a match.

        Two sets are compared in the smaller set's band. Bands are wide enough that similar sets
        always fall in the same or adjacent bands.
        """
        lower_bound, upper_bound = 0, 4
        while upper_bound < size:
            lower_bound = upper_bound
            upper_bound = max(upper_bound * 3 // 2, self._largest_partner(upper_bound))
        bands = [self._band(upper_bound, self._need(size, self._largest_partner(size)))]
        if 0 < size <= self._largest_partner(lower_bound):
            bands.append(self._band(lower_bound, self._need(size, lower_bound)))
        return bands


def segment_signatures(
    hashes: np.ndarray, band: SizeBand
) -> tuple[np.ndarray, np.ndarray]:
    """Return a signature for each segment of the sorted hashes, and the segment id of each hash.

    A signature is a sum, so subtracting a hash gives the signature of the segment without it.
    """
    segment_ids = (hashes >> 32) * np.uint64(band.segments) >> 32
    segments = np.arange(band.segments + 1, dtype=np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    boundary_sums = prefix_sums[segment_ids.searchsorted(segments)]
    salts = (segments[1:] + np.uint64(band.top << 32)) * _HASH_MULTIPLIER
    return boundary_sums[1:] - boundary_sums[:-1] + salts, segment_ids


class ShingleBitsetIndex:
    """An index of a bounded number of texts, stored as shingle bitsets for similarity checks.

    Shingles are compared by value, so hash collisions cannot cause false matches.
    """

    def __init__(self, similarity: ShingleSimilarity):
        self._similarity = similarity
        self._bit_of: dict[tuple[bytes, ...], int] = {}
        self._sets: dict[int, tuple[int, int]] = {}

    def _bits(self, positions: list[int]) -> int:
        mask = np.zeros(len(self._bit_of), np.bool_)
        mask[positions] = True
        return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")

    def add(self, node_id: int, text: bytes) -> None:
        bit_by_shingle = self._bit_of
        positions = [
            bit_by_shingle.setdefault(shingle, len(bit_by_shingle))
            for shingle in self._similarity.shingles(text)
        ]
        self._sets[node_id] = self._bits(positions), len(positions)

    def similar_to(self, text: bytes, candidates: Iterable[int]) -> Iterator[int]:
        shingles = self._similarity.shingles(text)
        query_bits = self._bits(
            [bit for bit in map(self._bit_of.get, shingles) if bit is not None]
        )
        for node_id in candidates:
            candidate_bits, size = self._sets[node_id]
            if self._similarity.holds(
                (query_bits & candidate_bits).bit_count(), len(shingles), size
            ):
                yield node_id
