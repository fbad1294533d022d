"""A distributed count-min sketch that scales with the corpus.

A fixed-size sketch saturates until every item looks like a duplicate, so the hash range is
partitioned into shards, each an independent sketch (Cormode and Muthukrishnan, 2005). A corpus
block touches few counters in any shard, so its sketch is shuffled in sparse form, as the 32-bit
keys from which counter indices are computed. Each shard merges the block sketches and returns to
each block its keys with an estimated count of at least two. Counts are never underestimated, so
there are no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlake.llm.batches import bytes_and_offsets, lengths_to_offsets

SKETCH_SCHEMA = "block long, shard long, keys binary"
_KEY_BYTES = 4


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the keys between consecutive offsets into binary values."""
    buffers = (offsets * _KEY_BYTES).astype(np.int32), keys.astype(np.uint32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_keys(sketches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytes_and_offsets(sketches["keys"].combine_chunks())
    return data.view(np.uint32).astype(np.uint64), offsets // _KEY_BYTES


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``shards`` shards of ``depth`` rows with ``2 ** width_bits`` counters."""

    shards: int
    depth: int = 3
    width_bits: int = 23

    @classmethod
    def for_items(cls, count: int) -> "CountMin":
        """Size the sketch at four counters per item per row, for about 1% false positives."""
        return cls(shards=(4 * count >> cls.width_bits) + 1)

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each item's shard in the upper 32 bits and its key in the lower 32 bits."""
        shards = (hashes >> 32) * np.uint64(self.shards) >> 32
        return shards << 32 | hashes & 0xFFFFFFFF

    def sketch(self, block: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Build a block's sketch, one row per shard, keeping up to two occurrences of each key."""
        codes = np.sort(self._codes(hashes))
        codes = np.concatenate((codes[:2], codes[2:][codes[2:] != codes[:-2]]))
        shards = (codes >> 32).astype(np.int64)
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        keys = _pack_keys(codes, np.append(shard_starts, len(codes)))
        return pa.record_batch(
            {
                "block": np.full(len(shard_starts), block),
                "shard": shards[shard_starts],
                "keys": keys,
            }
        )

    def estimates(self, keys: np.ndarray) -> np.ndarray:
        """Estimate the count of each key in one shard as the minimum of its counters."""
        multipliers = (
            np.random.SeedSequence(0).generate_state(self.depth, np.uint64) | 1
        )
        min_counts = np.full(len(keys), len(keys), np.uint32)
        for multiplier in multipliers:
            indices = (keys * multiplier >> (64 - self.width_bits)).view(np.int64)
            counters = np.zeros(1 << self.width_bits, np.uint32)
            np.add.at(counters, indices, np.uint32(1))
            np.minimum(min_counts, counters[indices], out=min_counts)
        return min_counts

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Count keys across one shard's block sketches and filter each to its likely duplicates."""
        keys, offsets = _unpack_keys(sketches)
        is_duplicate = self.estimates(keys) > 1
        offsets = lengths_to_offsets(is_duplicate)[offsets]
        duplicate_keys = _pack_keys(keys[is_duplicate], offsets)
        filtered_sketches = sketches.drop_columns("keys").append_column(
            "keys", duplicate_keys
        )
        return filtered_sketches.filter(np.diff(offsets) > 0)

    def seems_repeated(
        self, hashes: np.ndarray, filtered_sketches: pa.Table
    ) -> np.ndarray:
        """Return a mask of the block's items that ``merge`` retained as likely duplicates."""
        keys, offsets = _unpack_keys(filtered_sketches)
        shards = np.repeat(
            filtered_sketches["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        is_duplicate = pc.is_in(self._codes(hashes), pa.array(shards << 32 | keys))
        return is_duplicate.to_numpy(zero_copy_only=False)
