"""SimHash fingerprints (Charikar, 2002) and an index for exact Hamming radius search."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.words import concat_ranges, mix64

_BLOCKS, _BLOCK_BITS = 4, 16
_PROBE_BATCH_SIZE = 1 << 17


def cumulative_bit_votes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of the weighted votes for each of the 64 bits, starting with a row of zeros.

    Weights must be below 128. The sums may overflow, but the difference of two is correct if it fits in 32 bits.
    """
    bits = np.unpackbits(mix64(features).view(np.uint8)).reshape(-1, 64).view(np.int8)
    votes = np.zeros((len(features) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights.astype(np.int8)[:, None],
        axis=0,
        dtype=np.int32,
        out=votes[1:],
    )
    return votes


def compute_fingerprints(
    votes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each feature range ``[start, stop)``."""
    return np.packbits(votes.take(stops, axis=0) - votes.take(starts, axis=0) > 0).view(
        np.uint64
    )


class HammingIndex(NamedTuple):
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over fingerprints partitioned by class.

    Two fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in one of their four blocks.
    Each block is indexed under all flips of up to two bits and probed with all flips within the remaining distance.
    """

    stored: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    probe_changes: np.ndarray
    radius: int

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, class_ids: np.ndarray, radius: int
    ) -> "HammingIndex":
        index_radius = min(radius // _BLOCKS, 2)
        keys = _block_keys(fingerprints, class_ids, _bit_flip_masks(index_radius))
        order = np.argsort(keys, axis=None)
        unique_keys, starts = np.unique(keys.ravel()[order], return_index=True)
        bounds = np.append(starts, keys.size).astype(np.int32)
        postings = (order // keys.shape[1]).astype(np.int32)
        return cls(
            fingerprints,
            unique_keys,
            bounds,
            postings,
            _bit_flip_masks(radius // _BLOCKS - index_radius),
            radius,
        )

    def near(self, queries: np.ndarray, class_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, stored) index pairs within the radius, searching only ``class_id``."""
        base = class_id * _BLOCKS << _BLOCK_BITS
        key_start, key_stop = np.searchsorted(
            self.keys, [base, base + (_BLOCKS << _BLOCK_BITS)]
        )
        entry_by_key = np.full(_BLOCKS << _BLOCK_BITS, -1, np.int32)
        entry_by_key[self.keys[key_start:key_stop] - base] = np.arange(
            key_start, key_stop
        )

        pairs = [np.zeros(0, np.int64)]
        batch_size = max(_PROBE_BATCH_SIZE // (_BLOCKS * len(self.probe_changes)), 1)
        for start in range(0, len(queries), batch_size):
            entries = entry_by_key.take(
                _block_keys(
                    queries[start : start + batch_size],
                    np.zeros(1, int),
                    self.probe_changes,
                )
            )
            hits = np.flatnonzero(entries >= 0)
            begins = self.bounds[entries.ravel()[hits]]
            ends = self.bounds[entries.ravel()[hits] + 1]
            query_ids = np.repeat(start + hits // entries.shape[1], ends - begins)
            candidate_ids = self.owners[concat_ranges(begins, ends - begins)]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self.stored[candidate_ids])
                <= self.radius
            )
            pairs.append(
                np.unique(
                    query_ids[in_radius] * len(self.stored) + candidate_ids[in_radius]
                )
            )
        return np.divmod(np.concatenate(pairs), len(self.stored))


def _bit_flip_masks(max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_flips`` bits of a block."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= max_flips)


def _block_keys(
    fingerprints: np.ndarray, class_ids: np.ndarray, flip_masks: np.ndarray
) -> np.ndarray:
    """Return one row per fingerprint with a packed (class, block index, block bits) key for each block and mask."""
    blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
    keys = (class_ids[:, None] * _BLOCKS + np.arange(_BLOCKS)) << _BLOCK_BITS | blocks
    return (keys[:, :, None] ^ flip_masks).reshape(
        len(fingerprints), _BLOCKS * len(flip_masks)
    )
