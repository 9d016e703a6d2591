"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for finding all fingerprints within a Hamming radius."""

import numpy as np

from carstrata.llm.buffers import expand_group_indices

_N_BLOCKS = 4


class HammingIndex:
    """An index of 64-bit fingerprints, keyed by each of their four 16-bit blocks.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block, so probing buckets
    within that distance of a query's blocks finds every match. Only non-empty buckets are scanned, because a large
    radius covers thousands of empty ones. The index size is therefore independent of the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            entries = np.argsort(block)
            self._tables.append(
                (
                    entries,
                    *np.unique(block[entries], return_index=True, return_counts=True),
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, stored fingerprint index) pairs within the radius."""
        matches = set()
        for (entries, bucket_keys, starts, sizes), block in zip(
            self._tables, _split_into_blocks(queries), strict=True
        ):
            probe_queries, buckets = np.nonzero(
                np.bitwise_count(block[:, None] ^ bucket_keys)
                <= self.radius // _N_BLOCKS
            )
            probe_idx, offsets = expand_group_indices(sizes[buckets])
            query_idx = probe_queries[probe_idx]
            entry_idx = entries[starts[buckets][probe_idx] + offsets]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
                <= self.radius
            )
            matches.update(
                zip(
                    query_idx[is_match].tolist(),
                    entry_idx[is_match].tolist(),
                    strict=True,
                )
            )
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
