"""SimHash of windows (Charikar 2002) and multi-index Hamming search (Norouzi et al. 2012)."""

from collections.abc import Iterator

import numpy as np

from hourmill.llm.arrays import concat_ranges, runs

N_BLOCKS = 4

_SHINGLE_BATCH_SIZE = 1 << 14
_PROBE_BATCH_SIZE = 1 << 19


def _non_overlapping_starts(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each window's start, advanced past any overlap with the previous window."""
    return np.maximum(starts, np.append(0, ends[:-1]))


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the 64-bit SimHash of each window ``[start, end)`` of weighted hashes.

    ``starts`` and ``ends`` must both be ascending. Per-bit totals come from prefix sums, so
    overlapping windows cost no more than the text they cover.
    """
    result = np.empty(len(starts), np.uint64)
    for batch in runs(
        np.cumsum(ends - _non_overlapping_starts(starts, ends)) // _SHINGLE_BATCH_SIZE
    ):
        clipped_starts = _non_overlapping_starts(starts[batch], ends[batch])
        covered = concat_ranges(clipped_starts, ends[batch] - clipped_starts)
        signs = (
            2
            * np.unpackbits(hashes[covered].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
            - 1
        )
        prefix_sums = np.zeros((len(covered) + 1, 64), np.int64)
        np.cumsum(signs * weights[covered, None], axis=0, out=prefix_sums[1:])
        start_idx, end_idx = np.searchsorted(covered, [starts[batch], ends[batch]])
        result[batch] = np.packbits(prefix_sums[end_idx] > prefix_sums[start_idx]).view(
            np.uint64
        )
    return result


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Split fingerprints into 16-bit blocks, with one row per block position."""
    return fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T


class HammingSearch:
    """Finds every pair of fingerprints that differ in at most ``radius`` bits.

    At least one block of such a pair differs in at most ``radius // N_BLOCKS`` bits. The search
    builds one table per block and checks all entries within that distance of the query's block,
    so no pair is missed.
    """

    def __init__(self, radius: int):
        self._radius = radius
        self._block_radius = radius // N_BLOCKS
        xor_masks = np.arange(1 << 16, dtype=np.uint16)
        self._flips = xor_masks[np.bitwise_count(xor_masks) <= self._block_radius]

    def _near_entries(
        self, blocks: np.ndarray, table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``blocks`` and the sorted ``table`` of pairs within the block radius.

        Scans the table if that takes no more steps than probing it.
        """
        if len(table) <= len(self._flips):
            return np.nonzero(
                np.bitwise_count(blocks[:, None] ^ table) <= self._block_radius
            )
        probes = (blocks[:, None] ^ self._flips).ravel()
        low, high = (np.searchsorted(table, probes, side) for side in ("left", "right"))
        query_idx = np.arange(len(probes)) // len(self._flips)
        return np.repeat(query_idx, high - low), concat_ranges(low, high - low)

    def pairs(
        self, queries: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each match once: its indices in ``queries`` and ``indexed``, and its distance."""
        tables = np.sort(_split_into_blocks(indexed))
        sort_orders = np.argsort(_split_into_blocks(indexed))
        batch_size = max(_PROBE_BATCH_SIZE // len(indexed), 1)
        for start in range(0, len(queries), batch_size):
            hits = map(
                self._near_entries,
                _split_into_blocks(queries[start : start + batch_size]),
                tables,
            )
            candidates = [
                (start + query_idx) * len(indexed) + sort_order[entries]
                for (query_idx, entries), sort_order in zip(
                    hits, sort_orders, strict=True
                )
            ]
            query_idx, indexed_idx = np.divmod(
                np.unique(np.concatenate(candidates)), len(indexed)
            )
            distance = np.bitwise_count(queries[query_idx] ^ indexed[indexed_idx])
            matches = np.column_stack([query_idx, indexed_idx, distance])[
                distance <= self._radius
            ]
            yield from map(tuple, matches.tolist())
