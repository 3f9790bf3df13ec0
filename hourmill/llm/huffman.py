"""Canonical, length-limited Huffman codes over token ids."""

import numpy as np

from hourmill.llm.arrays import lengths_to_offsets, run_starts

# A code plus up to seven preceding bits in its first byte must fit in one 32-bit read.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``.

    Uses package-merge (Larmore and Hirschberg 1990). Ids that never occur get length 0. Among
    equally frequent ids, a smaller id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, is_leaf_by_depth = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        is_leaf_by_depth.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_depth):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, ordered by code length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._table_bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        # The lookup table maps every bit string prefixed by a code to that code's id.
        n_entries = 1 << (self._table_bits - lengths[used_ids].astype(np.int64))
        self._table = np.repeat(used_ids.astype(np.int32), n_entries)
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used_ids] = lengths_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._table_bits)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode rows of ids, most significant bit first, starting each row on a byte boundary.

        Returns the encoded bytes, the byte offsets of the rows, and the bit offset of every id.
        """
        bit_offsets = lengths_to_offsets(self._lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) >> 3)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], np.diff(offsets)
        )

        word_indices = bit_offsets >> 5
        word_starts = run_starts(word_indices)
        merged = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[word_starts]] = merged >> 32
        words[word_indices[word_starts] + 1] |= merged.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, content: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode blocks of ``sizes`` ids, starting at the bit offsets in ``checkpoints``.

        Blocks are independent, so each iteration decodes the next id of every block at once.
        """
        padded = np.pad(content, (0, 4))
        word_at_byte = np.ndarray(len(content) + 1, ">u4", padded, strides=1).astype(
            np.int64
        )
        shift = 32 - self._table_bits
        mask = (1 << self._table_bits) - 1
        ids = np.empty((sizes.max(initial=0), len(sizes)), np.int32)
        bit_offsets = checkpoints.astype(np.int64)
        for step_ids in ids:
            lookahead = (
                word_at_byte.take(bit_offsets >> 3, mode="clip")
                >> (shift - (bit_offsets & 7))
            ) & mask
            self._table.take(lookahead, out=step_ids, mode="clip")
            bit_offsets += self._lengths.take(step_ids)
        return ids.T[np.arange(len(ids)) < sizes[:, None]]
