"""Canonical, length-limited Huffman codes over arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Longest code in bits: one look-up in a table of 2 ** MAX_BITS entries decodes an id.
MAX_BITS = 16


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code by package-merge; 0 for symbols that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes longer than {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    packages, leaves = weights, []
    for _ in range(limit - 1):
        pairs = packages[: len(packages) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        leaves.append(order < len(used))
        packages = merged[order]
    take, bits = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for is_leaf in reversed(leaves):
        own = int(is_leaf[:take].sum())
        bits[:own] += 1
        take = 2 * (take - own)
    bits[:take] += 1
    lengths[used] = bits
    return lengths


class Codebook:
    """Codes that follow from the lengths alone: by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (MAX_BITS - self.lengths[used])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[used] = starts >> (MAX_BITS - self.lengths[used])
        self.symbol_at = np.zeros(1 << MAX_BITS, np.uint32)
        self.bits_at = np.ones(1 << MAX_BITS, np.int64)
        self.symbol_at[: spans.sum()] = np.repeat(used, spans)
        self.bits_at[: spans.sum()] = np.repeat(self.lengths[used], spans)

    def encode(self, ids: np.ndarray, sizes: np.ndarray, every: int) -> tuple[list[bytes], list[np.ndarray]]:
        """Encodes consecutive documents of ``sizes`` ids each.

        Returns each document's bytes, and the bit offsets in them of every
        ``every``-th id, from which a block can be decoded on its own.
        """
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        last = np.cumsum(sizes)
        first = last - sizes
        before = np.concatenate([[0], ends])
        n_bytes = (before[last] - before[first] + 7) // 8
        byte_end = np.cumsum(n_bytes)
        byte_start = byte_end - n_bytes
        within = ends - bits - np.repeat(before[first], sizes)
        at = within + 8 * np.repeat(byte_start, sizes)
        value = self.codes[ids] << (24 - bits - (at & 7))
        at >>= 3
        total = int(n_bytes.sum()) + 3
        packed = sum(np.bincount(at + k, (value >> (16 - 8 * k)) & 255, total) for k in range(3))
        packed = packed.astype(np.uint8).tobytes()
        return ([packed[a:b] for a, b in zip(byte_start.tolist(), byte_end.tolist())],
                [within[a:b:every] for a, b in zip(first.tolist(), last.tolist())])

    def decode(self, payloads: list[bytes], sizes: np.ndarray, offsets: list[np.ndarray], every: int) -> np.ndarray:
        """The ids of all documents, one after the other; all blocks advance together."""
        data = np.frombuffer(b"".join(payloads) + b"\0\0\0", np.uint8).astype(np.int64)
        three = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        byte_start = np.cumsum([0, *map(len, payloads)])[:-1]
        blocks = -(-sizes // every)
        at = np.concatenate([np.zeros(0, np.int64), *offsets]) + 8 * np.repeat(byte_start, blocks)
        number = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(every, np.repeat(sizes, blocks) - number * every)
        to = np.repeat(np.cumsum(sizes) - sizes, blocks) + number * every
        order = np.argsort(-left, kind="stable")
        at, to = at[order], to[order]
        still = len(left) - np.cumsum(np.bincount(left, minlength=every + 1))
        ids = np.zeros(int(sizes.sum()), np.uint32)
        for step in range(int(left.max(initial=0))):
            at, to = at[: still[step]], to[: still[step]]
            window = three[at >> 3] >> (8 - (at & 7)) & 0xFFFF
            ids[to + step] = self.symbol_at[window]
            at = at + self.bits_at[window]
        return ids
