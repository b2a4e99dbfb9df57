"""Byte-pair encoding (BPE) merges using segment trees of pair ranks, vectorized across pieces."""

from bisect import bisect_left
from collections.abc import Mapping

import numpy as np

from tallyloom.llm.ragged import sizes_to_offsets, concat_ranges

# Sentinel for an empty position or a pair with no merge rule. Sorts after all valid ranks.
NO_RANK = 2**31 - 1
# Positions per batch, sized so that the trees fit in the CPU cache.
BATCH_POSITIONS = 1 << 16
# Below this many pieces, vectorized operations cost more than merging each piece individually.
MIN_VECTORIZED_PIECES = 16

_SLOTS_PER_PAIR = 4
_HASH_COLLISION = -1
_HASH_MULTIPLIER = 0x61C8864680B583EB


class MergeRules:
    """Lookup tables from bytes to token ids and from token pairs to merged tokens.

    A hash table maps each pair to its index in a sorted array; collisions use binary search.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*merges, (NO_RANK << 32 | NO_RANK, NO_RANK)]
        ).T.copy()
        self._slot_bits = (_SLOTS_PER_PAIR * len(self._pairs)).bit_length()
        slots, indices, counts = np.unique(
            self._slot(self._pairs), return_index=True, return_counts=True
        )
        self._places = np.zeros(1 << self._slot_bits, np.int32)
        self._places[slots] = np.where(counts > 1, _HASH_COLLISION, indices)
        self.byte_pair_ranks = self.rank(self.byte_ids[:, None], self.byte_ids)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, which is also the merged token's id, or ``NO_RANK``."""
        pairs = left << 32 | right
        indices = self._places[self._slot(pairs)].astype(np.intp)
        collisions = np.nonzero(indices == _HASH_COLLISION)
        indices[collisions] = np.searchsorted(self._pairs, pairs[collisions])
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)

    def rank_of_pair(self, left: int, right: int) -> int:
        """Return the :meth:`rank` of a single pair."""
        pair, pairs = left << 32 | right, self._pairs.data
        index = bisect_left(pairs, pair)
        return self._ranks.item(index) if pairs[index] == pair else NO_RANK

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (
            (pairs * _HASH_MULTIPLIER).view(np.uint64) >> 64 - self._slot_bits
        ).view(np.int64)


class RankSegmentTrees:
    """One segment tree per piece, whose root holds the minimum pair rank and its leftmost position.

    Positions are numbered consecutively across pieces. A node stores ``rank << 32 | position``, so
    taking the minimum breaks ties to the left. All trees share one heap-layout array: with n
    pieces, piece i has its root at n + i, and the children of node k are 2k and 2k + 1.
    """

    def __init__(self, ranks: np.ndarray):
        self.n_pieces = len(ranks)
        self.first_leaf = ranks.size
        self._height = ranks.shape[1].bit_length() - 1
        self.nodes = np.zeros(2 * ranks.size, np.int64)
        self.nodes[ranks.size :] = ranks.ravel() << 32 | np.arange(ranks.size)
        for depth in reversed(range(self._height)):
            level_start = self.n_pieces << depth
            children = self.nodes[2 * level_start : 4 * level_start]
            self.nodes[level_start : 2 * level_start] = np.minimum(
                children[0::2], children[1::2]
            )

    def least(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its position for each of the given pieces."""
        roots = self.nodes[pieces + self.n_pieces]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the ranks of distinct leaves and propagate minima to the roots, level by level."""
        node_indices = positions + self.first_leaf
        minima = ranks << 32 | positions
        self.nodes[node_indices] = minima
        for _ in range(self._height):
            np.minimum(minima, self.nodes[node_indices ^ 1], out=minima)
            node_indices >>= 1
            self.nodes[node_indices] = minima


def merge_pieces(
    rules: MergeRules, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode byte strings, returning token ids and offsets. An n-byte piece takes O(n log n)."""
    ids = rules.byte_ids[data]
    lengths = np.diff(offsets)
    ranks = rules.byte_pair_ranks[data, np.roll(data, -1)]
    ranks[offsets[1:][lengths > 0] - 1] = NO_RANK
    # A tree is wider than its piece, so the last position is always empty.
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(widths == width)
        batch_size = max(BATCH_POSITIONS // width, 1)
        for start in range(0, len(piece_indices), batch_size):
            batch = piece_indices[start : start + batch_size]
            positions = concat_ranges(offsets[batch], lengths[batch])
            mask = np.arange(width) < lengths[batch, None]
            tokens, leaves = np.full((2, *mask.shape), NO_RANK)
            tokens[mask], leaves[mask] = ids[positions], ranks[positions]
            _merge_rows(rules, tokens, RankSegmentTrees(leaves))
            ids[positions] = tokens[mask]
    has_token = ids != NO_RANK
    return ids[has_token].astype(np.uint32), sizes_to_offsets(has_token)[offsets]


def _merge_rows(rules: MergeRules, tokens: np.ndarray, trees: RankSegmentTrees) -> None:
    """Merge each row's tokens in place until no adjacent pair has a merge rule."""
    ids = tokens.ravel()
    positions = np.arange(tokens.size).reshape(tokens.shape)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()
    rows = np.arange(len(tokens))
    while len(rows) >= MIN_VECTORIZED_PIECES:
        merged, pos = trees.least(rows)
        active = np.flatnonzero(merged != NO_RANK)
        rows = rows[active]
        merged = merged[active]
        pos = pos[active]
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        ids[pos], ids[removed] = merged, NO_RANK
        next_pos[pos], prev_pos[right] = right, pos
        ranks = [
            rules.rank(ids[left], merged),
            rules.rank(merged, ids[right]),
            ids[removed],
        ]
        trees.update(np.concatenate([left, pos, removed]), np.concatenate(ranks))
    for row in rows.tolist():
        _merge_row(rules, trees, row, ids.data, prev_pos.data, next_pos.data)


def _merge_row(
    rules: MergeRules,
    trees: RankSegmentTrees,
    row: int,
    ids: memoryview,
    prev_pos: memoryview,
    next_pos: memoryview,
) -> None:
    """Finish merging one row with scalar operations; updates stop at the first unchanged node."""
    nodes = trees.nodes.data
    root = trees.n_pieces + row
    first_leaf = trees.first_leaf

    def update_rank(position: int, rank: int) -> None:
        node = first_leaf + position
        minimum = rank << 32 | position
        while node >= root and nodes[node] != minimum:
            nodes[node], sibling = minimum, nodes[node ^ 1]
            if sibling < minimum:
                minimum = sibling
            node >>= 1

    while (merged := nodes[root] >> 32) != NO_RANK:
        pos = nodes[root] & 0xFFFFFFFF
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        ids[pos], ids[removed] = merged, NO_RANK
        next_pos[pos], prev_pos[right] = right, pos
        update_rank(removed, NO_RANK)
        update_rank(left, rules.rank_of_pair(ids[left], merged))
        update_rank(pos, rules.rank_of_pair(merged, ids[right]))
