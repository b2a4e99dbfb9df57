"""Exact Jaccard similarity join over a bounded number of sets, using set relations to prune work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join",
VLDB 2017.
"""

from collections.abc import Iterator

import numpy as np

from tallyloom.llm.ragged import sizes_to_offsets, concat_ranges, run_offsets

UNKNOWN = -1


def prefix_lengths(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the prefix filter lengths: two similar sets must share a token in their prefixes."""
    return sizes + threshold_pct * -sizes // 100 + 1


def required_overlap(
    size: int, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the minimum intersection size needed to meet the Jaccard threshold."""
    return -(threshold_pct * -(size + other_sizes) // (100 + threshold_pct))


class TokenSets:
    """Token sets sorted by a global token order, with token ids renumbered from 0.

    Tokens unique to a single set sort first. They count towards ``sizes`` and token positions,
    but are not stored.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold_pct: int,
    ):
        unique_tokens, self.tokens = np.unique(tokens, return_inverse=True)
        self.n_tokens = len(unique_tokens)
        self.starts = offsets[:-1]
        self.n_listed = np.diff(offsets)
        self.sizes, self.percent = sizes, threshold_pct
        self.n_private = sizes - self.n_listed
        self.n_prefix = prefix_lengths(sizes, threshold_pct) - self.n_private

    def listed(self, row: int) -> np.ndarray:
        """Return the stored tokens of one set."""
        return self.tokens[self.starts[row] : self.starts[row] + self.n_listed[row]]

    def leading(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first ``counts[row]`` stored tokens of each row, and each token's row id."""
        return self.tokens[concat_ranges(self.starts[rows], counts[rows])], np.repeat(
            rows, counts[rows]
        )


class BlockIndex:
    """An inverted index of prefix tokens, with postings blocked by set size and sorted by position.

    All sets in a block require the same overlap with a probe. The entire block is skipped if the
    probe has too few tokens remaining; otherwise the scan stops at the first posting whose own
    set has too few remaining.
    """

    def __init__(self, sets: TokenSets, rows: np.ndarray):
        tokens, row_ids = sets.leading(rows, sets.n_prefix)
        positions = concat_ranges(sets.n_private[rows], sets.n_prefix[rows])
        block_keys = tokens << 32 | sets.sizes[row_ids]
        order = np.lexsort((positions, block_keys))
        bounds = run_offsets(block_keys[order])
        self._sets = sets
        self._owners = row_ids[order]
        self._starts = bounds[:-1]
        self._tokens, self._sizes = np.divmod(block_keys[order[self._starts]], 1 << 32)
        self._entries = (
            np.repeat(self._starts, np.diff(bounds)) << 32 | positions[order]
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the indexed rows that pass the size and positional filters for ``row``."""
        sets = self._sets
        prefix = sets.listed(row)[: sets.n_prefix[row]]
        first_blocks = np.searchsorted(self._tokens, prefix)
        n_blocks = np.searchsorted(self._tokens, prefix, "right") - first_blocks
        blocks = concat_ranges(first_blocks, n_blocks)
        min_overlap = required_overlap(
            sets.sizes[row], self._sizes[blocks], sets.percent
        )
        is_viable = (
            np.repeat(sets.n_listed[row] - np.arange(len(prefix)), n_blocks)
            >= min_overlap
        )
        starts = self._starts[blocks[is_viable]]
        max_positions = (self._sizes[blocks] - min_overlap)[is_viable]
        stops = np.searchsorted(self._entries, (starts << 32) + max_positions, "right")
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, stops - starts)])
        )


class OverlapCounter:
    """Computes intersection sizes between successive probes and the indexed sets.

    When a probe is similar to the previous one, the cached overlaps are updated incrementally:
    incremented from the postings of added tokens and decremented from those of removed tokens.
    """

    def __init__(self, sets: TokenSets, rows: np.ndarray):
        tokens, row_ids = sets.leading(rows, sets.n_listed)
        self._sets = sets
        self._holders = row_ids[np.argsort(tokens)]
        self._n_holders = np.bincount(tokens, minlength=sets.n_tokens)
        self._first_holder = sizes_to_offsets(self._n_holders)
        self._probe = tokens[:0]
        self._in_probe = np.zeros(sets.n_tokens, bool)
        self._overlaps = np.full(len(sets.sizes), UNKNOWN)

    def of(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's overlap, updating incrementally if that reads fewer entries."""
        added, removed = self._move_to(self._sets.listed(row))
        is_cached = self._overlaps != UNKNOWN
        update_cost = self._n_holders[added].sum() + self._n_holders[removed].sum()
        if update_cost < self._sets.n_listed[candidates[is_cached[candidates]]].sum():
            self._overlaps += is_cached * (
                self._holdings(added) - self._holdings(removed)
            )
        else:
            self._overlaps[:] = UNKNOWN
        uncached_rows = candidates[self._overlaps[candidates] == UNKNOWN]
        self._overlaps[uncached_rows] = self._intersect(uncached_rows)
        return self._overlaps[candidates]

    def _move_to(self, probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        previous, self._probe = self._probe, probe
        added = probe[~self._in_probe[probe]]
        self._in_probe[previous] = False
        self._in_probe[probe] = True
        return added, previous[~self._in_probe[previous]]

    def _holdings(self, tokens: np.ndarray) -> np.ndarray:
        row_ids = self._holders[
            concat_ranges(self._first_holder[tokens], self._n_holders[tokens])
        ]
        return np.bincount(row_ids, minlength=len(self._overlaps))

    def _intersect(self, rows: np.ndarray) -> np.ndarray:
        tokens, row_ids = self._sets.leading(rows, self._sets.n_listed)
        return np.bincount(
            row_ids[self._in_probe[tokens]], minlength=len(self._overlaps)
        )[rows]


def find_similar_sets(
    sets: TokenSets, indexed_rows: np.ndarray, probe_rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the earlier indexed rows that meet the Jaccard threshold."""
    index = BlockIndex(sets, indexed_rows)
    overlaps = OverlapCounter(sets, indexed_rows)
    for row in probe_rows.tolist():
        candidates = index.candidates(row)
        candidates = candidates[candidates < row]
        if len(candidates):
            min_overlap = required_overlap(
                sets.sizes[row], sets.sizes[candidates], sets.percent
            )
            yield row, candidates[overlaps.of(row, candidates) >= min_overlap]
