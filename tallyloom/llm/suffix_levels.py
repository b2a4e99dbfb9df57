"""An incremental suffix index, stored as a logarithmic number of suffix arrays."""

from dataclasses import dataclass

import numpy as np


def suffix_prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a zero-copy view of the first ``depth`` bytes of every suffix at least that long."""
    return np.ndarray(len(text) - depth + 1, f"S{depth}", text, strides=(1,))


@dataclass(frozen=True)
class SuffixArray:
    """Text offsets sorted by suffix, with the source document of each."""

    starts: np.ndarray
    owners: np.ndarray

    @property
    def size_class(self) -> int:
        """The size tier used for merging, defined as the bit length of the array's size."""
        return len(self.starts).bit_length()


class SuffixLevels:
    """Suffix arrays of geometrically decreasing size over one text, sorted by ``depth`` bytes.

    Each suffix is merged O(log n) times, and each batch is scanned against O(log n) levels.
    Suffixes are deduplicated by their ``depth``-byte prefix, keeping the first occurrence, so
    duplicates use no extra space.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._heads = suffix_prefixes(text, depth)
        self.levels: list[SuffixArray] = []

    def add(self, starts: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the first document containing each one's prefix.

        ``doc_ids`` must be non-decreasing, both within and across batches.
        """
        prefixes, first_indices, inverse = np.unique(
            self._heads[starts], return_index=True, return_inverse=True
        )
        first_doc_ids = doc_ids[first_indices]
        unmatched = np.arange(len(prefixes))
        for level in self.levels:
            idx = np.minimum(self._merge_scan(level, prefixes), len(level.starts) - 1)
            is_match = self._heads[level.starts[idx]] == prefixes
            first_doc_ids[unmatched[is_match]] = level.owners[idx[is_match]]
            prefixes = prefixes[~is_match]
            unmatched = unmatched[~is_match]
        if len(unmatched):
            self._push(
                SuffixArray(starts[first_indices[unmatched]], first_doc_ids[unmatched])
            )
        return first_doc_ids[inverse]

    def _push(self, newer: SuffixArray) -> None:
        while self.levels and self.levels[-1].size_class <= newer.size_class:
            older = self.levels.pop()
            idx = self._merge_scan(older, self._heads[newer.starts])
            newer = SuffixArray(
                np.insert(older.starts, idx, newer.starts),
                np.insert(older.owners, idx, newer.owners),
            )
        self.levels.append(newer)

    def _merge_scan(self, level: SuffixArray, prefixes: np.ndarray) -> np.ndarray:
        """Return the insertion indices of sorted ``prefixes`` in a level."""
        return np.searchsorted(self._heads[level.starts], prefixes)
