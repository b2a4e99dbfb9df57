"""Word splitting and shingling, with words delimited by ASCII whitespace."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.ragged import (
    WORD_BYTES,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
    splitmix64_finalize,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier that makes combined hashes order-sensitive.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_words(text_col: str) -> Column:
    """Split a text column into words; null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN), 0)


def build_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle of
    all its words, and a text with no words produces none.
    """
    hashes, word_offsets = _hash_words(data, offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so its shingles don't cross into the next one.
    padded_offsets = sizes_to_offsets(n_words + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = hashes
    rolling_hashes = padded_hashes[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[step : step - width]

    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = splitmix64_finalize(
        rolling_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    )
    bounds = sizes_to_offsets(n_shingles)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64_view(data)
    hashes = _hash_word_chunks(chunks[starts], lengths)
    long_words = np.flatnonzero(lengths > WORD_BYTES)
    n_extra_chunks = (lengths[long_words] - 1) // WORD_BYTES
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = WORD_BYTES * concat_ranges(np.ones_like(long_words), n_extra_chunks)
    chunk_hashes = _hash_word_chunks(
        chunks[starts[word_indices] + chunk_offsets],
        lengths[word_indices] - chunk_offsets,
    )
    np.add.at(hashes, word_indices, chunk_hashes)
    return hashes, np.searchsorted(starts, offsets)


def _hash_word_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each chunk of up to eight bytes together with its distance from the end of its word."""
    remaining = remaining_bytes.astype(np.uint64)
    chunk_bytes = chunks << 8 * (WORD_BYTES - np.minimum(remaining, WORD_BYTES))
    return splitmix64_finalize(
        splitmix64_finalize(chunk_bytes) + remaining * _HASH_MULTIPLIER
    )
