"""Minimizer selection: pick a substring (k-mer) of each text window based only on its bytes."""

import numpy as np

from tallyloom.llm.ragged import (
    WORD_BYTES,
    sliding_uint64_view,
    concat_ranges,
    run_offsets,
    splitmix64_finalize,
)

MIN_WINDOW_BYTES = 2 * WORD_BYTES
# Number of windows per batch, chosen so that their hashes fit in the CPU cache.
WINDOWS_AT_ONCE = 1 << 15

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


def validate_window_length(length: int) -> None:
    """Raise ``ValueError`` if windows of this length are too short to have a minimizer."""
    if length < MIN_WINDOW_BYTES:
        raise ValueError(f"A passage must have at least {MIN_WINDOW_BYTES} bytes")


def find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and minimizer fingerprint of each run of windows.

    A run consists of consecutive windows that share a minimizer. Every ``length``-byte window
    contained in a single text belongs to exactly one run. The minimizer is the leftmost k-mer
    with the smallest hash, where k is about half the window length.
    """
    kmer_length = WORD_BYTES * (length // MIN_WINDOW_BYTES)
    words = sliding_uint64_view(data)
    minimizer_starts = np.full(len(data), -1)
    n_windows = len(data) - length + 1
    for start in range(0, n_windows, WINDOWS_AT_ONCE):
        stop = min(start + WINDOWS_AT_ONCE, n_windows)
        hashes = _rolling_hashes(
            words[start : stop + length - WORD_BYTES].copy(), kmer_length
        )
        minimizer_starts[start:stop] = start + _sliding_argmin(
            hashes, length - kmer_length + 1
        )
    n_crossing = np.minimum(np.diff(offsets), length - 1)
    minimizer_starts[concat_ranges(offsets[1:] - n_crossing, n_crossing)] = -1

    bounds = run_offsets(minimizer_starts)
    is_valid = minimizer_starts[bounds[:-1]] >= 0
    starts = bounds[:-1][is_valid]
    return (
        starts,
        np.diff(bounds)[is_valid],
        compute_fingerprints(words, minimizer_starts[starts], kmer_length),
    )


def compute_fingerprints(
    words: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start to 64 bits, given the text's sliding uint64 view."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]:
        hashes = splitmix64_finalize(hashes ^ words[starts + offset])
    return hashes


def _rolling_hashes(words: np.ndarray, kmer_length: int) -> np.ndarray:
    count = len(words) - kmer_length + WORD_BYTES
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, kmer_length, WORD_BYTES):
        hashes += words[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, using doubling.

    Only the upper 32 bits of each hash are compared.
    """
    minima = hashes.view(np.int64) & ~0xFFFFFFFF | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima & 0xFFFFFFFF
